"""Small helpers for assembling report rows from several aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_parts(parts: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Add up single-row partial counts into one row.

    Each part supplies some of ``columns`` (missing ones count as 0). The parts
    are unioned and summed, so independent aggregations over different
    tables end up in one row without a cross join, in one job.
    """
    aligned = [
        p.select(*[(F.col(c) if c in p.columns else F.lit(0)).cast("long").alias(c) for c in columns])
        for p in parts
    ]
    union = aligned[0]
    for p in aligned[1:]:
        union = union.unionByName(p)
    return union.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns])


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_per_column(agg: DataFrame, columns: Sequence[str], metrics: Sequence[str], ids: dict[str, Column]) -> DataFrame:
    """Turn a one-row aggregate with ``<column>__<metric>`` fields into one row per column."""
    entries = [
        F.struct(
            *[v.alias(k) for k, v in ids.items()],
            F.lit(col).alias("column_name"),
            *[F.col(f"`{col}__{m}`").alias(m) for m in metrics],
        )
        for col in columns
    ]
    return agg.select(F.inline(F.array(*entries)))
