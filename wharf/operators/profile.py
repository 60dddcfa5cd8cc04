"""Profiling source tables before ingestion: sizes, cardinalities, skew, splits.

Every profile reads each table once and computes all of its columns in a
single aggregation (combined map-side), then turns the one result row into
one row per column. Per-table results are unioned into one DataFrame, so a
whole schema is profiled by one Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.binary import content_key, is_binary_type
from wharf.operators.combine import rows_per_column, union_all
from wharf.plans.catalog import in_schema, integer_primary_keys
from wharf.session import scratch_dir


def _source_column(df: DataFrame, name: str) -> Column:
    for f in df.schema.fields:
        if f.name.lower() == name.lower():
            return F.col(f"`{f.name}`")
    raise KeyError(f"no column {name}")


def _catalog_columns(catalog: DataFrame, schema: str, binary_only: bool) -> dict[str, list[str]]:
    """table_name -> column names (catalog order) of one schema; metadata only."""
    rows = in_schema(catalog, schema)
    if binary_only:
        rows = rows.filter(is_binary_type("data_type"))
    grouped = rows.groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name"))).alias("cols")
    )
    return {r["table_name"]: [c["column_name"] for c in r["cols"]] for r in grouped.collect()}


def blob_size_profile(spark: SparkSession, source, catalog: DataFrame, schema: str) -> DataFrame:
    """Per binary column: NULLs, empty values, total and largest size, distinct values.

    Distinct values are counted on :func:`content_key`, so long blobs are
    represented by their digest and never shuffled whole.
    """
    parts = []
    for table, cols in sorted(_catalog_columns(catalog, schema, binary_only=True).items()):
        df = source.read(spark, table)
        aggs = []
        for c in cols:
            col = _source_column(df, c)
            n = c.lower()
            aggs += [
                F.count(F.when(col.isNull(), 1)).cast("long").alias(f"{n}__n_null"),
                F.count(F.when(F.length(col) == 0, 1)).cast("long").alias(f"{n}__n_empty"),
                F.coalesce(F.sum(F.length(col)), F.lit(0)).cast("long").alias(f"{n}__total_bytes"),
                F.coalesce(F.max(F.length(col)), F.lit(0)).cast("long").alias(f"{n}__max_bytes"),
                F.countDistinct(content_key(col)).cast("long").alias(f"{n}__n_distinct"),
            ]
        parts.append(
            rows_per_column(
                df.agg(*aggs),
                [c.lower() for c in cols],
                ["n_null", "n_empty", "total_bytes", "max_bytes", "n_distinct"],
                {"table_name": F.lit(table.lower())},
            )
        )
    return union_all(parts)


def column_cardinality_estimate(
    spark: SparkSession, source, catalog: DataFrame, schema: str, lg_k: int = 14
) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL values of every column.

    Each table is scanned once, by one aggregation with a DataSketches HLL
    sketch of 64-bit value hashes for every column, combined map-side. An
    empty table gives 0 for each of its columns.
    With ``lg_k = 14`` a sketch has 16,384 buckets (about 8 KB) and a
    relative standard error near 0.8%, so estimates stay within 5% with a
    wide margin. Text and bytes hash exactly as stored.
    """
    parts = []
    for table, cols in sorted(_catalog_columns(catalog, schema, binary_only=False).items()):
        df = source.read(spark, table)
        estimates = []
        for i, c in enumerate(cols):
            value = _source_column(df, c)
            sketch = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(lg_k))
            estimates.append(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(f"e{i}"))
        rows = [F.struct(F.lit(c.lower()).alias("column_name"), F.col(f"e{i}").alias("approx_distinct")) for i, c in enumerate(cols)]
        parts.append(df.agg(*estimates).select(F.lit(table.lower()).alias("table_name"), F.inline(F.array(*rows))))
    return union_all(parts)


def split_column_bounds(spark: SparkSession, source, catalog: DataFrame, schema: str) -> DataFrame:
    """For tables keyed by one integer column: key range, rows and NULL keys."""
    keys = integer_primary_keys(catalog, schema).collect()
    parts = []
    for r in sorted(keys, key=lambda r: r["table_name"]):
        df = source.read(spark, r["table_name"])
        k = _source_column(df, r["key_column"])
        parts.append(
            df.agg(
                F.min(k).cast("long").alias("min_key"),
                F.max(k).cast("long").alias("max_key"),
                F.count(F.lit(1)).cast("long").alias("row_count"),
                F.count(F.when(k.isNull(), 1)).cast("long").alias("null_keys"),
            ).select(
                F.lit(r["table_name"].lower()).alias("table_name"),
                F.lit(r["key_column"].lower()).alias("split_column"),
                "min_key",
                "max_key",
                "row_count",
                "null_keys",
            )
        )
    return union_all(parts)


def range_bounds(lo: Column, hi: Column, partitions: int) -> list[Column]:
    """``b_i = lo + floor(i * (hi - lo + 1) / partitions)`` for i = 0..partitions, in
    exact decimal arithmetic (no rounding for keys near the 64-bit limits)."""
    size = (hi.cast("decimal(38,0)") - lo.cast("decimal(38,0)") + F.lit(1))
    return [
        (lo.cast("decimal(38,0)") + F.floor(size * F.lit(i) / F.lit(partitions))).cast("long")
        for i in range(partitions + 1)
    ]


def partition_ranges(df: DataFrame, key: str, partitions: int = 4) -> DataFrame:
    """Key ranges of a ``partitions``-way parallel read and the rows in each.

    The key's minimum and maximum come from one aggregate, used both as a
    scalar subquery (evaluated once) for the range of every row and for the
    four range rows, so there is no cross join. Rows are counted by range in
    one aggregation, combined map-side. NULL keys count in the first range,
    as a range read that adds ``OR key IS NULL`` to its first range would
    read them.
    """
    k = F.col(key)
    bounds = df.agg(F.min(k).cast("long").alias("lo"), F.max(k).cast("long").alias("hi"))
    span = bounds.select(F.struct("lo", "hi")).scalar()
    b = range_bounds(span.getField("lo"), span.getField("hi"), partitions)
    part = F.lit(0)
    for i in range(1, partitions):
        part = F.when(k >= b[i], F.lit(i)).otherwise(part)
    counts = df.groupBy(part.cast("int").alias("partition")).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    edges = range_bounds(F.col("lo"), F.col("hi"), partitions)
    spans = [
        F.struct(F.lit(i).cast("int").alias("partition"), edges[i].alias("lower_bound"), edges[i + 1].alias("upper_bound"))
        for i in range(partitions)
    ]
    ranges = bounds.select(F.inline(F.array(*spans)))
    return ranges.join(counts, "partition", "left").select(
        "partition", "lower_bound", "upper_bound", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def balanced_split_points(df: DataFrame, key: str, pieces: int = 8, accuracy: int = 10_000) -> DataFrame:
    """``pieces - 1`` boundaries that cut the rows into nearly equal parts.

    One approximate-percentile pass (mergeable sketches, combined map-side);
    each boundary is a key present in the data, and its rank is within
    ``1 / accuracy`` of the exact quantile.
    """
    probs = [i / pieces for i in range(1, pieces)]
    q = df.agg(F.percentile_approx(F.col(key), probs, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("pos", "boundary")).select(
        (F.col("pos") + 1).cast("int").alias("boundary_index"), F.col("boundary").cast("long")
    )


def hot_keys(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """Most frequent non-NULL value of each listed column, with its share of rows.

    Each table is scanned once: its key columns are stacked into
    (column, value) pairs and counted with a map-side combine, so a value
    holding a third of the rows costs one counter per partition. Columns of
    an empty table are listed with 0 rows. The top
    value per column (ties to the smallest) is a min over (-count, value).
    """
    parts = []
    for table, df, cols in tables:
        pairs = df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")) for c in cols]))
        )
        counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        per_col = counts.groupBy("column_name").agg(
            F.sum("n").alias("total_rows"),
            F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))).alias("top"),
        )
        listed = df.sparkSession.range(1).select(F.explode(F.lit(list(cols))).alias("column_name"))
        parts.append(
            listed.join(per_col, "column_name", "left").select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.col("top.v").alias("top_value"),
                (-F.col("top.neg")).cast("long").alias("top_rows"),
                F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
                ((-F.col("top.neg")) / F.col("total_rows")).cast("double").alias("top_share"),
            )
        )
    return union_all(parts)


def duplicate_content(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Rows whose bytes equal those of at least one other row (NULLs ignored).

    Each row is reduced once to (id, :func:`content_key`, size): the bytes, or
    their SHA-256 for values over 32 bytes. These short rows are checkpointed
    to the shared checkpoint folder, so the blobs are read and hashed once
    although the keys are used twice: grouped (counted and combined
    map-side) and joined back to the rows. A placeholder image shared by
    many rows is a hot key in that join, which adaptive skew-join handling
    splits across tasks.
    """
    scratch_dir(df.sparkSession)
    keyed = df.filter(F.col(content_col).isNotNull()).select(
        F.col(id_col), content_key(content_col).alias("_ck"), F.length(content_col).cast("long").alias("nbytes")
    ).checkpoint(eager=True)
    groups = (
        keyed.groupBy("_ck")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min(id_col).alias("canonical_id"))
        .filter(F.col("n_copies") > 1)
    )
    return keyed.join(groups, "_ck").select(
        F.col(id_col), F.col("canonical_id"), F.col("n_copies").cast("long"), F.col("nbytes").alias("thumb_bytes")
    )
