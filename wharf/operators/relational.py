"""Relational building blocks with SQL semantics that scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` for which ``key NOT IN (SELECT right_key FROM right)`` is TRUE.

    SQL semantics: a NULL among the right keys empties the result, and a NULL
    left key is kept only when the right side has no rows at all. Planned as
    two scalar existence checks plus an equi anti join on distinct right
    keys, so large inputs use a shuffle (or run-time broadcast) join instead
    of a nested-loop join.
    """
    right_keys = right.select(F.col(right_key).alias("_rk"))
    right_has_null = right_keys.filter(F.col("_rk").isNull()).exists()
    right_has_rows = right_keys.exists()
    candidates = left.filter((F.col(key).isNotNull() | ~right_has_rows) & ~right_has_null)
    distinct_keys = right_keys.filter(F.col("_rk").isNotNull()).distinct()
    return candidates.join(distinct_keys, candidates[key] == distinct_keys["_rk"], "left_anti")
