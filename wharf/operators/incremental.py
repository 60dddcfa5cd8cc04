"""Incremental import: copy rows modified after the last watermark and merge them by key.

The watermark is stored as a property of the warehouse table. For a table
replaced through a stage it is written on the stage before the swap, so it
moves forward exactly when the merge commits. For a table partitioned by
key buckets only the partitions the selected keys fall into are rewritten,
and the watermark is recorded after that rewrite has committed; a stop in
between leaves the old watermark, and the rerun merges the same rows again
to the same table. Either way a rerun continues from what was committed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.binary import override_types
from wharf.functions.time import ntz_literal
from wharf.operators.scd import scd1_merge
from wharf.session import scratch_dir
from wharf.sources import warehouse

WATERMARK = "wharf.watermark"


def committed_watermark(spark: SparkSession, table: str, initial: datetime | str) -> datetime:
    props = warehouse.table_properties(spark, table) if warehouse.table_exists(spark, table) else {}
    value = props.get(WATERMARK)
    if value:
        return datetime.fromisoformat(value)
    return datetime.fromisoformat(initial) if isinstance(initial, str) else initial


def select_since(source_df: DataFrame, ts_col: str, watermark: datetime) -> DataFrame:
    """Rows modified strictly after ``watermark``, binary columns as hexadecimal text.

    The comparison is a plain filter on the scan, so it reaches the Parquet
    reader (or the database, for a JDBC source) as a pushed predicate.
    """
    since = source_df.filter(F.col(ts_col) > ntz_literal(watermark))
    return override_types(since, binary="hex")


def incremental_merge(
    spark: SparkSession, source_df: DataFrame, table: str, key: str, ts_col: str, initial: datetime | str
) -> tuple[DataFrame, datetime]:
    """Merge the rows changed since the committed watermark into ``table``.

    Returns the selected rows and the new committed watermark (the greatest selected
    ``ts_col``, or the old watermark when nothing was selected).
    """
    warehouse.recover(spark, table)
    mark = committed_watermark(spark, table, initial)
    # Kept once, so a source that goes on changing is read a single time.
    scratch_dir(spark)
    selected = select_since(source_df, ts_col, mark).checkpoint()
    partitioned = warehouse.key_partitioning(spark, table) is not None
    if partitioned:
        warehouse.merge_by_key(spark, table, selected)
    else:
        warehouse.write_stage(scd1_merge(spark.table(table), selected, [key]), table)
    hi = selected.agg(F.max(ts_col)).first()[0]
    new_mark = hi if hi is not None and hi > mark else mark
    recorded = {WATERMARK: new_mark.isoformat(sep=" ")}
    if partitioned:
        warehouse.set_properties(spark, table, recorded)
    else:
        warehouse.set_properties(spark, warehouse.stage_name(table), recorded)
        warehouse.swap_in(spark, table)
        warehouse.cleanup(spark, table)
    return selected, new_mark
