"""A stored sales summary that follows changes of the order lines without summing all of them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.money import line_amount
from wharf.sources import warehouse

APPLIED = "wharf.summary_batch"
GROUP = ["productid", "month"]


def added_up(parts: DataFrame) -> DataFrame:
    """One row per product and month."""
    revenue = F.sum("revenue").cast("decimal(38,8)").alias("revenue")
    return parts.groupBy(*GROUP).agg(F.sum("n_lines").alias("n_lines"), F.sum("units").alias("units"), revenue)


def summary_parts(lines: DataFrame, sign: str = "1") -> DataFrame:
    """What each order line adds to the summary, or takes from it where the SQL expression ``sign`` is -1."""
    month = F.format_string("%04d-%02d", F.year("orderdate"), F.month("orderdate"))
    sign = F.expr(sign).cast("long")
    amount = line_amount().cast("decimal(38,8)")
    return lines.select(
        "productid", month.alias("month"), sign.alias("n_lines"), (sign * F.col("orderqty")).alias("units"),
        F.when(sign < 0, -amount).otherwise(amount).alias("revenue"),
    )


def create_summary(spark: SparkSession, table: str, lines: DataFrame) -> None:
    """Store the summary of ``lines``: lines, units and exact revenue per product and month."""
    warehouse.publish_new(spark, added_up(summary_parts(lines)), table, {APPLIED: "0"})


def apply_line_changes(spark: SparkSession, table: str, changes: DataFrame, batch: int) -> DataFrame:
    """Bring the stored summary up to date with a batch of changed order lines.

    ``changes`` hold a line with ``sign`` 1 where it was added and with -1 where it
    was deleted; a line that changed comes twice, with its old values and -1, and
    with its new ones and 1. Only the changes and the stored sums are read.

    Batches are numbered from 1 and applied in order. The number is published
    together with the new sums, so a batch that is sent again, after a stop or by
    mistake, changes nothing.
    """
    warehouse.recover(spark, table)
    applied = int(warehouse.table_properties(spark, table)[APPLIED])
    if batch <= applied:
        return spark.table(table)
    if batch > applied + 1:
        raise ValueError(f"batch {batch} follows {applied} in {table}; those between are missing")
    delta = added_up(summary_parts(changes, "sign"))

    def updated(stored: DataFrame) -> DataFrame:
        return added_up(stored.unionByName(delta)).where("n_lines <> 0")

    return warehouse.replace_table(spark, table, updated, {APPLIED: str(batch)})
