"""Type 2 dimensions: every version of a row with the time it was valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.operators.asof import as_of_join
from wharf.operators.scd import usable_changes


def with_neighbour(rows: DataFrame, key: str, time: str, value: Column, name: str, following: bool = False) -> DataFrame:
    """Add ``name``: ``value`` (never null) of the key's row before each, or after it, in order of ``time``.

    Times are unique within a key. Rows are ordered within a key's day, and one
    row per day within the key, so no task holds all rows of a frequent key.
    """
    step, edge = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    rows = rows.withColumn("_day", F.to_date(time)).withColumn("_value", value)
    days = rows.groupBy(key, "_day").agg(edge("_value", time).alias("_edge"))
    days = days.select(key, "_day", step("_edge").over(Window.partitionBy(key).orderBy("_day")).alias("_far"))
    near = step("_value").over(Window.partitionBy(key, "_day").orderBy(time))
    joined = rows.withColumn("_near", near).join(days, [key, "_day"])
    return joined.withColumn(name, F.coalesce("_near", "_far")).drop("_day", "_value", "_near", "_far")


def all_versions(
    dim: DataFrame, changes: DataFrame, key: str, time: str, order_by: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """The rows of ``dim`` and of its change feed, one per key and ``time``: key, ``time`` and the rest as ``_row``.

    Of several at one time the change with the greatest ``order_by`` counts, and
    the dimension's row only without one. Changes with a null key or
    ``required`` column are left out, redelivered ones make no difference.
    """
    content = [c for c in dim.columns if c not in (key, time)]
    fed = usable_changes(changes, key, required)

    def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
        return rows.select(key, time, F.struct(*order).alias("_rank"), F.struct(*content).alias("_row"))

    types = {f.name: f.dataType for f in changes.schema.fields}
    own = ranked(dim, [F.lit(False).alias("fed"), *[F.lit(None).cast(types[c]).alias(c) for c in order_by]])
    both = own.unionByName(ranked(fed, [F.lit(True).alias("fed"), *[F.col(c) for c in order_by]]))
    return both.groupBy(key, time).agg(F.max_by("_row", "_rank").alias("_row"))


def version_history(
    dim: DataFrame, changes: DataFrame, key: str, time: str, order_by: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """All versions of the rows of ``dim``: its own and those in a change feed.

    Versions of a key (see :func:`all_versions`) follow each other by ``time``,
    which becomes ``valid_from``. A version equal to the one before it is
    dropped. ``valid_to`` is the next version's ``valid_from``, null for the last,
    which ``is_current``. The order of arrival makes no difference.
    """
    versions = all_versions(dim, changes, key, time, order_by, required)
    told = with_neighbour(versions, key, time, F.col("_row"), "_before")
    kept = told.filter(~F.col("_row").eqNullSafe(F.col("_before"))).drop("_before")
    dated = with_neighbour(kept, key, time, F.col(time), "valid_to", following=True)
    columns = [F.col(time).alias("valid_from") if c == time else F.col(c if c == key else f"_row.{c}") for c in dim.columns]
    return dated.select(*columns, "valid_to", F.col("valid_to").isNull().alias("is_current"))


def address_at_sale(
    orders: DataFrame, address: DataFrame, changes: DataFrame, order_by: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Every order with its ship-to address as it was on ``orderdate``, and since when it was so (``valid_from``)."""
    versions = all_versions(address, changes, "addressid", "modifieddate", order_by, required)
    told = ["addressline1", "city", "stateprovinceid", "postalcode"]
    versions = versions.select("addressid", F.col("modifieddate").alias("valid_from"), *(f"_row.{c}" for c in told))
    return as_of_join(orders, versions, "shiptoaddressid", "orderdate", "addressid", "valid_from")
