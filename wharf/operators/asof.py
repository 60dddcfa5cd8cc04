"""As-of joins: rows joined with what was valid at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def time_slice(time: str, seconds: int) -> Column:
    """Number of the slice of ``seconds`` that a wall-clock time falls into, whatever the session's time zone."""
    within = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return F.floor((F.unix_date(F.to_date(time)) * F.lit(DAY).cast("long") + within) / seconds)


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, time: str, version_key: str, version_time: str, seconds: int = DAY
) -> DataFrame:
    """Add to each row the latest version of its key with a time at or before the row's own.

    ``versions`` has one row per key and time. All its columns but the key are
    added, null where no version is old enough or the row lacks a key or time; no
    row is lost or repeated, and none takes a name that ``rows`` already has.

    No pairs of rows and versions are formed. Both are dealt out by key and time
    slice and scanned in order of time. What was valid when a slice began comes
    from one row per key and slice, so neither a key with very many rows nor one
    with very many versions has to fit into one task.
    """
    added = [c for c in versions.columns if c != version_key]
    if clash := set(added) & set(rows.columns):
        raise ValueError(f"columns on both sides: {sorted(clash)}")
    version = F.struct(*added)
    old = versions.where(F.col(version_key).isNotNull() & F.col(version_time).isNotNull()).select(
        F.col(version_key).alias("_key"), F.col(version_time).alias("_time"), version.alias("_version")
    )
    row = F.struct(*rows.columns)
    placed = F.col(key).isNotNull() & F.col(time).isNotNull()
    asking = rows.where(placed).select(F.col(key).alias("_key"), F.col(time).alias("_time"), row.alias("_row"))
    old, asking = (df.withColumn("_slice", time_slice("_time", seconds)) for df in (old, asking))

    latest = old.groupBy("_key", "_slice").agg(F.max_by("_version", "_time").alias("_latest"))
    asked = asking.select("_key", "_slice").distinct()
    before = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = asked.join(latest, ["_key", "_slice"], "full").withColumn("_version", F.last("_latest", ignorenulls=True).over(before))
    carried = carried.where("_version is not null").select("_key", "_slice", "_version")

    events = asking.unionByName(old, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    # Carried versions have no time and come first; at equal times versions come before rows.
    order = Window.partitionBy("_key", "_slice").orderBy("_time", F.col("_row").isNotNull())
    found = events.withColumn("_found", F.last("_version", ignorenulls=True).over(order)).where("_row is not null")
    types = {f.name: f.dataType for f in versions.schema.fields}
    unplaced = rows.where(~placed).select("*", *(F.lit(None).cast(types[c]).alias(c) for c in added))
    return found.select("_row.*", *(F.col(f"_found.`{c}`").alias(c) for c in added)).union(unplaced)
