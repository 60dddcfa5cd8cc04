"""Change-set hygiene: valid rows, one winner per key, rejects, conflicts, lateness.

A change feed may redeliver a change (same change id, identical row), may
carry rows without a key, several changes per key, ties, and changes that
arrive late or out of order. The functions here are all skew-tolerant: they
reduce with map-side partial aggregation before any shuffle, so a key that
holds a large share of the feed is combined locally instead of landing
unreduced on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.functions.time import hours_between


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def valid_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Change rows whose key columns are all non-NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return changes.filter(cond)


def latest_per_key(changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One winning change per key: the row with the greatest ``order_by`` tuple.

    Computed as ``max(struct(order_by..., row))`` per key, an aggregate that
    Spark combines partially on the map side, so a hot key is reduced to one
    row per partition before the shuffle. NULLs in an ordering column rank
    below every value. Redelivered copies are identical and therefore harmless.
    Columns and their order are those of ``changes``.
    """
    if not order_by:
        raise ValueError("order_by is required to choose among several changes of a key")
    packed = F.struct(*_cols(order_by), F.struct(*_cols(changes.columns)).alias("row"))
    return changes.groupBy(*keys).agg(F.max(packed).alias("_w")).select("_w.row.*")


def change_set_latest_per_key(
    changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Winning change per non-NULL key, with all columns unchanged."""
    return latest_per_key(valid_changes(changes, keys), keys, order_by)


def rejected_changes(
    changes: DataFrame, id_col: str, key: str, required: Sequence[str]
) -> DataFrame:
    """Change rows that cannot be applied, one row per change id, with a reason.

    ``null_key`` when the key is NULL, else ``null_required`` when a column the
    dimension declares NOT NULL is NULL.
    """
    any_required_null = F.lit(False)
    for c in required:
        any_required_null = any_required_null | F.col(c).isNull()
    reason = F.when(F.col(key).isNull(), F.lit("null_key")).when(any_required_null, F.lit("null_required"))
    return (
        changes.select(F.col(id_col), F.col(key), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates([id_col])
    )


def change_key_conflicts(changes: DataFrame, key: str, id_col: str, ts_col: str) -> DataFrame:
    """Keys with at least two distinct valid changes, and whether their latest changes tie.

    Three partial aggregations: distinct (key, time, id) drops redelivered
    copies, then changes per (key, time), then per key the count and the
    size of the group at the greatest time.
    """
    valid = valid_changes(changes, [key])
    distinct_ids = valid.select(key, ts_col, id_col).distinct()
    per_time = distinct_ids.groupBy(key, ts_col).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_time.groupBy(key).agg(
        F.sum("n").alias("n_changes"),
        F.max(F.struct(F.col(ts_col).alias("t"), F.col("n").alias("n"))).alias("top"),
    )
    return per_key.filter(F.col("n_changes") >= 2).select(
        F.col(key),
        F.col("n_changes").cast("long").alias("n_changes"),
        (F.col("top.t").isNotNull() & (F.col("top.n") >= 2)).alias("top_tied"),
    )


def late_changes(
    changes: DataFrame,
    key: str,
    id_col: str,
    event_ts: str,
    arrival_ts: str,
    late_hours: float = 24.0,
) -> DataFrame:
    """Changes that arrived late (lag over ``late_hours``) or out of order.

    ``out_of_order``: another change of the same key has a strictly greater
    event time and a strictly smaller arrival time, i.e. the earliest
    arrival among the key's later event times comes before this change.
    That suffix minimum is computed without comparing pairs and without
    gathering a key in one task, as a three-level scan:

    1. changes are reduced to the earliest arrival per (key, event time);
    2. within each (key, second) a window takes the minimum over later event
       times of that second (at most a million, one per microsecond);
    3. per (key, second) minima feed a window over the later seconds of the same
       day (at most 86,400 rows per window);
    4. per (key, day) minima feed a window over the key's later days (one row
       per day, bounded by the feed's time span);
    5. the smallest of the three is joined back to the changes.

    Every window partition is bounded by time, not by how many changes a key
    receives.
    """
    valid = valid_changes(changes, [key]).dropDuplicates([id_col])
    lag_hours = hours_between(event_ts, arrival_ts)
    per_time = (
        valid.filter(F.col(event_ts).isNotNull() & F.col(arrival_ts).isNotNull())
        .groupBy(key, event_ts)
        .agg(F.min(arrival_ts).alias("_first_arrival"))
        .withColumn("_day", F.col(event_ts).cast("date"))
        .withColumn("_second", F.hour(event_ts) * 3600 + F.minute(event_ts) * 60 + F.second(event_ts))
    )

    def later(partition: list[str], order: str) -> Window:
        return Window.partitionBy(*partition).orderBy(F.col(order)).rowsBetween(1, Window.unboundedFollowing)

    in_second = per_time.select(
        key, event_ts, "_day", "_second",
        F.min("_first_arrival").over(later([key, "_day", "_second"], event_ts)).alias("_later_in_second"),
    )
    seconds = (
        per_time.groupBy(key, "_day", "_second")
        .agg(F.min("_first_arrival").alias("_second_first"))
        .select(key, "_day", "_second", F.min("_second_first").over(later([key, "_day"], "_second")).alias("_later_seconds"))
    )
    days = (
        per_time.groupBy(key, "_day")
        .agg(F.min("_first_arrival").alias("_day_first"))
        .select(key, "_day", F.min("_day_first").over(later([key], "_day")).alias("_later_days"))
    )
    suffix = (
        in_second.join(seconds, [key, "_day", "_second"])
        .join(days, [key, "_day"])
        .select(key, event_ts, F.least("_later_in_second", "_later_seconds", "_later_days").alias("_min_later_arrival"))
    )
    joined = valid.join(suffix, [key, event_ts], "left")
    out_of_order = F.coalesce(F.col("_min_later_arrival") < F.col(arrival_ts), F.lit(False))
    return (
        joined.select(
            F.col(id_col),
            F.col(key),
            lag_hours.alias("lag_hours"),
            F.coalesce(lag_hours > F.lit(late_hours), F.lit(False)).alias("is_late"),
            out_of_order.alias("out_of_order"),
        )
        .filter(F.col("is_late") | F.col("out_of_order"))
    )


def duplicate_deliveries(changes: DataFrame, id_col: str) -> DataFrame:
    """Change ids delivered more than once, and whether all copies are identical.

    Copies are identical when the smallest and greatest full row of the id
    are equal (NULL equal to NULL, bytes and text exact), which needs only a
    partial min/max aggregation instead of a distinct count.
    """
    row = F.struct(*[F.col(c) for c in changes.columns])
    return (
        changes.groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .filter(F.col("copies") > 1)
        .select(id_col, F.col("copies").cast("long"), F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def text_anomalies(
    changes: DataFrame, dim: DataFrame, key: str, id_col: str, text_columns: Sequence[str]
) -> DataFrame:
    """Changes whose text differs from the current row only by letter case or
    surrounding blanks, one row per (change, column).

    Such values would overwrite a clean dimension value with a variant of
    itself; the report sizes the problem before deciding on normalisation.
    Only the key and the compared columns cross the join's shuffle.
    """
    valid = valid_changes(changes, [key]).dropDuplicates([id_col])
    incoming = valid.select(id_col, key, *[F.col(c).alias(f"_in_{c}") for c in text_columns])
    current = dim.select(key, *[F.col(c).alias(f"_cur_{c}") for c in text_columns])
    joined = incoming.join(current, key)
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_cur_{c}").alias("current_value"),
                F.col(f"_in_{c}").alias("incoming_value"),
            )
            for c in text_columns
        ]
    )
    stacked = joined.select(id_col, key, F.inline(pairs))
    folded_equal = F.lower(F.trim(F.col("current_value"))) == F.lower(F.trim(F.col("incoming_value")))
    return stacked.filter((F.col("current_value") != F.col("incoming_value")) & folded_equal)
