"""Type 1 slowly changing dimension updates: overwrite in place, keep no history.

The new dimension is ``dimension rows without a change`` (a left anti join
on the keys) plus ``one stamped row per winning change``. When the change
set is small, adaptive execution turns the anti join into a broadcast join
at run time from the measured size of the winners, and the dimension is
then read once without being shuffled at all; a large change set falls
back to a sort-merge join. Keys compare exactly and NULL-safely.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.time import time_literal
from wharf.operators.changes import latest_per_key, rejected_changes, valid_changes
from wharf.operators.combine import sum_parts
from wharf.sources import warehouse


def conform(rows: DataFrame, like: DataFrame, stamp_column: str | None = None, as_of=None) -> DataFrame:
    """Project ``rows`` onto the columns, order and types of ``like``; stamp one column."""
    out = []
    for f in like.schema.fields:
        if stamp_column is not None and f.name.lower() == stamp_column.lower():
            out.append(time_literal(as_of).cast(f.dataType).alias(f.name))
        else:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return rows.select(*out)


def scd1_merge(
    dim: DataFrame,
    winners: DataFrame,
    keys: Sequence[str],
    replace_where: Column | None = None,
    stamp_column: str | None = None,
    as_of: datetime | str | None = None,
) -> DataFrame:
    """Merge one change per key into a dimension.

    Dimension rows whose key has a change are replaced; new keys are added;
    with ``replace_where`` every dimension row for which it is TRUE is dropped
    as well (NULL counts as not TRUE), which is how a key can be renamed.
    Incoming rows get ``as_of`` in ``stamp_column`` when one is named.

    Changes with a NULL in a key column are never applied, so comparing keys
    with plain equality is exactly the NULL-safe comparison; as an equi-join
    on the bare key columns it lets a dimension bucketed by its key be
    joined without being shuffled.
    """
    winners = valid_changes(winners, keys)
    kept = dim if replace_where is None else dim.filter(~F.coalesce(replace_where, F.lit(False)))
    changed_keys = winners.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
    cond = None
    for i, k in enumerate(keys):
        c = kept[k] == changed_keys[f"_key{i}"]
        cond = c if cond is None else cond & c
    kept = kept.join(changed_keys, cond, "left_anti")
    incoming = conform(winners, dim, stamp_column, as_of)
    return kept.unionByName(incoming)


def scd1_upsert(
    dim: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    replace_where: Column | None = None,
    stamp_column: str | None = None,
    as_of: datetime | str | None = None,
) -> DataFrame:
    """Keyed Type 1 upsert of a raw change set.

    Rows with a NULL key are not applied; among several changes of a key the
    greatest ``order_by`` tuple wins. An empty ``order_by`` declares that the
    change set already holds at most one row per key (as a list of literal
    rows does), and skips that reduction. Running it again with the same
    changes and ``as_of`` gives the same dimension.
    """
    valid = valid_changes(changes, keys)
    winners = latest_per_key(valid, keys, order_by) if order_by else valid
    return scd1_merge(dim, winners, keys, replace_where, stamp_column, as_of)


def change_summary(
    dim: DataFrame,
    changes: DataFrame,
    key: str,
    id_col: str,
    order_by: Sequence[str],
    ignore: Sequence[str] = (),
) -> DataFrame:
    """What a Type 1 update would do, as one row of counts.

    A winning change of a key already in the dimension is an update when it
    differs from the current row in any dimension column outside ``ignore``
    (NULL equals NULL, text and bytes exact), else unchanged.
    """
    valid = valid_changes(changes, [key])
    winners = latest_per_key(valid, [key], order_by)
    compared = [c for c in dim.columns if c.lower() not in {i.lower() for i in ignore} and c != key]
    cur = dim.select(F.col(key).alias("_k"), F.lit(True).alias("_present"), *[F.col(c).alias(f"_d_{c}") for c in compared])
    joined = winners.join(cur, winners[key].eqNullSafe(cur["_k"]), "left")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(c).eqNullSafe(F.col(f"_d_{c}"))
    present = F.col("_present").isNotNull()
    outcome = joined.agg(
        F.count(F.when(~present, 1)).alias("n_inserted"),
        F.count(F.when(present & ~same, 1)).alias("n_updated"),
        F.count(F.when(present & same, 1)).alias("n_unchanged"),
    )
    ids = changes.select(id_col, F.col(key).isNull().alias("_null_key")).distinct()
    id_counts = ids.agg(
        F.count(F.when(~F.col("_null_key"), 1)).alias("n_valid_changes"),
        F.count(F.when(F.col("_null_key"), 1)).alias("n_rejected"),
    )
    dim_rows = dim.agg(F.count(F.lit(1)).alias("n_dim"))
    cols = ["n_valid_changes", "n_rejected", "n_inserted", "n_updated", "n_unchanged", "n_dim"]
    total = sum_parts([id_counts, outcome, dim_rows], cols)
    return total.select(
        "n_valid_changes",
        "n_rejected",
        "n_inserted",
        "n_updated",
        "n_unchanged",
        (F.col("n_dim") - F.col("n_updated") - F.col("n_unchanged")).alias("n_untouched"),
        (F.col("n_dim") + F.col("n_inserted")).alias("n_result_rows"),
    )


def usable_changes(changes: DataFrame, key: str, required: Sequence[str] = ()) -> DataFrame:
    """Change rows that may be applied: key and every ``required`` column non-NULL."""
    cond = F.col(key).isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return changes.filter(cond)


def quarantine(
    spark: SparkSession, changes: DataFrame, table: str, id_col: str, key: str, required: Sequence[str] = ()
) -> DataFrame:
    """Add the change rows that cannot be applied, with their reason, to a
    quarantine table and return that table. A change that is rejected again
    replaces its earlier row."""
    rejects = rejected_changes(changes, id_col, key, required)
    warehouse.recover(spark, table)
    if not warehouse.table_exists(spark, table):
        return warehouse.replace_table(spark, table, rejects)
    again = rejects.select(id_col)
    return warehouse.replace_table(spark, table, lambda kept: kept.join(again, id_col, "left_anti").unionByName(rejects))


def publish_scd1(
    spark: SparkSession,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    replace_where: Column | None = None,
    stamp_column: str | None = None,
    as_of: datetime | str | None = None,
    quarantine_table: str | None = None,
    id_col: str | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Apply a change set to a published dimension table and publish the result.

    Unusable change rows (NULL key, or NULL in a ``required`` column) are set
    aside in ``quarantine_table`` when one is named, and never applied. The
    new dimension is written in full to a stage table while the published one
    stays in place, then swapped in (see :func:`wharf.sources.warehouse.replace_table`).
    A rerun after a stop at any step restores the published table from the
    kept copy and finishes with the same result.

    A dimension partitioned by buckets of its key (and no ``replace_where``,
    which may drop rows anywhere) is instead updated in place by
    :func:`wharf.sources.warehouse.merge_by_key`: only the partitions the
    changed keys fall into are rewritten, and a rerun gives the same table.
    """
    if quarantine_table is not None:
        if id_col is None or len(keys) != 1:
            raise ValueError("quarantine needs id_col and a single key column")
        quarantine(spark, changes, quarantine_table, id_col, keys[0], required)
    usable = changes
    if required:
        if len(keys) != 1:
            raise ValueError("required columns need a single key column")
        usable = usable_changes(changes, keys[0], required)
    layout = warehouse.key_partitioning(spark, table) if warehouse.table_exists(spark, table) else None
    if layout is not None and replace_where is None and sorted(layout[0]) == sorted(keys):
        warehouse.recover(spark, table)
        valid = valid_changes(usable, keys)
        winners = latest_per_key(valid, keys, order_by) if order_by else valid
        current = spark.table(table).drop(warehouse.BUCKET_COLUMN)
        warehouse.merge_by_key(spark, table, conform(winners, current, stamp_column, as_of))
        return spark.table(table).drop(warehouse.BUCKET_COLUMN)
    return warehouse.replace_table(
        spark,
        table,
        lambda current: scd1_upsert(current, usable, keys, order_by, replace_where, stamp_column, as_of),
    )
