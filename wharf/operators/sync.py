"""Bringing a warehouse copy in line with a full snapshot of its source, deletions included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.session import run_token
from wharf.sources import warehouse


def snapshot_changes(copy: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Rows on one side only or different: the key, ``change``, and the rows ``old`` and ``new``.

    ``change`` is insert, update or delete. Columns compare exactly, with NULL equal to NULL.
    """
    old = copy.select(key, F.struct(*copy.columns).alias("old"))
    new = snapshot.select(key, F.struct(*copy.columns).alias("new"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    both = old.join(new, key, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(key, change.alias("change"), "old", "new")


def sync_snapshot(spark: SparkSession, table: str, snapshot: DataFrame, key: str, time: str) -> DataFrame:
    """Make ``table`` hold exactly the rows of ``snapshot`` (keys unique and not null).

    Returns the log of this sync: the key, ``change``, and ``time`` of the old and
    the new row. ``<table>_sync`` keeps the logs of all syncs, told apart by ``run``.
    The changes are written there before they are applied, so the snapshot is read
    once and may change meanwhile. The old copy stays until the new one is
    complete. A rerun after a stop ends in the same copy and logs what was still
    to do.
    """
    run, log = run_token(), f"{table}_sync"
    warehouse.recover(spark, table)
    changes = snapshot_changes(spark.table(table), snapshot, key).withColumn("run", F.lit(run))
    warehouse.load(changes, log, "append")
    logged = spark.table(log).where(F.col("run") == run)
    changed = logged.select(key)
    incoming = logged.filter("change <> 'delete'").select("new.*")
    warehouse.replace_table(spark, table, lambda copy: copy.join(changed, key, "left_anti").unionByName(incoming))
    return logged.select(key, "change", F.col(f"old.{time}").alias(f"old_{time}"), F.col(f"new.{time}").alias(f"new_{time}"))
