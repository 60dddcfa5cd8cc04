"""Apply a change feed to a dimension table continuously (Type 1, no history).

The winning change per key is kept by Structured Streaming's own state: a
streaming aggregation of ``max(struct(order_by..., row))`` per key, emitted
in update mode, so each micro-batch carries only the keys whose winner
changed, already holding the winner over everything seen so far. Because the
maximum is associative and idempotent, the result does not depend on how the
feed is cut into batches, and redelivered copies change nothing.

Each micro-batch is merged into the published dimension. A dimension
partitioned by key buckets (:func:`wharf.sources.warehouse.create_key_partitioned`)
has only the partitions its changed keys fall into rewritten, so the cost
of a batch follows the batch, not the dimension; the batch id is recorded
after the merge, and a batch replayed after a stop in between is merged
again to the same result. Any other dimension goes through the staged
replacement (anti join on the changed keys plus the new rows), with the
batch id stored on the staged table so that it commits together with the
swap. A batch already recorded is skipped after a restart. Rows
without a key are written by a second query to a quarantine folder through
the exactly-once file sink.

The state holds one row per changed key. For very large key spaces run the
session with the RocksDB state store provider.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf.operators.scd import scd1_merge
from wharf.sources import warehouse

BATCH_PROP = "wharf.stream_batch"


def batch_property(checkpoint: str) -> str:
    """Table property holding the last batch applied by the stream with this
    checkpoint; another stream (another checkpoint) keeps its own count."""
    return f"{BATCH_PROP}.{hashlib.sha1(checkpoint.rstrip('/').encode()).hexdigest()[:16]}"


def _applied_batch(spark: SparkSession, table: str, prop: str) -> int:
    props = warehouse.table_properties(spark, table)
    return int(props.get(prop, "-1"))


def winners_stream(changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Streaming winners per key (valid keys only), as the feed's own columns."""
    valid = changes
    for k in keys:
        valid = valid.filter(F.col(k).isNotNull())
    packed = F.struct(*[F.col(c) for c in order_by], F.struct(*[F.col(c) for c in changes.columns]).alias("row"))
    return valid.groupBy(*keys).agg(F.max(packed).alias("_w"))


def start_stream_upsert(
    spark: SparkSession,
    changes: DataFrame,
    table: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    checkpoint: str,
    quarantine_path: str | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the queries that keep ``table`` current from the streaming ``changes``.

    ``checkpoint`` is a folder on shared storage holding the progress and
    state of both queries. With ``available_now`` the queries process what is
    there (in as many batches as the source allows) and stop.
    ``state_partitions`` sets the number of state partitions of a new
    checkpoint (by default the session's shuffle partitions); a stream keeps
    the number it started with across restarts.
    """
    prop = batch_property(checkpoint)
    partitioned = warehouse.key_partitioning(spark, table) is not None

    def apply(batch: DataFrame, batch_id: int) -> None:
        warehouse.recover(spark, table)
        if batch_id <= _applied_batch(spark, table, prop):
            return
        # The merge reads the batch twice (changed keys and new rows); keep it so
        # the stateful part of the micro-batch runs once.
        rows = batch.select("_w.row.*").persist()
        try:
            if partitioned:
                warehouse.merge_by_key(spark, table, rows)
                warehouse.set_properties(spark, table, {prop: str(batch_id)})
            else:
                merged = scd1_merge(spark.table(table), rows, keys)
                warehouse.write_stage(merged, table, {prop: str(batch_id)})
                warehouse.swap_in(spark, table)
                warehouse.cleanup(spark, table)
        finally:
            rows.unpersist()

    writer = (
        winners_stream(changes, keys, order_by)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/winners")
        .foreachBatch(apply)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    if state_partitions is None:
        queries = [writer.start()]
    else:
        with warehouse.session_conf(spark, "spark.sql.shuffle.partitions", str(state_partitions)):
            queries = [writer.start()]
    if quarantine_path is not None:
        cond = F.lit(False)
        for k in keys:
            cond = cond | F.col(k).isNull()
        q = (
            changes.filter(cond)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint}/quarantine")
            .option("path", quarantine_path)
        )
        q = q.trigger(availableNow=True) if available_now else q
        queries.append(q.start())
    return queries


def run_stream_upsert(*args, **kwargs) -> None:
    """Run :func:`start_stream_upsert` to completion (available-now mode)."""
    queries = start_stream_upsert(*args, available_now=True, **kwargs)
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed") from q.exception()
