"""Continuous Type 1 upsert from a file stream: batch cuts, restarts, quarantine.

The change feed is made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from tests.conftest import stored_tables
from wharf.operators.scd import scd1_upsert
from wharf.sources import warehouse
from wharf.streaming.upsert import run_stream_upsert

FEED = "change_id bigint, k bigint, v string, m timestamp_ntz, l timestamp_ntz"
DIM = "k bigint, v string, m timestamp_ntz"
T = datetime(2025, 1, 1)


def _feed_rows():
    h = lambda n: T + timedelta(hours=n)
    return [
        (1, 1, "one-a", h(1), h(2)),
        (2, 1, "one-b", h(5), h(6)),
        (3, 1, "one-late-old", h(3), h(50)),  # arrives last, older change time: must not win
        (4, 2, "two", h(1), h(3)),
        (4, 2, "two", h(1), h(3)),             # redelivered copy
        (5, None, "nokey", h(1), h(4)),
        (6, 9, "new-key", h(2), h(7)),
        (7, 3, "older-than-dim", datetime(2000, 1, 1), h(8)),
    ]


def _expected(spark, dim):
    feed = spark.createDataFrame(_feed_rows(), FEED)
    return sorted(tuple(r) for r in scd1_upsert(dim, feed, ["k"], ["m", "l", "change_id"]).collect())


def _land(spark, folder, cuts):
    rows = sorted(_feed_rows(), key=lambda r: r[4])
    start = 0
    for end in [*cuts, len(rows)]:
        spark.createDataFrame(rows[start:end], FEED).coalesce(1).write.mode("append").parquet(folder)
        start = end


def _dim(spark, db):
    table = f"{db}.dim"
    df = spark.createDataFrame([(1, "one", T), (2, "two-old", T), (3, "three", T), (4, "four", T)], DIM)
    warehouse.load(df, table, "errorifexists")
    return table, df


def _run(spark, landing, table, root):
    stream = spark.readStream.schema(FEED).option("maxFilesPerTrigger", 1).parquet(landing)
    run_stream_upsert(spark, stream, table, ["k"], ["m", "l", "change_id"], checkpoint=f"{root}/ckpt",
                      quarantine_path=f"{root}/quarantine")


def test_result_independent_of_batch_cuts(spark):
    from wharf.jobs.common import run_database

    for cuts in ([], [1, 2, 3, 4, 5, 6, 7], [3]):
        root = tempfile.mkdtemp(prefix="run-")
        table, df = _dim(spark, run_database(spark, "s"))
        _land(spark, os.path.join(root, "landing"), cuts)
        _run(spark, os.path.join(root, "landing"), table, root)
        assert sorted(tuple(r) for r in spark.table(table).collect()) == _expected(spark, df)
        quarantined = spark.read.parquet(f"{root}/quarantine").collect()
        assert [r["change_id"] for r in quarantined] == [5]


def test_restart_neither_skips_nor_reapplies(spark, db):
    root = tempfile.mkdtemp(prefix="run-")
    landing = os.path.join(root, "landing")
    table, df = _dim(spark, db)
    rows = sorted(_feed_rows(), key=lambda r: r[4])
    spark.createDataFrame(rows[:4], FEED).coalesce(1).write.mode("append").parquet(landing)
    _run(spark, landing, table, root)
    spark.createDataFrame(rows[4:], FEED).coalesce(1).write.mode("append").parquet(landing)
    _run(spark, landing, table, root)
    _run(spark, landing, table, root)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == _expected(spark, df)
    assert stored_tables(spark, db) == {"dim"}


def test_a_new_stream_is_not_blocked_by_another_streams_progress(spark):
    from wharf.jobs.common import run_database

    table, df = _dim(spark, run_database(spark, "s"))
    first, second = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    rows = sorted(_feed_rows(), key=lambda r: r[4])
    spark.createDataFrame(rows[:2], FEED).coalesce(1).write.mode("append").parquet(f"{first}/landing")
    spark.createDataFrame(rows[:2], FEED).coalesce(1).write.mode("append").parquet(f"{first}/landing")
    _run(spark, f"{first}/landing", table, first)
    _land(spark, f"{second}/landing", [])
    _run(spark, f"{second}/landing", table, second)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == _expected(spark, df)


def test_key_partitioned_dimension(spark):
    from wharf.jobs.common import run_database

    root = tempfile.mkdtemp(prefix="run-")
    table = f"{run_database(spark, 's')}.dim"
    df = spark.createDataFrame([(1, "one", T), (2, "two-old", T), (3, "three", T), (4, "four", T)], DIM)
    warehouse.create_key_partitioned(df, table, ["k"], 8)
    _land(spark, os.path.join(root, "landing"), [2, 5])
    _run(spark, os.path.join(root, "landing"), table, root)
    _run(spark, os.path.join(root, "landing"), table, root)
    got = sorted(tuple(r) for r in spark.table(table).drop(warehouse.BUCKET_COLUMN).collect())
    assert got == _expected(spark, df)
