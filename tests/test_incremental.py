"""Incremental import by watermark: selection, merge by key, commit and rerun."""

from __future__ import annotations

from datetime import datetime

from wharf.functions.binary import override_types
from wharf.operators.incremental import WATERMARK, committed_watermark, incremental_merge
from wharf.sources import warehouse

SCHEMA = "id bigint, v string, guid binary, modified timestamp_ntz"
W = "2024-12-01 00:00:00"


def _source(spark):
    rows = [
        (1, "a", b"\x01", datetime(2024, 11, 1)),
        (2, "b-new", b"\x02", datetime(2025, 1, 5)),   # late update of an old order
        (3, "c", b"\x03", datetime(2024, 12, 1)),      # exactly at the watermark: not selected
        (4, "d", b"\x04", datetime(2024, 12, 2)),      # new key
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_and_watermark_commit(spark, db):
    table = f"{db}.orders"
    old = spark.createDataFrame([(1, "a", b"\x01", datetime(2024, 11, 1)), (2, "b", b"\x02", datetime(2024, 10, 1)),
                                 (3, "c", b"\x03", datetime(2024, 12, 1))], SCHEMA)
    warehouse.load(override_types(old, binary="hex"), table, "errorifexists")
    warehouse.set_properties(spark, table, {WATERMARK: W})
    selected, mark = incremental_merge(spark, _source(spark), table, "id", "modified", W)
    assert sorted((r["id"], r["guid"]) for r in selected.collect()) == [(2, "02"), (4, "04")]
    assert mark == datetime(2025, 1, 5)
    assert committed_watermark(spark, table, W) == mark
    merged = sorted((r["id"], r["v"]) for r in spark.table(table).collect())
    assert merged == [(1, "a"), (2, "b-new"), (3, "c"), (4, "d")]
    # A rerun starts from the committed watermark: nothing new, table unchanged.
    again, mark2 = incremental_merge(spark, _source(spark), table, "id", "modified", W)
    assert again.count() == 0 and mark2 == mark
    assert sorted((r["id"], r["v"]) for r in spark.table(table).collect()) == merged


def test_key_partitioned_copy(spark, db):
    table = f"{db}.orders_p"
    old = spark.createDataFrame([(1, "a", b"\x01", datetime(2024, 11, 1)), (2, "b", b"\x02", datetime(2024, 10, 1))], SCHEMA)
    warehouse.create_key_partitioned(override_types(old, binary="hex"), table, ["id"], 4, {WATERMARK: W})
    selected, mark = incremental_merge(spark, _source(spark), table, "id", "modified", W)
    assert sorted(r["id"] for r in selected.collect()) == [2, 4]
    assert committed_watermark(spark, table, W) == mark == datetime(2025, 1, 5)
    merged = sorted((r["id"], r["v"], r["guid"]) for r in spark.table(table).collect())
    assert merged == [(1, "a", "01"), (2, "b-new", "02"), (4, "d", "04")]
