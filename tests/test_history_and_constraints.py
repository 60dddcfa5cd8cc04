"""Version history, snapshot synchronisation, completed dimensions and constraint checks on small made-up rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from wharf.operators.constraints import constraint_violations
from wharf.operators.history import version_history
from wharf.operators.star import complete_dimension, unmatched_keys
from wharf.operators.sync import sync_snapshot
from wharf.sources import warehouse


def test_history_of_one_busy_key(spark):
    start = datetime(2024, 1, 1)
    dim = spark.createDataFrame([(1, "a", start), (2, "z", start)], "k long, city string, t timestamp_ntz")
    # Several versions within a day, days without any, and repeats that are dropped.
    values = ["a", "b", None, None, "c", "c", "a", "b"]
    times = [start + timedelta(hours=h) for h in (1, 2, 3, 30, 31, 100, 101, 200)]
    rows = [(i, 1, v, t, t) for i, (v, t) in enumerate(zip(values, times))]
    rows += [(50, 1, "late winner", times[-1], times[-1] + timedelta(1)), (51, 2, "fed", start, start), (52, None, "x", start, start), rows[2]]
    changes = spark.createDataFrame(rows, "id long, k long, city string, t timestamp_ntz, loaded timestamp_ntz")
    history = version_history(dim, changes, "k", "t", ["loaded", "id"]).orderBy("k", "valid_from").collect()
    one = [r for r in history if r.k == 1]
    assert [r.city for r in one] == ["a", "b", None, "c", "a", "late winner"]
    assert [r.valid_to for r in one] == [r.valid_from for r in one[1:]] + [None]
    assert [r.is_current for r in one] == [False] * 5 + [True]
    assert [(r.city, r.is_current) for r in history if r.k == 2] == [("fed", True)]


def test_second_sync_logs_nothing(spark, db):
    kind = "k long, v string, t timestamp_ntz"
    old, new = datetime(2024, 1, 1), datetime(2024, 2, 1)
    warehouse.load(spark.createDataFrame([(1, "a", old), (2, None, old), (3, "c", old)], kind), f"{db}.copy", "errorifexists")
    snapshot = spark.createDataFrame([(2, None, old), (3, "C", new), (4, "d", new)], kind)
    log = sync_snapshot(spark, f"{db}.copy", snapshot, "k", "t")
    assert {tuple(r) for r in log.collect()} == {(1, "delete", old, None), (3, "update", old, new), (4, "insert", None, new)}
    assert sorted(spark.table(f"{db}.copy").collect()) == sorted(snapshot.collect(), key=lambda r: r.k)
    n = log.count()
    assert sync_snapshot(spark, f"{db}.copy", snapshot, "k", "t").count() == 0
    assert n == log.count() == spark.table(f"{db}.copy_sync").count()


def test_dimension_gets_a_row_for_every_fact_key(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    fact = spark.createDataFrame([(1,), (1,), (7,), (7,), (None,)], "ref long")
    assert [tuple(r) for r in unmatched_keys(dim, "id", fact, "ref").collect()] == [(7, 0)]
    complete = complete_dimension(dim, "id", fact, "ref")
    assert {tuple(r) for r in complete.collect()} == {(1, "a"), (2, "b"), (7, None)}
    assert unmatched_keys(complete, "id", fact, "ref").count() == 0
    assert unmatched_keys(dim.union(dim), "id", fact.filter("ref = 1"), "ref").first().n == 2


def test_constraint_violations(spark):
    class Tables:
        def read(self, spark, name):
            rows = [(1, "é ", b"ab"), (1, "e", b"ab"), (None, None, b"abc"), (2, "abc", None)]
            return spark.createDataFrame(rows, "id long, name string, raw binary")

    catalog = spark.createDataFrame(
        [("s", "T", "ID", "PRI", "NO", None), ("s", "T", "Name", "", "NO", 2), ("s", "T", "Raw", "UNI", "YES", 2), ("S", "T", "ID", "", "NO", None)],
        "table_schema string, table_name string, column_name string, column_key string, is_nullable string, character_maximum_length long",
    )
    got = {tuple(r) for r in constraint_violations(spark, Tables(), catalog, "s").collect()}
    assert got == {("t", "id", 3, 1, 1, None, 0), ("t", "name", 3, 1, 0, 3, 1), ("t", "raw", 3, 0, 1, 3, 1)}
