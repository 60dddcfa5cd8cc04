"""Type 1 updates on hand-made culture rows and composite keys."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wharf.operators.scd import change_summary, publish_scd1, scd1_merge, scd1_upsert
from wharf.sources import warehouse

T0 = datetime(2020, 1, 1)
AS_OF = datetime(2024, 1, 1)
SCHEMA = "cultureid string, name string, modified_at timestamp_ntz"


def _culture(spark):
    rows = [
        ("ar", "Arabic (old)", T0),
        ("ar-EG", "Arabic (Egypt)", T0),
        ("arn", "Mapudungun", T0),
        ("AR", "Arabic (earlier run)", T0),
        ("en", "English", T0),
        ("", "Invariant", T0),
        (None, "Unknown", T0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _change(spark):
    return spark.createDataFrame([("AR", "Arabic")], "cultureid string, name string")


def _as_dict(df):
    return {r["cultureid"]: (r["name"], r["modified_at"]) for r in df.collect()}


def test_keyed_upsert_replaces_exact_key_only(spark):
    out = scd1_upsert(_culture(spark), _change(spark), ["cultureid"], (), stamp_column="modified_at", as_of=AS_OF)
    got = _as_dict(out)
    assert out.count() == 7
    assert got["AR"] == ("Arabic", AS_OF)
    assert got["ar"] == ("Arabic (old)", T0) and got[None] == ("Unknown", T0) and got[""] == ("Invariant", T0)


def test_predicate_form_removes_matches_but_keeps_null(spark):
    out = scd1_upsert(
        _culture(spark), _change(spark), ["cultureid"], (),
        replace_where=F.col("cultureid").like("%ar%"), stamp_column="modified_at", as_of=AS_OF,
    )
    assert sorted(_as_dict(out), key=str) == sorted(["AR", "en", "", None], key=str)


def test_not_like_predicate_form_drops_null_keys_too(spark):
    contains = F.coalesce(F.col("cultureid").like("%ar%"), F.lit(True))
    out = scd1_upsert(_culture(spark), _change(spark), ["cultureid"], (), replace_where=contains,
                      stamp_column="modified_at", as_of=AS_OF)
    assert sorted(_as_dict(out)) == ["", "AR", "en"]


def test_rerun_is_idempotent(spark):
    once = scd1_upsert(_culture(spark), _change(spark), ["cultureid"], (), stamp_column="modified_at", as_of=AS_OF)
    twice = scd1_upsert(once, _change(spark), ["cultureid"], (), stamp_column="modified_at", as_of=AS_OF)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_empty_dimension_and_empty_changes(spark):
    empty_dim = spark.createDataFrame([], SCHEMA)
    out = scd1_upsert(empty_dim, _change(spark), ["cultureid"], (), stamp_column="modified_at", as_of=AS_OF)
    assert [tuple(r) for r in out.collect()] == [("AR", "Arabic", AS_OF)]
    no_changes = spark.createDataFrame([], "cultureid string, name string")
    same = scd1_upsert(_culture(spark), no_changes, ["cultureid"], (), stamp_column="modified_at", as_of=AS_OF)
    assert same.count() == 7


def test_composite_key_null_key_and_ordering(spark):
    dim = spark.createDataFrame(
        [(1, "a", "x", T0), (1, "b", "y", T0), (2, "a", "z", T0)], "k1 int, k2 string, v string, ts timestamp_ntz"
    )
    changes = spark.createDataFrame(
        [
            (1, "a", "old", datetime(2021, 1, 1), 1),
            (1, "a", "new", datetime(2022, 1, 1), 2),
            (None, "a", "lost", datetime(2023, 1, 1), 3),
            (3, "c", "ins", datetime(2021, 1, 1), 4),
        ],
        "k1 int, k2 string, v string, ts timestamp_ntz, cid int",
    )
    out = scd1_upsert(dim, changes, ["k1", "k2"], ["ts", "cid"])
    got = {(r["k1"], r["k2"]): r["v"] for r in out.collect()}
    assert got == {(1, "a"): "new", (1, "b"): "y", (2, "a"): "z", (3, "c"): "ins"}
    assert out.columns == ["k1", "k2", "v", "ts"]


def test_ties_resolved_by_later_ordering_columns(spark):
    dim = spark.createDataFrame([(1, "x")], "k int, v string")
    changes = spark.createDataFrame(
        [(1, "first", T0, T0, 10), (1, "second", T0, T0, 11), (1, "third", T0, datetime(2019, 1, 1), 99)],
        "k int, v string, m timestamp_ntz, l timestamp_ntz, cid int",
    )
    out = scd1_upsert(dim, changes, ["k"], ["m", "l", "cid"])
    assert [tuple(r) for r in out.collect()] == [(1, "second")]


def test_merge_keeps_dimension_types(spark):
    dim = spark.createDataFrame([(1, 5)], "k bigint, v int")
    winners = spark.createDataFrame([(2, 7)], "k int, v bigint")
    out = scd1_merge(dim, winners, ["k"])
    assert out.schema == dim.schema


def test_change_summary_counts(spark):
    dim = spark.createDataFrame([(1, "a", T0), (2, "b", T0), (3, "c", T0)], "k bigint, v string, ts timestamp_ntz")
    changes = spark.createDataFrame(
        [
            (10, 1, "a", datetime(2021, 1, 1)),   # same values: unchanged
            (11, 2, "B", datetime(2021, 1, 1)),   # case differs: updated
            (11, 2, "B", datetime(2021, 1, 1)),   # redelivered copy
            (12, 4, "d", datetime(2021, 1, 1)),   # new key
            (13, None, "e", datetime(2021, 1, 1)),  # rejected
        ],
        "cid int, k bigint, v string, ts timestamp_ntz",
    )
    row = change_summary(dim, changes, "k", "cid", ["ts", "cid"], ignore=["ts"]).first().asDict()
    assert row == {
        "n_valid_changes": 3, "n_rejected": 1, "n_inserted": 1, "n_updated": 1,
        "n_unchanged": 1, "n_untouched": 1, "n_result_rows": 4,
    }


def test_publish_twice_gives_one_row_per_key(spark, db):
    table = f"{db}.culture"
    warehouse.load(_culture(spark), table, "errorifexists")
    contains = F.coalesce(F.col("cultureid").like("%ar%"), F.lit(True))
    for _ in range(2):
        out = publish_scd1(spark, table, _change(spark), ["cultureid"], (), replace_where=contains,
                           stamp_column="modified_at", as_of=AS_OF)
    assert sorted(r["cultureid"] for r in out.collect()) == ["", "AR", "en"]
    assert not warehouse.table_exists(spark, warehouse.stage_name(table))
    assert not warehouse.table_exists(spark, warehouse.backup_name(table))


def test_order_by_required_for_raw_feeds(spark):
    from wharf.operators.changes import latest_per_key

    with pytest.raises(ValueError):
        latest_per_key(_change(spark), ["cultureid"], [])


def test_bucketed_dimension_is_not_shuffled_and_keeps_its_layout(spark, db):
    table = f"{db}.dim"
    dim = spark.range(2000).select(F.col("id").alias("k"), (F.col("id") % 7).cast("string").alias("v"))
    layout = warehouse.Buckets(8, ("k",))
    warehouse.load(dim, table, "errorifexists", layout)
    changes = spark.range(0, 4000, 3).select(F.col("id").alias("k"), F.lit("new").alias("v"), F.col("id").alias("o"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        merged = scd1_upsert(spark.table(table), changes, ["k"], ["o"])
        plan = merged._jdf.queryExecution().executedPlan().toString()
        dim_branch = plan.split("SortMergeJoin")[1].split("Sort [")[1]
        assert "Exchange" not in dim_branch and "dim" in dim_branch
        out = publish_scd1(spark, table, changes, ["k"], ["o"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert warehouse.bucket_layout(spark, table) == layout
    assert out.count() == 2000 + len(range(2001, 4000, 3))
    assert out.filter(F.col("v") == "new").count() == len(range(0, 4000, 3))


def test_publish_into_key_partitioned_dimension_touches_only_changed_partitions(spark, db):
    table = f"{db}.kp"
    dim = spark.range(400).select(F.col("id").alias("k"), F.lit("old").alias("v"), F.lit(T0).cast("timestamp_ntz").alias("ts"))
    warehouse.create_key_partitioned(dim, table, ["k"], 32)
    changes = spark.createDataFrame([(3, "new", None, 1), (3, "newer", None, 2), (None, "x", None, 3), (999, "ins", None, 4)],
                                    "k bigint, v string, ts timestamp_ntz, o int")
    for _ in range(2):
        out = publish_scd1(spark, table, changes, ["k"], ["o"], stamp_column="ts", as_of=AS_OF)
    rows = {r["k"]: (r["v"], r["ts"]) for r in out.drop(warehouse.BUCKET_COLUMN).collect()}
    assert len(rows) == 401
    assert rows[3] == ("newer", AS_OF) and rows[999] == ("ins", AS_OF) and rows[4] == ("old", T0)
