"""Warehouse tables: save modes, inserts, previews and the staged replacement under failures."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import stored_tables
from wharf.sources import warehouse


def _orders(spark, n=50):
    return spark.range(n).select(F.col("id").alias("k"), (F.col("id") % 5).alias("status"))


def test_create_fails_when_table_exists(spark, db):
    name = f"{db}.t"
    warehouse.load(_orders(spark), name, "errorifexists")
    with pytest.raises(Exception):
        warehouse.load(_orders(spark), name, "errorifexists")
    with pytest.raises(Exception):
        warehouse.create_table(_orders(spark), name)
    warehouse.load(_orders(spark, 10), name, "append")
    assert spark.table(name).count() == 60


def test_insert_rows_by_position(spark, db):
    name = f"{db}.c"
    warehouse.load(spark.createDataFrame([("en", "English", datetime(2020, 1, 1))], "id string, name string, ts timestamp_ntz"), name, "errorifexists")
    warehouse.insert_rows(spark, name, [("xx", "Test", datetime(2025, 6, 1))])
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [
        ("en", "English", datetime(2020, 1, 1)),
        ("xx", "Test", datetime(2025, 6, 1)),
    ]


def test_preview_is_repeatable(spark):
    df = spark.range(100).select((99 - F.col("id")).alias("k"))
    assert [r["k"] for r in warehouse.preview(df, 5, ["k"]).collect()] == [0, 1, 2, 3, 4]


def test_replace_reading_itself(spark, db):
    name = f"{db}.t"
    warehouse.load(_orders(spark), name, "errorifexists")
    out = warehouse.replace_table(spark, name, lambda cur: cur.filter(F.col("status") == 0))
    assert sorted(r["k"] for r in out.collect()) == list(range(0, 50, 5))
    assert stored_tables(spark, db) == {"t"}


def _keep_status0(cur):
    return cur.filter(F.col("status") == 0)


@pytest.mark.parametrize("stop_after", ["stage", "moved_aside", "published"])
def test_rerun_after_stop_at_each_step(spark, db, stop_after):
    name = f"{db}.t"
    warehouse.load(_orders(spark), name, "errorifexists")
    # Interrupted run, performed step by step.
    warehouse.recover(spark, name)
    warehouse.write_stage(_keep_status0(spark.table(name)), name)
    if stop_after in ("moved_aside", "published"):
        warehouse.set_properties(spark, name, {warehouse.ROLE: "backup"})
        warehouse.rename(spark, name, warehouse.backup_name(name))
    if stop_after == "published":
        warehouse.rename(spark, warehouse.stage_name(name), name)
    # Old or new rows are always recoverable.
    present = stored_tables(spark, db)
    assert "t" in present or "t__backup" in present
    out = warehouse.replace_table(spark, name, _keep_status0)
    assert sorted(r["k"] for r in out.collect()) == list(range(0, 50, 5))
    assert stored_tables(spark, db) == {"t"}


def test_stage_left_unmarked_is_discarded(spark, db):
    name = f"{db}.t"
    warehouse.load(_orders(spark), name, "errorifexists")
    warehouse.create_table(_orders(spark, 3), warehouse.stage_name(name), {warehouse.ROLE: "stage"})
    out = warehouse.replace_table(spark, name, _keep_status0)
    assert out.count() == 10


def test_foreign_tables_are_never_dropped(spark, db):
    name = f"{db}.t"
    warehouse.load(_orders(spark), name, "errorifexists")
    warehouse.load(_orders(spark, 3), warehouse.stage_name(name), "errorifexists")
    with pytest.raises(RuntimeError):
        warehouse.replace_table(spark, name, _keep_status0)
    assert spark.table(warehouse.stage_name(name)).count() == 3


def test_publish_new_records_row_count(spark, db):
    name = f"{db}.n"
    assert warehouse.publish_new(spark, _orders(spark, 7), name) == 7
    assert warehouse.table_properties(spark, name)[warehouse.ROW_COUNT] == "7"
    with pytest.raises(RuntimeError):
        warehouse.publish_new(spark, _orders(spark, 7), name)


def _partition_files(spark, name):
    import glob
    import os

    loc = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first()[1].replace("file:", "")
    return {os.path.basename(p): sorted(os.listdir(p)) for p in glob.glob(os.path.join(loc, "_bucket=*"))}


def test_merge_by_key_rewrites_only_touched_partitions(spark, db):
    name = f"{db}.p"
    warehouse.create_key_partitioned(_orders(spark, 500), name, ["k"], 16)
    assert warehouse.key_partitioning(spark, name) == (["k"], 16)
    before = _partition_files(spark, name)
    rows = spark.createDataFrame([(7, 99), (10_000, 1)], "k bigint, status bigint")
    touched = warehouse.merge_by_key(spark, name, rows)
    after = _partition_files(spark, name)
    assert touched == sum(1 for p in after if after[p] != before.get(p)) <= 2
    got = {r["k"]: r["status"] for r in spark.table(name).collect()}
    assert len(got) == 501 and got[7] == 99 and got[10_000] == 1 and got[8] == 3
    first = sorted(tuple(r) for r in spark.table(name).collect())
    warehouse.merge_by_key(spark, name, rows)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == first


def test_merge_by_key_needs_the_layout(spark, db):
    name = f"{db}.plain"
    warehouse.load(_orders(spark, 5), name, "errorifexists")
    with pytest.raises(ValueError):
        warehouse.merge_by_key(spark, name, _orders(spark, 1))


def test_every_write_path_compresses_with_zstd(spark, db):
    import glob

    def files(name):
        loc = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first()[1].replace("file:", "")
        return glob.glob(f"{loc}/**/*.parquet", recursive=True)

    warehouse.load(_orders(spark, 20), f"{db}.a", "errorifexists")
    warehouse.insert_rows(spark, f"{db}.a", [(100, 1)])
    warehouse.publish_new(spark, _orders(spark, 20), f"{db}.b", buckets=warehouse.Buckets(4, ("k",)))
    warehouse.create_key_partitioned(_orders(spark, 20), f"{db}.c", ["k"], 4)
    warehouse.merge_by_key(spark, f"{db}.c", _orders(spark, 3))
    for name in ("a", "b", "c"):
        paths = files(f"{db}.{name}")
        assert paths and all(p.endswith(".zstd.parquet") for p in paths), (name, paths)
