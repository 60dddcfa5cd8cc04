"""Merges into key-partitioned tables keep every row, wherever they are stopped."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wharf.operators.scd import publish_scd1, quarantine
from wharf.sources import warehouse


def numbers(spark, first, last, value):
    return spark.range(first, last).select(F.col("id").alias("k"), F.lit(value).alias("v"))


def content(spark, name):
    return {(r.k, r.v) for r in spark.table(name).select("k", "v").collect()}


@pytest.fixture()
def table(spark, db):
    warehouse.create_key_partitioned(numbers(spark, 0, 1000, "old"), f"{db}.t", ["k"], 4, {"wharf.mark": "7"})
    return f"{db}.t"


EXPECTED = {(k, "new" if k < 3 else "old") for k in range(1000)}


@pytest.mark.parametrize("step", ["create_table", "set_properties", "put_partitions", "drop_owned"])
def test_rerun_after_a_stop_equals_a_clean_run(spark, table, monkeypatch, step):
    changes = numbers(spark, 0, 3, "new")
    original = getattr(warehouse, step)

    def stop(*args, **kwargs):
        if step != "drop_owned" or args[1] == warehouse.merge_name(table) and warehouse.table_exists(spark, args[1]):
            raise KeyboardInterrupt
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, step, stop)
        warehouse.merge_by_key(spark, table, changes)
    warehouse.merge_by_key(spark, table, changes)
    assert content(spark, table) == EXPECTED


def test_partition_lost_during_the_overwrite_is_restored(spark, table, monkeypatch):
    def half_done(spark, name):
        bucket = spark.table(warehouse.merge_name(name)).first()[warehouse.BUCKET_COLUMN]
        spark.sql(f"ALTER TABLE {name} DROP PARTITION ({warehouse.BUCKET_COLUMN} = {bucket})")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse, "put_partitions", half_done)
        warehouse.merge_by_key(spark, table, numbers(spark, 0, 3, "new"))
    assert spark.table(table).count() < 1000
    warehouse.recover(spark, table)
    assert content(spark, table) == EXPECTED


def test_replacement_keeps_partitioning_and_properties(spark, table):
    shown = publish_scd1(spark, table, numbers(spark, 0, 3, "new"), ["k"], ["v"], replace_where=F.col("k") == 999)
    assert shown.columns == ["k", "v"]
    assert content(spark, table) == EXPECTED - {(999, "old")}
    assert warehouse.key_partitioning(spark, table) == (["k"], 4)
    assert warehouse.table_properties(spark, table)["wharf.mark"] == "7"


def test_quarantine_keeps_earlier_rejects(spark, db):
    def feed(change_id):
        return spark.createDataFrame([(change_id, None)], "change_id long, k long")

    for change_id in (1, 2, 2):
        kept = quarantine(spark, feed(change_id), f"{db}.rejects", "change_id", "k")
    assert sorted(r.change_id for r in kept.collect()) == [1, 2]
