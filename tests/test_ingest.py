"""Whole-schema ingestion from a hand-made catalog and source: routes, conversion, resume, failure."""

from __future__ import annotations

import pytest

from tests.conftest import stored_tables
from wharf.operators.ingest import conversion_frame, ingest_schema, plan_schema
from wharf.sources import warehouse

CATALOG_COLUMNS = (
    "table_schema string, table_name string, column_name string, ordinal_position int, "
    "column_type string, data_type string, is_nullable string, column_key string, character_maximum_length bigint"
)
CATALOG = [
    ("shop", "culture", "CultureID", 1, "varchar(6)", "varchar", "NO", "PRI", 6),
    ("shop", "culture", "Name", 2, "varchar(50)", "varchar", "NO", "", 50),
    ("shop", "address", "AddressID", 1, "int", "int", "NO", "PRI", None),
    ("shop", "address", "rowguid", 2, "varbinary(16)", "varbinary", "NO", "", 16),
    ("shop", "mixed", "Body", 2, "mediumblob", "mediumblob", "YES", "", None),
    ("shop", "mixed", "rowguid", 1, "varbinary(16)", "varbinary", "NO", "", 16),
    ("shop", "digest", "sha", 1, "binary(20)", "binary", "NO", "PRI", 20),
    ("other", "culture", "rowguid", 1, "varbinary(16)", "varbinary", "NO", "", 16),
]


class MemorySource:
    """Source tables held as DataFrames; ``broken`` tables fail to read."""

    def __init__(self, spark, broken=()):
        self.tables = {
            "culture": spark.createDataFrame([("en", "English"), ("", "Invariant")], "cultureid string, name string"),
            "address": spark.createDataFrame([(1, b"\x01" * 16), (2, b"\xff" * 16)], "addressid int, rowguid binary"),
            "mixed": spark.createDataFrame([(b"", b"\x00\x01"), (None, b"\x02")], "body binary, rowguid binary"),
            "digest": spark.createDataFrame([(b"\xaa" * 20,)], "sha binary"),
        }
        self.broken = set(broken)
        self.reads = []

    def read(self, spark, table):
        self.reads.append(table)
        if table in self.broken:
            raise OSError(f"cannot read {table}")
        return self.tables[table]


@pytest.fixture()
def cat(spark):
    return spark.createDataFrame(CATALOG, CATALOG_COLUMNS)


def test_plan_orders_columns_by_position(cat):
    plans = {p.table_name: p for p in plan_schema(cat, "shop")}
    assert plans["mixed"].route == "blob"
    assert plans["mixed"].columns == [("rowguid", True), ("Body", True)]
    assert plans["digest"].route == "plain"


def test_ingest_routes_converts_and_orders(spark, cat, db):
    src = MemorySource(spark)
    summary = {r["table_name"]: r for r in ingest_schema(spark, src, cat, "shop", db).collect()}
    assert {t: (r["route"], r["row_count"], list(r["converted_columns"])) for t, r in summary.items()} == {
        "address": ("varbinary", 2, ["rowguid"]),
        "culture": ("plain", 2, []),
        "digest": ("plain", 1, ["sha"]),
        "mixed": ("blob", 2, ["body", "rowguid"]),
    }
    mixed = spark.table(f"{db}.mixed")
    assert mixed.columns == ["rowguid", "body"]
    assert sorted((r["rowguid"], r["body"]) for r in mixed.collect()) == [("0001", ""), ("02", None)]
    assert spark.table(f"{db}.culture").columns == ["cultureid", "name"]
    assert [f.dataType.simpleString() for f in spark.table(f"{db}.address").schema.fields] == ["int", "string"]


def test_only_selected_routes(spark, cat, db):
    summary = ingest_schema(spark, MemorySource(spark), cat, "shop", db, routes=["blob"]).collect()
    assert [r["table_name"] for r in summary] == ["mixed"]
    assert stored_tables(spark, db) == {"mixed"}


def test_resume_keeps_finished_tables_and_rebuilds_unfinished(spark, cat, db):
    src = MemorySource(spark)
    ingest_schema(spark, src, cat.filter("table_name = 'culture'"), "shop", db)
    plan = {p.table_name: p for p in plan_schema(cat, "shop")}["address"]
    frame, _ = conversion_frame(src.read(spark, "address").limit(1), plan)
    warehouse.create_table(frame, warehouse.stage_name(f"{db}.address"), {warehouse.ROLE: "stage"})
    summary = {r["table_name"]: (r["row_count"], r["status"]) for r in ingest_schema(spark, src, cat, "shop", db).collect()}
    assert summary == {"culture": (2, "kept"), "address": (2, "loaded"), "mixed": (2, "loaded"), "digest": (1, "loaded")}
    again = {r["table_name"]: r["status"] for r in ingest_schema(spark, src, cat, "shop", db).collect()}
    assert set(again.values()) == {"kept"}
    assert stored_tables(spark, db) == {"culture", "address", "mixed", "digest"}


def test_existing_table_is_an_error_without_resume(spark, cat, db):
    ingest_schema(spark, MemorySource(spark), cat.filter("table_name = 'culture'"), "shop", db)
    with pytest.raises(RuntimeError):
        ingest_schema(spark, MemorySource(spark), cat.filter("table_name = 'culture'"), "shop", db, resume=False)


def test_one_failing_table_fails_the_job_after_the_others(spark, cat, db):
    with pytest.raises(RuntimeError, match="address"):
        ingest_schema(spark, MemorySource(spark, broken={"address"}), cat, "shop", db)
    assert stored_tables(spark, db) == {"culture", "mixed", "digest"}


class RangeReadingSource(MemorySource):
    """A source that also offers key-range reads, recording how each table was read."""

    def read_parallel(self, spark, table, column, partitions):
        self.reads.append((table, column, partitions))
        return self.tables[table].repartition(partitions)


def test_integer_keyed_tables_are_read_in_key_ranges(spark, cat, db):
    src = RangeReadingSource(spark)
    summary = {r["table_name"]: r["row_count"] for r in ingest_schema(spark, src, cat, "shop", db, read_partitions=4).collect()}
    assert summary == {"address": 2, "culture": 2, "digest": 1, "mixed": 2}
    assert ("address", "AddressID", 4) in src.reads
    assert "culture" in src.reads and "mixed" in src.reads and "digest" in src.reads


def test_source_timezone_converts_wall_clock_columns(spark, db):
    from datetime import datetime

    from wharf.operators.ingest import TablePlan

    df = spark.createDataFrame([(1, datetime(2024, 1, 1, 22, 0), b"\x01")], "id int, ts timestamp_ntz, g binary")
    plan = TablePlan("t", "varbinary", [("ID", False), ("Ts", False), ("g", True)])
    frame, converted = conversion_frame(df, plan, "America/Sao_Paulo")
    assert frame.columns == ["id", "ts", "g"] and converted == ["g"]
    assert [tuple(r) for r in frame.collect()] == [(1, datetime(2024, 1, 2, 1, 0), "01")]
