"""Post-build checks must report a damaged warehouse. The damage below is made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from wharf.operators import verify
from wharf.sources import warehouse

CATALOG = "table_schema string, table_name string, column_name string, ordinal_position int, data_type string, column_key string"


class Source:
    def __init__(self, spark):
        self.df = spark.createDataFrame(
            [(1, "a", b"\x00\xff", b"\x01"), (2, "b", None, b"\x02"), (3, "c", b"", b"\x03")],
            "id bigint, name string, blob binary, guid binary",
        )

    def read(self, spark, table):
        return self.df


def _catalog(spark):
    return spark.createDataFrame(
        [
            ("s", "t", "ID", 1, "int", "PRI"),
            ("s", "t", "Name", 2, "varchar", ""),
            ("s", "t", "Blob", 3, "longblob", ""),
            ("s", "t", "Guid", 4, "binary", ""),
            ("s", "t", "Gone", 5, "int", ""),
        ],
        CATALOG,
    )


def test_schema_conformance_statuses(spark, db):
    damaged = Source(spark).df.select(
        "id", F.hex("blob").alias("blob"), F.col("name"), F.col("guid"), F.lit(1).alias("extra")
    )
    warehouse.load(damaged, f"{db}.t", "errorifexists")
    got = {r["column_name"]: (r["catalog_position"], r["warehouse_position"], r["status"])
           for r in verify.schema_conformance_check(spark, _catalog(spark), "s", db).collect()}
    assert got == {
        "id": (1, 1, "ok"),
        "name": (2, 3, "moved"),
        "blob": (3, 2, "moved"),
        "guid": (4, 4, "not_converted"),
        "gone": (5, None, "missing"),
        "extra": (None, 5, "extra"),
    }


def test_binary_roundtrip_counts_damage(spark, db):
    src = Source(spark)
    stored = src.df.select("id", "name", F.hex("blob").alias("blob"), F.hex("guid").alias("guid"))
    damaged = (
        stored.filter(F.col("id") != 3)
        .withColumn("blob", F.when(F.col("id") == 1, F.lit("00FE")).otherwise(F.col("blob")))
        .withColumn("guid", F.when(F.col("id") == 2, F.lit(None)).otherwise(F.col("guid")))
    )
    warehouse.load(damaged, f"{db}.t", "errorifexists")
    cat = _catalog(spark).filter(F.col("column_name") != "Gone")
    got = {r["column_name"]: (r["n_values"], r["n_mismatch"]) for r in verify.binary_roundtrip_check(spark, src, cat, "s", db).collect()}
    # blob: id 1 decodes to other bytes, id 3 lost; guid: id 2 lost its value, id 3 lost.
    assert got == {"blob": (2, 2), "guid": (3, 2)}


def test_reconciliation_flags_a_lost_row(spark, db):
    src = Source(spark)
    warehouse.load(src.df.filter("id < 3").select("id", "name", F.hex("blob").alias("blob"), F.hex("guid").alias("guid")), f"{db}.t", "errorifexists")
    row = verify.ingest_reconciliation(spark, src, _catalog(spark), "s", db).first()
    assert (row["source_rows"], row["warehouse_rows"], int(row["source_key_sum"]), int(row["warehouse_key_sum"]), row["matches"]) == (3, 2, 6, 3, False)


def test_binary_roundtrip_pairs_rows_by_a_key_of_two_columns(spark, db):
    class Photos:
        def read(self, spark, table):
            rows = [(1, b"\x01", "same", b"a"), (1, b"\x02", "same", b"b"), (2, b"\x01", "same", None)]
            return spark.createDataFrame(rows, "album bigint, tag binary, name string, photo binary")

    columns = [("album", "int", "PRI"), ("tag", "binary", "PRI"), ("name", "varchar", ""), ("photo", "blob", "")]
    cat = spark.createDataFrame([("s", "t", name, at, kind, key) for at, (name, kind, key) in enumerate(columns, 1)], CATALOG)
    stored = Photos().read(spark, "t").select("album", F.hex("tag").alias("tag"), "name", F.hex("photo").alias("photo"))
    warehouse.load(stored, f"{db}.t", "errorifexists")
    got = {r.column_name: (r.n_values, r.n_mismatch) for r in verify.binary_roundtrip_check(spark, Photos(), cat, "s", db).collect()}
    assert got == {"tag": (3, 0), "photo": (2, 0)}
