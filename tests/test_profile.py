"""Profiles whose output is approximate or planned, checked against exact answers."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from wharf.jobs import reports
from wharf.jobs.common import SCHEMA, catalog, source
from wharf.operators import profile


def test_balanced_split_points_within_tolerance(spark, medium):
    points = sorted((r["boundary_index"], r["boundary"]) for r in reports.balanced_split_points(spark, medium).collect())
    assert [i for i, _ in points] == list(range(1, 8))
    keys = sorted(r[0] for r in duckdb.sql(f"SELECT salesorderid FROM '{medium}/order_detail.parquet'").fetchall())
    n = len(keys)
    present = set(keys)
    previous = None
    for i, b in points:
        assert b in present
        assert previous is None or b >= previous
        previous = b
        below = sum(1 for k in keys if k < b)
        upto = sum(1 for k in keys if k <= b)
        assert below <= (i / 8 + 0.01) * n
        assert upto >= (i / 8 - 0.01) * n


def test_cardinality_estimates_within_five_percent(spark, small):
    est = profile.column_cardinality_estimate(spark, source(small), catalog(spark, small), SCHEMA).collect()
    assert len(est) == 70
    con = duckdb.connect()
    for r in est:
        exact = con.execute(
            f"SELECT count(DISTINCT \"{r['column_name']}\") FROM '{small}/{r['table_name']}.parquet'"
        ).fetchone()[0]
        if exact == 0:
            assert r["approx_distinct"] == 0
        else:
            assert abs(r["approx_distinct"] - exact) <= 0.05 * exact, (r, exact)


def test_partition_ranges_cover_every_row_once(spark):
    df = spark.createDataFrame([(None,), (5,), (6,), (7,), (100,), (101,), (None,)], "k bigint")
    got = sorted(tuple(r) for r in profile.partition_ranges(df, "k", 4).collect())
    # lo = 5, hi = 101, size 97: bounds 5, 29, 53, 77, 102
    assert got == [(0, 5, 29, 5), (1, 29, 53, 0), (2, 53, 77, 0), (3, 77, 102, 2)]


def test_hot_keys_ties_go_to_smallest(spark):
    df = spark.createDataFrame([(3,), (3,), (1,), (1,), (2,), (None,), (None,), (None,)], "k bigint")
    got = [tuple(r) for r in profile.hot_keys([("t", df, ["k"])]).collect()]
    assert got == [("t", "k", 1, 2, 8, 0.25)]


def test_duplicate_content_with_long_and_short_values(spark):
    big = bytes(range(200)) * 5
    rows = [(1, big), (2, b"tiny"), (3, big), (4, b"tiny"), (5, None), (6, None), (7, b"unique"), (8, big)]
    df = spark.createDataFrame(rows, "id bigint, b binary")
    got = sorted(tuple(r) for r in profile.duplicate_content(df, "id", "b").collect())
    assert got == [(1, 1, 3, 1000), (2, 2, 2, 4), (3, 1, 3, 1000), (4, 2, 2, 4), (8, 1, 3, 1000)]


@pytest.mark.parametrize("table", ["product_photo", "document_file"])
def test_blob_profile_matches_exact_counts(spark, odd, table):
    prof = {r["column_name"]: r for r in profile.blob_size_profile(spark, source(odd), catalog(spark, odd), SCHEMA)
            .filter(F.col("table_name") == table).collect()}
    con = duckdb.connect()
    for col, r in prof.items():
        exact = con.execute(
            f"SELECT count(DISTINCT {col}), coalesce(sum(octet_length({col})), 0) FROM '{odd}/{table}.parquet'"
        ).fetchone()
        assert (r["n_distinct"], r["total_bytes"]) == exact


def test_cardinality_of_an_all_null_column_is_zero(spark):
    class OneTable:
        def read(self, spark_, table):
            return spark_.createDataFrame([(1, None), (2, None), (2, None)], "id bigint, note string")

    cat = spark.createDataFrame(
        [("s", "t", "id", 1, "bigint"), ("s", "t", "note", 2, "text")],
        "table_schema string, table_name string, column_name string, ordinal_position int, data_type string",
    )
    got = {r["column_name"]: r["approx_distinct"] for r in profile.column_cardinality_estimate(spark, OneTable(), cat, "s").collect()}
    assert got == {"id": 2.0, "note": 0.0}
