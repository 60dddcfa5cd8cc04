"""Repairs, maintained summaries, surrogate keys and file layout on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.duck import assert_same, rows
from wharf.jobs import reports, sales
from wharf.operators import repair, summary
from wharf.operators.clustering import file_ranges, write_clustered
from wharf.operators.surrogates import LOADS, assign_keys
from wharf.sources import warehouse

SCHEMA = "k long, a string, n double"


@pytest.mark.parametrize("few", [1, 100_000])
def test_repair_finds_every_difference_once(spark, db, monkeypatch, few):
    monkeypatch.setattr(repair, "FEW_ROWS", few)
    source = {k * 37: (str(k), None if k % 3 else 0.5) for k in range(-50, 400)}
    copy = [(k, *v) for k, v in source.items()]
    copy[5] = (copy[5][0], None, copy[5][2])
    copy[200] = (copy[200][0], copy[200][1] + " ", copy[200][2])
    lost = copy.pop(100)[0]
    copy += [copy[300]] * 2 + [(10**15, "x", 1.0), (1, "y", None), (1, "z", None), (None, "no key", 1.0)]
    expected = {
        (copy[5][0], "changed", 1), (copy[199][0], "changed", 1), (lost, "missing", 0), (copy[300][0], "repeated", 3),
        (10**15, "extra", 1), (1, "extra", 2), (None, "extra", 1),
    }
    wanted = spark.createDataFrame([(k, *v) for k, v in source.items()], SCHEMA)
    table = f"{db}.copy"
    warehouse.load(spark.createDataFrame(copy, SCHEMA), table, "errorifexists")
    assert {tuple(r) for r in repair.repair_table(spark, table, wanted, "k").collect()} == expected
    assert rows(spark.table(table)) == rows(wanted)
    assert repair.repair_table(spark, table, wanted, "k").count() == 0
    assert spark.table(f"{table}_repairs").count() == len(expected)


def test_repair_of_empty_tables(spark, db):
    wanted = spark.createDataFrame([(1, "a", None)], SCHEMA)
    warehouse.load(wanted.limit(0), f"{db}.copy", "errorifexists")
    assert repair.repair_table(spark, f"{db}.copy", wanted.limit(0), "k").count() == 0
    assert [r.difference for r in repair.repair_table(spark, f"{db}.copy", wanted, "k").collect()] == ["missing"]
    assert [r.difference for r in repair.repair_table(spark, f"{db}.copy", wanted.limit(0), "k").collect()] == ["extra"]


def test_summary_follows_changes(spark, db):
    rng = random.Random(2)
    line = lambda: (rng.randint(1, 3), datetime(2024, rng.randint(1, 3), 5), rng.randint(1, 4), Decimal(rng.randint(1, 99999)).scaleb(-4), Decimal("0.05"))
    schema = "productid long, orderdate timestamp_ntz, orderqty int, unitprice decimal(19,4), unitpricediscount decimal(19,4)"
    lines = [line() for _ in range(12)]
    table = f"{db}.summary"
    summary.create_summary(spark, table, spark.createDataFrame(lines, schema))
    for batch in (1, 2, 3):
        gone = lines[: 12 if batch == 3 else 4]
        new = [line() for _ in range(0 if batch == 3 else 4)] + ([(*gone[0][:2], 9, *gone[0][3:])] if batch < 3 else [])
        lines = lines[len(gone) :] + new
        changes = spark.createDataFrame([(*x, -1) for x in gone] + [(*x, 1) for x in new], schema + ", sign int")
        summary.apply_line_changes(spark, table, changes, batch)
        again = summary.apply_line_changes(spark, table, changes, batch)
        expected = defaultdict(lambda: [0, 0, Decimal(0)])
        for product, date, n, price, discount in lines:
            for i, x in enumerate((1, n, n * price * (1 - discount))):
                expected[product, f"{date:%Y-%m}"][i] += x
        assert {(r.productid, r.month): [r.n_lines, r.units, r.revenue] for r in again.collect()} == expected
    with pytest.raises(ValueError, match="missing"):
        summary.apply_line_changes(spark, table, changes, 5)


def test_surrogate_keys_have_no_gaps_and_stay(spark, db):
    table = f"{db}.keys"
    loads = [["b", "a", None, "a"], ["c", "a", "0", "c"], [], ["z", "y"]]
    seen: dict = {}
    for number, ids in enumerate(loads, 1):
        df = spark.createDataFrame([(i, 1) for i in ids], "id string, other int").repartition(3)
        first = rows(assign_keys(spark, table, df, "id", "key", number))
        warehouse.set_properties(spark, table, {LOADS: str(number - 1)})  # as after a stop just before the end
        keys = assign_keys(spark, table, df, "id", "key", number)
        assert rows(keys) == first == rows(assign_keys(spark, table, df, "id", "key", number))
        got = {r.id: r.key for r in keys.collect()}
        assert got.items() >= seen.items() and sorted(got.values()) == list(range(1, len(got) + 1))
        assert set(got) == set(seen) | {i for i in ids if i}
        seen = got
    with pytest.raises(ValueError, match="missing"):
        assign_keys(spark, table, df, "id", "key", 9)


def test_clustered_files_are_even_and_narrow(spark, db):
    start = datetime(2024, 1, 1)
    skewed = F.when(F.col("id") % 6 == 0, 7).otherwise((F.col("id") * 7919) % 1000)
    df = spark.range(9000).select(
        "id", skewed.alias("a"), F.when(F.col("id") % 50 > 0, (F.col("id") * 104729) % 5000 - 900).alias("b"),
    )
    df = df.withColumn("t", F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), (F.col("a") * 3 + F.col("id") % 500).cast("int")))
    write_clustered(spark, df, f"{db}.fact", ["a", "b", "t"], 3)
    stored = spark.table(f"{db}.fact")
    assert rows(stored) == rows(df)
    files = file_ranges(stored, ["a", "b", "t"]).collect()
    assert len(files) == 27 and sum(f.n_rows for f in files) == 9000 and max(f.n_rows for f in files) < 2 * 9000 / 27
    data = df.collect()
    for c in ("a", "b", "t"):
        hits = [sum(f[f"min_{c}"] <= r[c] <= f[f"max_{c}"] for f in files) for r in data if r[c] is not None]
        assert sum(hits) / len(hits) / len(files) < 0.5


def test_clustered_sales_files_skip(spark, medium):
    files = sales.sales_fact_clustered(spark, medium).collect()
    n = sum(f.n_rows for f in files)
    assert len(files) <= 64 and max(f.n_rows for f in files) <= 2 * n / len(files)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_retention_matches_reference_sql(spark, folder_name):
    from tests.conftest import data_folder

    folder = data_folder(folder_name)
    assert_same(reports.customer_retention(spark, folder), reports.RETENTION_SQL, folder)
