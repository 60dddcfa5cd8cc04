"""Keys and references found in data, against brute force on small made-up tables."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from wharf.operators import keys


def brute_force_keys(rows, columns):
    found = []
    for size in range(1, len(columns) + 1):
        for places in combinations(range(len(columns)), size):
            if not any(set(k) <= set(places) for k in found) and len({tuple(r[i] for i in places) for r in rows}) == len(rows):
                found.append(places)
    return {tuple(columns[i] for i in k) for k in found}


@pytest.mark.parametrize("evidence", [0, 5, 1000])
def test_minimal_keys_equal_brute_force(spark, monkeypatch, evidence):
    monkeypatch.setattr(keys, "EVIDENCE_ROWS", evidence)
    rng = random.Random(evidence)
    columns = ["a", "b c", "d", "e", "f"]
    rows = list({tuple(rng.choice([None, 0, 1, 2, 3, 4]) for _ in columns) for _ in range(70)})
    schema = ", ".join(f"`{c}` int" for c in columns)
    assert set(keys.minimal_keys(spark.createDataFrame(rows, schema))) == brute_force_keys(rows, columns)
    assert keys.minimal_keys(spark.createDataFrame(rows + rows[:1], schema)) == []


def test_minimal_keys_with_few_rows_seen_of_each_set(spark, monkeypatch):
    monkeypatch.setattr(keys, "EVIDENCE_ROWS", 0)
    monkeypatch.setattr(keys, "SHARED_ROWS", 30)
    rng = random.Random(7)
    columns = ["a", "b", "c", "d"]
    rows = list({tuple(rng.choice([None, *range(9)]) for _ in columns) for _ in range(150)})
    df = spark.createDataFrame(rows, "a int, b int, c int, d int")
    assert set(keys.minimal_keys(df)) == brute_force_keys(rows, columns)


def test_keys_of_wide_tables_are_found_without_trying_all_column_sets(spark):
    same = [F.lit(i).alias(f"same{i}") for i in range(40)]
    df = spark.range(60).select(*same, "id", (F.col("id") % 6).alias("sixth"), F.floor(F.col("id") / 6).alias("tens"))
    assert keys.minimal_keys(df) == [("id",), ("sixth", "tens")]


def test_exact_comparison_of_key_values(spark):
    df = spark.createDataFrame([("a", b"x", None, 1), ("A", b"x", None, 1), ("a ", b"x", 1.0, 1)], "t string, b binary, n double, i int")
    assert keys.minimal_keys(df) == [("t",)]
    assert keys.minimal_keys(df.where("t = 'a'")) == [("t",), ("b",), ("n",), ("i",)]


def test_references_share_values_with_keys(spark):
    long_text = "x" * 40
    parents = spark.createDataFrame([(1, "a"), (2, "A"), (3, long_text)], "Id long, code string")
    children = spark.createDataFrame([(1, 1, "a"), (2, 1, long_text), (3, 9, "b"), (4, None, None)], "child int, Parent short, code string")
    codes = spark.createDataFrame([("a",), (long_text,), ("1",)], "code string")
    got = keys.foreign_keys({"Parents": parents, "children": children, "codes": codes}, {"Parents": "id", "codes": "Code"})
    assert {tuple(r) for r in got.collect()} == {
        ("children", "child", "parents", "id", 4, 1), ("children", "parent", "parents", "id", 2, 1),
        ("children", "code", "codes", "code", 3, 1), ("parents", "code", "codes", "code", 3, 1),
    }
