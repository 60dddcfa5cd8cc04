"""Address groups against brute force, and what an erasure leaves, on made-up rows and small tables."""

from __future__ import annotations

import random
import re

import pytest

from tests.conftest import data_folder
from tests.duck import assert_same, rows
from wharf.functions.binary import override_types
from wharf.jobs import privacy
from wharf.jobs.common import read
from wharf.operators import matching
from wharf.operators.erasure import ADDRESS_DATA, ORDER_DATA, erase_lapsed_customers
from wharf.operators.matching import match_groups
from wharf.sources import warehouse


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(records):
    typed = []
    for i, one, two, city in records:
        lines = [x for x in (one, two) if x is not None]
        text = re.sub(r"\s+", " ", " ".join([*lines, *([city] if city is not None else [])]).lower()).strip(" ")
        typed.append((i, re.sub("[^0-9]", "", "".join(lines)), text))
    group = list(range(len(typed)))
    for a, (_, digits, text) in enumerate(typed):
        for b in range(a):
            if digits == typed[b][1] and abs(len(text) - len(typed[b][2])) <= 2 and edits(text, typed[b][2]) <= 2:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    members = {g: [typed[k][0] for k in range(len(typed)) if group[k] == g] for g in group}
    return sorted((i, min(members[g]), len(members[g])) for (i, *_), g in zip(typed, group))


def test_groups_of_typed_addresses_equal_brute_force(spark):
    rng = random.Random(4)
    streets = ["Rua São João 12", "12 Main St", "1 2 main st", "Hauptstr. 7b", "Åsgatan", "東京都港区 5", "x", "", None]
    letters = "ae é1"

    def mistyped(text):
        for _ in range(rng.randint(0, 3)):
            if text:
                at = rng.randint(0, len(text))
                text = text[:at] + rng.choice(["", *letters]) + text[at + rng.randint(0, 1) :]
        return text

    records = [(i, mistyped(rng.choice(streets)), rng.choice([None, None, "Apt 3"]), mistyped(rng.choice(["Lund", "Porto  Alegre", None]))) for i in range(260)]
    records += [(500, "  12 MAIN\tst ", None, "LUND"), (500, "12 main st", None, "lund"), (501, None, None, None), (502, "abc", None, None), (503, "ab", None, None)]
    df = spark.createDataFrame(records, "id long, one string, two string, city string")
    got = match_groups(df, "id", ["one", "two"], "city").select("id", "group_id", "group_size")
    assert sorted(map(tuple, got.collect())) == brute_force(records)
    assert match_groups(df.limit(0), "id", ["one", "two"], "city").count() == 0


def test_chains_of_pairs_share_a_representative(spark):
    pairs = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(50, 60)] + [(200, 300)]
    roots = dict(map(tuple, matching.representatives(spark.createDataFrame(pairs, "a long, b long")).collect()))
    groups = [range(41), [*range(50, 60), 100], [200, 300]]
    assert set(roots) == {i for group in groups for i in group}
    assert [len({roots[i] for i in group}) for group in groups] == [1, 1, 1] and len(set(roots.values())) == 3


def test_keys_of_texts_carry_numbers_only(spark):
    texts = spark.createDataFrame([(1, 0, "12", "12 long street name")], "node long, letters long, digits string, text string")
    assert {kind for _, kind in matching.keyed(texts, matching.ASKED, 4).dtypes} == {"bigint"}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_erasure_log_matches_reference_sql(spark, folder_name):
    folder = data_folder(folder_name)
    assert_same(privacy.personal_data_erasure(spark, folder), privacy.ERASURE_SQL, folder)


def test_erasure_changes_nothing_else(spark, db, small):
    before = {name: override_types(read(spark, small, name), binary="hex") for name in ("order_header", "address")}
    for name, df in before.items():
        warehouse.load(df, f"{db}.{name}", "errorifexists")
    names = [f"{db}.order_header", f"{db}.address", f"{db}.log"]
    log = {tuple(r) for r in erase_lapsed_customers(spark, *names, "2023-01-01 00:00:00").collect()}
    after = {name: rows(spark.table(f"{db}.{name}")) for name in before}
    for name, key, values in (("order_header", "salesorderid", ORDER_DATA), ("address", "addressid", ADDRESS_DATA)):
        columns = before[name].columns
        expected = []
        for r in before[name].collect():
            hit = (name, r[key]) in log
            expected.append(tuple(values[c] if hit and c in values else r[c] for c in columns))
        assert rows(spark.createDataFrame(expected, before[name].schema)) == after[name]
    assert {tuple(r) for r in erase_lapsed_customers(spark, *names, "2023-01-01 00:00:00").collect()} == log
    assert {name: rows(spark.table(f"{db}.{name}")) for name in before} == after
    assert not [t.name for t in spark.catalog.listTables(db) if t.name.endswith(("__backup", "__stage"))]
