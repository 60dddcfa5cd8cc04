"""Change-feed operators against brute-force Python versions on a made-up feed.

The feed below is invented for the test: redelivered copies, NULL keys,
NULL times, ties on the change time and late arrivals.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from wharf.operators import changes as ch

SCHEMA = "change_id bigint, k bigint, v string, m timestamp_ntz, l timestamp_ntz"
BASE = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def feed_rows():
    rnd = random.Random(7)
    rows = []
    for cid in range(300):
        k = None if rnd.random() < 0.03 else rnd.randrange(40)
        m = None if rnd.random() < 0.02 else BASE + timedelta(hours=rnd.randrange(0, 200, 5))
        lag = rnd.choice([1, 2, 3, 30, 400]) if m is not None else 0
        l = (m or BASE) + timedelta(hours=lag, minutes=rnd.randrange(60))
        row = (cid, k, rnd.choice(["a", "b", " b", "B", None]), m, l)
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)
    return rows


@pytest.fixture()
def feed(spark, feed_rows):
    return spark.createDataFrame(feed_rows, SCHEMA)


def _distinct(rows):
    return list({r[0]: r for r in rows}.values())


def test_latest_per_key(feed, feed_rows):
    got = {r["k"]: tuple(r) for r in ch.change_set_latest_per_key(feed, ["k"], ["m", "l", "change_id"]).collect()}
    expected = {}
    rank = lambda r: (r[3] is not None, r[3] or BASE, r[4], r[0])  # NULL time ranks lowest
    for r in _distinct(feed_rows):
        if r[1] is None:
            continue
        if r[1] not in expected or rank(r) > rank(expected[r[1]]):
            expected[r[1]] = r
    assert got == expected


def test_key_conflicts(feed, feed_rows):
    got = {r["k"]: (r["n_changes"], r["top_tied"]) for r in ch.change_key_conflicts(feed, "k", "change_id", "m").collect()}
    per_key = {}
    for r in _distinct(feed_rows):
        if r[1] is not None:
            per_key.setdefault(r[1], []).append(r)
    expected = {}
    for k, rs in per_key.items():
        if len(rs) >= 2:
            times = [r[3] for r in rs if r[3] is not None]
            top = max(times) if times else None
            expected[k] = (len(rs), top is not None and sum(1 for r in rs if r[3] == top) >= 2)
    assert got == expected


def test_late_changes(feed, feed_rows):
    got = {r["change_id"]: (round(r["lag_hours"], 6), r["is_late"], r["out_of_order"]) for r in
           ch.late_changes(feed, "k", "change_id", "m", "l").collect()}
    valid = [r for r in _distinct(feed_rows) if r[1] is not None]
    expected = {}
    for r in valid:
        lag = None if r[3] is None else (r[4] - r[3]).total_seconds() / 3600
        late = lag is not None and lag > 24
        ooo = r[3] is not None and any(
            o[1] == r[1] and o[3] is not None and o[3] > r[3] and o[4] < r[4] for o in valid
        )
        if late or ooo:
            expected[r[0]] = (round(lag, 6), late, ooo)
    assert got == expected


def test_duplicate_deliveries(spark, feed, feed_rows):
    got = {r["change_id"]: (r["copies"], r["identical"]) for r in ch.duplicate_deliveries(feed, "change_id").collect()}
    counts = {}
    for r in feed_rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
    assert got == {cid: (n, True) for cid, n in counts.items() if n > 1}
    # A redelivery that differs (only in a NULL) is not identical.
    odd = spark.createDataFrame([(1, 1, None, BASE, BASE), (1, 1, "x", BASE, BASE)], SCHEMA)
    assert [tuple(r) for r in ch.duplicate_deliveries(odd, "change_id").collect()] == [(1, 2, False)]


def test_rejected_changes(spark):
    rows = [(1, None, "a", BASE, BASE), (1, None, "a", BASE, BASE), (2, 5, None, BASE, BASE), (3, 5, "x", None, BASE), (4, 6, "y", BASE, BASE)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in ch.rejected_changes(df, "change_id", "k", ["v", "m"]).collect())
    assert got == [(1, None, "null_key"), (2, 5, "null_required"), (3, 5, "null_required")]


def test_late_changes_for_a_hot_key_within_hours_and_days(spark):
    # Made-up feed: one key holds most changes, many within the same hour and day.
    rnd = random.Random(11)
    rows = []
    for cid in range(400):
        k = 1 if cid % 5 else rnd.randrange(2, 6)
        m = BASE + timedelta(minutes=rnd.randrange(0, 3 * 24 * 60))
        l = m + timedelta(minutes=rnd.choice([1, 5, 90, 2000]))
        rows.append((cid, k, "v", m, l))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["change_id"]: (r["is_late"], r["out_of_order"]) for r in ch.late_changes(df, "k", "change_id", "m", "l").collect()}
    expected = {}
    for r in rows:
        late = (r[4] - r[3]).total_seconds() / 3600 > 24
        ooo = any(o[1] == r[1] and o[3] > r[3] and o[4] < r[4] for o in rows)
        if late or ooo:
            expected[r[0]] = (late, ooo)
    assert got == expected
    assert sum(1 for v in expected.values() if v[1]) > 50


def test_late_changes_of_a_key_busy_for_an_hour(spark):
    rnd = random.Random(3)
    rows = []
    for cid in range(400):
        event = BASE + timedelta(seconds=rnd.randrange(3600), microseconds=rnd.choice([0, 5, 10]))
        rows.append((cid, 1, "a", event, event + timedelta(seconds=rnd.randrange(300))))
    got = {r.change_id for r in ch.late_changes(spark.createDataFrame(rows, SCHEMA), "k", "change_id", "m", "l").where("out_of_order").collect()}
    assert got == {r[0] for r in rows if any(o[3] > r[3] and o[4] < r[4] for o in rows)}
