"""As-of joins against brute force, on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from wharf.operators.asof import as_of_join

START = datetime(2024, 1, 1)


@pytest.mark.parametrize("seconds", [60, 86_400])
def test_latest_version_at_or_before_each_row(spark, seconds):
    rng = random.Random(seconds)
    moment = lambda: START + timedelta(minutes=rng.randint(0, 4000))
    # One key has most rows and versions; some rows lack a key or a time, some keys have no version.
    key = lambda: rng.choice([1, 1, 1, 2, 3, None])
    rows = [(i, key(), rng.choice([moment(), moment(), moment(), None])) for i in range(300)] + [(0, 1, START)] * 2
    versions = {(k, t): n for n, (k, t) in enumerate((rng.choice([1, 1, 2, 4, None]), moment()) for _ in range(80))}
    versions[1, START] = None
    left = spark.createDataFrame(rows, "id int, k int, at timestamp_ntz")
    right = spark.createDataFrame([(k, t, n) for (k, t), n in versions.items()], "key int, since timestamp_ntz, n int")
    expected = []
    for i, k, at in rows:
        since = max((t for v, t in versions if k is not None and v == k and at is not None and t <= at), default=None)
        expected.append((i, k, at, since, versions.get((k, since))))
    got = as_of_join(left, right, "k", "at", "key", "since", seconds)
    assert got.columns == ["id", "k", "at", "since", "n"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_clashing_columns_are_refused(spark):
    df = spark.createDataFrame([(1, START)], "k int, at timestamp_ntz")
    with pytest.raises(ValueError, match="both sides"):
        as_of_join(df, df.withColumnRenamed("k", "key"), "k", "at", "key", "at")
