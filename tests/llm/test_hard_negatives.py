"""Hard negatives against brute force, on small made-up vectors that include odd ones."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wharf.llm import hard_negatives as hn
from wharf.llm.cover_tree import CoverTree


@pytest.mark.parametrize("scale", [1, 50, 10**8])
def test_tree_finds_the_greatest_products_in_windows(scale):
    rng = np.random.default_rng(3)
    middles = rng.integers(-9, 10, (6, 5)) * scale
    vectors = np.concatenate([middles[rng.integers(0, 6, 600)] + rng.integers(-2, 3, (600, 5)), np.tile(middles[0], (90, 1))])
    tree = CoverTree(vectors, np.arange(len(vectors)))
    allowed = rng.random(len(vectors)) < 0.7
    for query in (vectors[5], middles[2], np.zeros(5, np.int64), -vectors[9]):
        products = [int(p) for p in vectors.astype(object) @ query.astype(object)]
        low, high = [-(2**62), min(products), 0, 5], [2**62, sorted(products)[300], max(products) * 9 // 10, 4]
        found = tree.best(query, allowed, low, high, 7)
        for a, b, got in zip(low, high, found, strict=True):
            assert got == sorted(((p, i) for i, p in enumerate(products) if allowed[i] and a <= p <= b), key=lambda x: (-x[0], x[1]))[:7]


def brute_force(rows):
    kept = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(hn.SCALE * x) for x in vector])
            kept[i] = min(kept.get(i, row), row)
    for anchor in (i for i in kept if i % 5 == 0):
        label, vector = kept[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, n == label) for i, (n, v) in kept.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2]][: hn.POSITIVES]:
            fitting = [(-s, i) for s, i, same in scored if not same and -50 * p <= -100 * s <= -95 * p]
            for rank, (score, negative) in enumerate(fitting[: hn.NEGATIVES], 1):
                yield anchor, positive, rank, negative, -p, score


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK", 60)
    monkeypatch.setattr(hn, "ANCHORS", 20)
    rng = np.random.default_rng(7)
    rows = [(i, int(rng.integers(0, 3)), (rng.normal(size=4) + [1, 0, 0, 0]).tolist()) for i in range(250)]
    rows += [(300 + i, i % 2, [0.5, 0.5, 0.5, 0.5]) for i in range(40)]
    rows += [(5, 9, [1.0] * 4), (400, None, [1.0] * 4), (401, 1, None), (405, 1, [1.0, None]), (410, 1, [math.nan, 1.0]), (415, 1, [math.inf])]
    rows += [(420, 1, []), (425, 1, [2.0]), (430, 1, [1.0] * 6), (None, 1, [1.0] * 4), (435, 8, [1.0] * 4), rows[0]]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("id", F.lit("clash"))
    rounded = [(i, n, v and [x if x is None else float(np.float32(x)) for x in v]) for i, n, v in rows]
    got = sorted(map(tuple, hn.hard_negatives(df, F.col("id") % 5 == 0).collect()))
    assert got == sorted(brute_force(rounded)) and len(got) > 300
    assert hn.hard_negatives(df.limit(0), F.col("id") % 5 == 0).count() == 0
