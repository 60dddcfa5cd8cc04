"""The dataset manifest against a plain recursive version, on small made-up rows."""

from __future__ import annotations

import hashlib
from itertools import batched

import pytest
from pyspark.sql import functions as F

from wharf.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def top(nodes, fan):
    while len(nodes) > 1:
        nodes = [digest(*run) for run in batched(nodes, fan)]
    return nodes[0]


def expected(rows, fan):
    """Subroot of each group and the root."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    order = {g: sorted((i is not None, i, leaf(i, g, t)) for i, h, t in rows if h == g) for g in groups}
    subroots = {g: top([d for *_, d in order[g]], fan) for g in groups}
    return subroots, top(list(subroots.values()), fan)


# Made up for this test: a lone leaf, a null group, one whose last run is a single node, a repeated row and id.
ROWS = [
    *((i, "en", f"text {i}") for i in range(17)), (7, "en", "text 7"), (7, "en", "Ünï\n"),
    (3, None, None), (None, "fr", ""), (2**60, "ja", "x"), (5, "ja", "日本" * 500), (1, "", "empty name"),
]


@pytest.mark.parametrize("fan", [2, 3, 8])
def test_every_row_is_proven_and_changes_show(spark, fan):
    df = spark.createDataFrame(ROWS, "doc_id long, lang string, text string")
    df = df.withColumns({"leaf": manifest.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")), "place": F.lit(1), "group": F.lit("clash")})
    proven = manifest.manifest(df, "leaf", "lang", ["doc_id"], fan)
    assert proven.columns == [*df.columns, "subroot", "root", "proof"]
    other = manifest.leaf_digest(F.col("doc_id"), F.col("lang"), F.lit("changed"))
    got = proven.withColumns({
        "folded": manifest.folded_root(F.col("leaf"), F.col("proof")),
        "wrong": manifest.folded_root(other, F.col("proof")),
    }).collect()
    subroots, root = expected(ROWS, fan)
    assert sorted(map(str, ((r.doc_id, r.lang, r.text) for r in got))) == sorted(map(str, ROWS))
    for r in got:
        assert r.leaf.hex() == leaf(r.doc_id, r.lang, r.text) and r.subroot.hex() == subroots[r.lang]
        assert r.root.hex() == r.folded.hex() == root != r.wrong.hex()


def test_small_tables(spark):
    df = spark.createDataFrame([(1, "en", "only")], "doc_id long, lang string, text string")
    df = df.withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("text")))
    (alone,) = manifest.manifest(df, "leaf", "lang", ["doc_id"]).withColumn("siblings", manifest.proof_digest(F.col("proof"))).collect()
    assert alone.root == alone.subroot == alone.leaf and alone.proof == [] and alone.siblings == digest("")
    assert manifest.manifest(df.limit(0), "leaf", "lang", ["doc_id"]).count() == 0
