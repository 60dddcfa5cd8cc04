"""Repeated passages against brute force, on small made-up texts that include odd ones."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wharf.llm import passages
from wharf.llm.fm_index import PassageIndex, WaveletMatrix


def test_wavelet_matrix_counts_symbols():
    rng = np.random.default_rng(1)
    for largest in (0, 1, 6, 200):
        symbols = rng.integers(0, largest + 1, 500)
        asked, at = rng.integers(0, symbols.max() + 1, 300), rng.integers(0, 501, 300)
        assert WaveletMatrix(symbols).rank(asked, at).tolist() == [int((symbols[:i] == s).sum()) for s, i in zip(asked, at)]


@pytest.mark.parametrize("length", [2, 3, 4, 5, 8, 20])
def test_index_finds_runs_that_start_earlier(length):
    rng = np.random.default_rng(length)
    block = rng.integers(1, 4, 3 * length)
    parts = [np.concatenate([rng.integers(1, 4, 5), block[i : i + 2 * length]]) for i in range(length)]
    text = np.concatenate([x for p in parts for x in (p, [0])])
    sizes = np.array([len(p) for p in parts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    got = PassageIndex(text, length).repeated(starts, sizes)
    seen, expected = set(), np.zeros(len(text), bool)
    for s, n in zip(starts, sizes):
        for i in range(s, s + n - length + 1):
            run = tuple(text[i : i + length])
            expected[i] = run in seen
            seen.add(run)
    assert got.tolist() == expected.tolist()


def without_repeats(texts, window):
    """Texts in order, as lists of words, without what occurs earlier."""
    seen, out = set(), []
    for words in texts:
        keep = [True] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                keep[i : i + window] = [False] * window
            seen.add(run)
        out.append((len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k)))
    return out


@pytest.mark.parametrize("window, common", [(5, 5000), (5, 3), (20, 5000), (20, 3)])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, window, common):
    monkeypatch.setattr(passages, "COMMON", common)
    monkeypatch.setattr(passages, "SHARD", 40)
    rng = random.Random(window)
    shared = [[rng.choice("abcdefgh") + rng.choice("ijklmnop") * 9 for _ in range(rng.randint(window, 3 * window))] for _ in range(4)]
    texts = [None, "", " \t\n", "one", "x " * 300, "x\n" * 90]
    texts += [f"{a} " + " ".join(f"{a}{i % period}" for i in range(n)) for a, period, n in (("p", 7, 30), ("q", 11, 12 + window), ("r", 1, window + 1))]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(shared) if rng.random() < 0.5 else [rng.choice("abü日") for _ in range(rng.randint(1, 30))]
        texts.append(rng.choice([" ", "\t ", "\x0b"]).join(words) + rng.choice(["", "\xa0", "\n"]))
    texts += texts[10:15]
    rows = [(i * 7 % 1001, text, "clash") for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    ascii_space = str.maketrans("\t\n\x0b", "   ")
    ordered = sorted(rows, key=lambda r: r[0])
    expected = without_repeats([[w for w in (t or "").translate(ascii_space).split(" ") if w] for _, t, _ in ordered], window)
    got = {r.doc_id: tuple(r)[1:] for r in passages.remove_repeats(df, window=window).collect()}
    assert got == {r[0]: e for r, e in zip(ordered, expected)}


def test_repeated_rows_and_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [("b", text), ("b", text), (None, text), ("c", "new " + text), ("c", "newer " + text)]
    df = spark.createDataFrame(rows, "doc_id string, text string")
    got = sorted((r.doc_id or "", r.n_removed) for r in passages.remove_repeats(df).collect())
    assert got == [("", 30), ("b", 0), ("b", 0), ("c", 30), ("c", 30)]
    assert passages.remove_repeats(df.limit(0)).count() == 0
