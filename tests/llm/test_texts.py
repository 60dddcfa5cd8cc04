"""Operators on texts against brute force and round trips, on small rows that include odd ones."""

from __future__ import annotations

import gc
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wharf.llm import encoding, merkle, packing, pieces, pitman_yor, quality, simhash, token_files, toxicity
from wharf.llm.encoding import Encoder, tokenizer_file
from wharf.llm.storage import store

PROSE = "The river bends north here, and the old mill stands by the water. Nobody has lived in it for years.\n"
# Made up for these tests: null, empty, blank, long, repeated and nearly equal texts.
TEXTS = [None, "", " \n\t ", "one", PROSE * 40, PROSE, PROSE, PROSE.replace("old", "new"), "a  b   c \n d", "ü ñ 日本 \x1c x", "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash", 1) for i, text in enumerate(TEXTS)] + [(3, "again", "clash", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score int")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_encoder_equals_the_tokenizer():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = Encoder(tokenizer_file(name))
        for text in filter(None, TEXTS):
            expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_many_texts_at_once_equal_the_tokenizer(monkeypatch):
    # Made up for this test: spaces at either end, in a row and before other white space, words of every kind.
    odd = ["", " ", " x y", "x ", "a  b", "\n a \x1c b", "The mill's END, 0 10 x0", "Ünïted x", *filter(None, TEXTS)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = Encoder(tokenizer_file(name))
        looked_up = []
        monkeypatch.setattr(encoder, "_prepare", lambda pieces, prepare=encoder._prepare, seen=looked_up: (seen.append(len(pieces)), prepare(pieces)))
        for texts in (odd, [PROSE] * 50, []):
            ids, bounds = encoder.encode_all(pa.array(texts, pa.string()))
            assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert looked_up[-1] <= len(set(PROSE.split(" ")))


def test_encoder_stays_exact_while_it_forgets(monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED", 40)
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"))
    for i in range(300):
        text = f"the mill{i % 7}, river {'ab' * (i % 23)}! x{i}: the end; {PROSE}"
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.known) + len(encoder.older) < 100


def test_packing_holds_every_id_once_without_padding(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack(docs, path, longest=64).collect()
    assert all(r.length & (r.length - 1) == 0 and r.length <= 64 and len(r.ids) == 4 * r.length for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)
    encoder = Encoder(path)
    for i, text in enumerate(TEXTS):
        if i != 3:
            own = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == i)
            assert b"".join(ids for _, ids in own) == encoder.encode(text or "") + bytes(4)
    assert packing.pack(empty, path).count() == 0


def test_packing_encodes_many_texts_at_once(monkeypatch):
    encoder = Encoder(tokenizer_file("byte_bpe_50k.json"))
    looked_up = []
    monkeypatch.setattr(encoder, "_prepare", lambda pieces, prepare=encoder._prepare: (looked_up.append(pieces), prepare(pieces)))
    cut = packing.cut(pa.RecordBatch.from_pydict({"id": range(51), "text": [PROSE] * 50 + [""]}), encoder, 64, 0).to_pylist()
    own = encoder.encode(PROSE) + bytes(4)
    assert len(looked_up) == 2  # once for the batch, once for the line above
    for i in range(51):
        rows = [r for r in cut if r["id"] == i]
        assert b"".join(r["ids"] for r in rows) == (own if i < 50 else bytes(4))
        assert [r["start"] for r in rows] == [sum(q["length"] for q in rows[:k]) for k in range(len(rows))]
        assert {r["doc_tokens"] for r in rows} == {sum(r["length"] for r in rows)}


def test_token_files_round_trip_in_order(spark, docs, empty, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    for delta in (False, True):
        folder = str(tmp_path / f"tokens-{delta}")
        token_files.write_tokens(docs, folder, path, delta=delta)
        encoder, start = Encoder(path), 0
        found = {(r.doc_id, r.start): r for r in token_files.read_summaries(spark, folder).collect()}
        for key, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
            ids = encoder.encode(text) + (2).to_bytes(4, "little")
            row = found[key, start]
            assert (row.n_tokens, row.ids_crc32) == (len(ids) // 4, zlib.crc32(ids))
            start += row.n_tokens
    token_files.write_tokens(empty, str(tmp_path / "none"), path)
    assert token_files.read_summaries(spark, str(tmp_path / "none")).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    prints = [(r.doc_id, simhash.simhash(r.text or "")) for r in docs.collect()]
    group = {p: min(i for i, q in prints if q == p) for _, p in prints}
    for _ in prints:
        for p in group:
            group[p] = min(group[q] for q in group if (p ^ q).bit_count() <= simhash.RADIUS)
    got = Counter((r.id, r.print % 2**64, r.component) for r in simhash.duplicate_groups(docs).collect())
    assert got == Counter((i, p, group[p]) for i, p in prints)
    kept = simhash.deduplicate(docs.withColumns({"kept_id": F.lit(5), "_id": F.lit(6), "copies": F.lit(7)}))
    assert kept.columns == [*docs.columns, "kept_id", "_id", "copies"] and kept.where("kept_id = 5").count() == kept.count()
    kept = simhash.deduplicate(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {0, 3, 4}
    assert simhash.duplicate_groups(empty).count() == simhash.deduplicate(empty).count() == 0


def test_crowded_bands_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    random = np.random.default_rng(1)
    values = [int(x) for x in random.integers(0, 2**10, 150)]  # equal in most bands
    found = simhash.links(spark.createDataFrame([(v,) for v in set(values)], "print long"), 1).collect()
    neighbours = {v: {v} for v in values}
    for r in found:
        neighbours[r.a] = neighbours[r.b] = neighbours[r.a] | neighbours[r.b]
        for v in neighbours[r.a]:
            neighbours[v] = neighbours[r.a]
    assert all(b in neighbours[a] for a in values for b in values if (a ^ b).bit_count() <= 1)


def test_fingerprints_show_equality_and_edits(spark):
    pairs = [(PROSE, PROSE), (None, ""), ("", "x"), ("a\nb\n\nc\nd", "a\nb\n\nc\nD"), (PROSE * 5 + "End of it all.", PROSE * 5 + "Start of it all.")]
    a, b = F.col("a"), F.col("b")
    df = spark.createDataFrame(pairs, "a string, b string").select(merkle.tree(a).alias("a"), merkle.tree(b).alias("b"))
    rows = df.select((merkle.fingerprint(a) == merkle.fingerprint(b)).alias("same"), merkle.likeness(a, b).alias("like"), merkle.edits(a, b).alias("edits")).collect()
    assert [r.same for r in rows] == [True, True, False, False, False]
    assert rows[0].like == rows[1].like == 1 and rows[2].like == 0 and 0.5 < rows[4].like < 1
    assert [(e.section, e.paragraphs) for e in rows[3].edits] == [(1, [1])] and rows[0].edits == []


def test_edits_show_deleted_moved_and_repeated_parts(spark):
    cases = {
        ("a\n\nb\n\nc", "a\n\nc"): [(1, None, [0], [])],
        ("a\n\nb\n\nc", "b\n\nc\n\na"): [(0, 2, [], [])],
        ("a\n\nb", "a\n\nb\n\na"): [(None, 2, [], [0])],
        ("a\nb\nc\n\nd", "a\nc\n\nd"): [(0, 0, [1], [])],
        ("a\nb\n\nd", "a\nb\nb\n\nd"): [(0, 0, [], [2])],
    }
    df = spark.createDataFrame(list(cases), "a string, b string")
    for r in df.select("a", "b", merkle.edits(merkle.tree(F.col("a")), merkle.tree(F.col("b"))).alias("edits")).collect():
        assert [tuple(e) for e in r.edits] == cases[r.a, r.b]


def test_quality_counts_and_cascade(docs, empty):
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(text.alias("text"), quality.n_words(text).alias("n"), quality.n_repeated_words(text).alias("r"), quality.n_duplicate_lines(text).alias("d")).collect()
    for r in rows:
        words = r.text.encode().split()
        runs = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [line for line in r.text.split("\n") if line.encode().split()]
        assert (r.n, r.r, r.d) == (len(words), len(covered), len(lines) - len(set(lines)))
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(empty).count() == 0


def test_rules_are_measured_on_few_partitions(spark):
    rows = spark.range(0, 3000, 1, 300)
    reached = F.when(F.spark_partition_id() > 100, F.raise_error(F.lit("a partition too many")).cast("boolean"))
    rules = {"never": reached.isNotNull(), "always": F.coalesce(reached, F.lit(True))}
    assert quality.order_rules(rows, rules, sample_rows=50) == ["always", "never"]


def test_language_model_counts_and_chances(docs, empty):
    learn = F.col("doc_id") != 5
    rows = pitman_yor.score(docs, learn).collect()
    assert len(rows) == docs.count()
    counts = Counter(w for r in docs.collect() if r.doc_id != 5 for w in pitman_yor.tokens(r.text or ""))
    total, n_words = sum(counts.values()), len(counts)
    for r in rows:
        if r.doc_id != 3:
            words = pitman_yor.tokens(TEXTS[r.doc_id] or "")
            expected = sum(np.log10((counts[w] + 1) / (total + n_words + 1)) for w in words)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
            assert r.base_score == pytest.approx(expected) and r.score < 0
    assert pitman_yor.score(empty, learn).count() == 0
    assert pitman_yor.score(docs, F.lit(False)).count() == docs.count()


def test_seating_gives_a_probability_distribution(spark):
    n = np.random.default_rng(0).integers(0, 9, 800)
    tables = pitman_yor.seat(n, np.full(800, 0.5), np.random.default_rng(1))
    assert (tables <= n).all() and (tables >= np.minimum(n, 1)).all()
    words = sorted({*PROSE.lower().split(), "unseen"})
    rows = [(-1, PROSE * 3, True), *((i, f"{context} {word}", False) for i, (context, word) in enumerate((c, w) for c in ("the", "mill", "unseen") for w in words))]
    texts = spark.createDataFrame([*rows, (-2, "the", False), (-3, "mill", False), (-4, "unseen", False)], "id long, text string, learn boolean")
    prices, _ = pitman_yor.priced_pairs(store(pitman_yor.pair_counts(texts)))
    sums = {r.context: r.p for r in prices.groupBy("context").agg(F.sum(F.pow(F.lit(10.0), "score")).alias("p")).collect()}
    assert [sums[pitman_yor.word_key(c)] for c in (b"the", b"mill", b"unseen")] == pytest.approx([1, 1, 1])


def test_every_word_is_a_context(spark):
    # Made up for this test: 40 pairs of words that always follow each other.
    pairs = [f"left{i} right{i}" for i in range(40)]
    rows = [(-1, " ".join(pairs * 20), True)] + [(i, f"left{i} right{j}", False) for i in range(40) for j in (i, (i + 1) % 40)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = Counter()
    for r in pitman_yor.score(texts, F.col("learn")).where("doc_id >= 0").groupBy("doc_id").agg((F.max("score") - F.min("score")).alias("gap")).collect():
        found[r.gap > 1] += 1
    assert found == {True: 40}


def test_pieces_equal_the_model_and_decode(spark, small, docs, empty):
    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    stored = spark.read.parquet(f"{small}/documents.parquet")
    for df in (stored, docs.withColumn("decoded", F.lit(1))):
        found = pieces.encode(df, path).join(df.select("doc_id", F.col("text").alias("original")), "doc_id").where("doc_id != 3")
        for r in pieces.decode(found, path).collect():
            assert np.frombuffer(r.ids, "<u4").tolist() == model.encode(r.original or "")
            assert r.decoded == model.decode(model.encode(r.original or ""))
            assert all(model.decode(np.frombuffer(s.ids, "<u4").tolist()) == r.decoded for s in r.segmentations)
    assert pieces.decode(docs.select("doc_id", F.lit(None).cast("binary").alias("ids"), F.lit(1).alias("decoded")), path).where("decoded is null").count() == docs.count()
    assert pieces.encode(empty, path).count() == 0


def test_pieces_of_many_texts_are_encoded_once(monkeypatch):
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    # Made up for this test: spaces, and the character that spells them, at either end and in a row.
    odd = ["", " ", "  ", " a", "a ", "a  b", "a   b", "▁", " ▁ a▁ b ▁▁c▁", " \n x  \n", "\0 é🧿  y", *filter(None, TEXTS)]
    encoded = []
    whole = model.encode
    expected = [[whole(text) for text in texts] for texts in (odd, [PROSE] * 50, [])]
    monkeypatch.setattr(model, "encode", lambda names, **options: (encoded.extend(names), whole(names, **options))[1])
    for texts, ids in zip((odd, [PROSE] * 50, []), expected, strict=True):
        encoded.clear()
        found = pieces.model_ids(model, pa.array(texts, pa.string())).to_pylist()
        assert [np.frombuffer(own, "<u4").tolist() for own in found] == ids
        assert len(encoded) == len(set(encoded)) and (texts == odd or len(encoded) <= len(set(PROSE.split(" "))))
    monkeypatch.setattr(pieces, "reads_parts", lambda model: False)
    assert [np.frombuffer(own, "<u4").tolist() for own in pieces.model_ids(model, pa.array(odd)).to_pylist()] == expected[0]


def test_segmentations_are_the_likeliest():
    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    costs = np.random.default_rng(5).uniform(1, 9, model.get_piece_size())
    segmenter = pieces.Segmenter(model, costs)

    def all_ways(text):
        """Every division of a text into pieces, each with its cost and ids."""
        if not text:
            yield 0.0, ()
        for end in range(1, len(text) + 1):
            own = model.piece_to_id(text[:end])
            ids = [own] if own != model.unk_id() else [model.piece_to_id(f"<0x{b:02X}>") for b in text[:end].encode()] if end == 1 else []
            if ids:
                yield from ((costs[ids].sum() + cost, (*ids, *rest)) for cost, rest in all_ways(text[end:]))

    for text in ("riverbed", "日本 x", "the mill", "a a a", "a", " a "):
        expected = sorted(all_ways("▁" + text.replace(" ", "▁")))[:3]
        found = segmenter.segment([text])[0]
        assert [-score for score, _ in found] == pytest.approx([cost for cost, _ in expected])
        assert len({ids for _, ids in found}) == len(found)
        for score, ids in found:
            assert costs[np.frombuffer(ids, "<u4")].sum() == pytest.approx(-score)

    # Made-up words: one pass over all of them finds what each has alone.
    words = {"▁the", "the", "▁", "▁▁▁", "x\0", "\0", "日本", "▁🧿!", "▁riverbed" * 9, "ﷺ", "straße", "▁internationalisation"}
    assert dict(segmenter.learn_together(list(words))) == {word: segmenter.learn(word) for word in words}
    assert segmenter.segment([]) == [] and segmenter.segment(["", "a"])[0] == [(0.0, b"")]


def test_remembered_words_take_little_memory(monkeypatch):
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    costs = np.random.default_rng(5).uniform(1, 9, model.get_piece_size())
    segmenter = pieces.Segmenter(model, costs)
    segmenter.segment(["the mill"])
    # Made up for this test: 30,000 words that occur once.
    texts = [" ".join(f"mill{i}" for i in range(start, start + 1000)) for start in range(0, 30_000, 1000)]
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    found = segmenter.segment(texts)[:2]
    gc.collect()
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 120 * 30_000

    monkeypatch.setattr(pieces, "REMEMBERED", 1500)
    forgetful = pieces.Segmenter(model, costs)
    assert [forgetful.segment([text])[0] for text in (*texts[:2], texts[0])] == [*found, found[0]]
    assert len(forgetful.known) <= 1500


def test_toxicity_separates_held_out_texts_and_tolerates_insertions(docs, empty):
    # Made up for this test: harmless nonsense words stand for insults.
    insults = ["blorfig", "snarkle", "grumpot", "wizzock"]
    plain = PROSE.split()
    random = np.random.default_rng(3)

    def text(toxic, change=lambda w: w):
        words = list(random.choice(plain, 30)) + [change(w) for w in random.choice(insults, 3) if toxic]
        return " ".join(random.permutation(words))

    labels = np.arange(400) % 4 == 0
    classifier = toxicity.fit([text(t) for t in labels], labels)
    assert (classifier.scores([text(False) for _ in range(50)]) < 0.5).all()
    assert (classifier.scores([text(True) for _ in range(50)]) > 0.5).all()
    assert (classifier.scores([text(True, lambda w: ".".join(w)) for _ in range(50)]) > 0.5).all()
    assert toxicity.score(docs, classifier).count() == docs.count()
    assert toxicity.keep_civil(docs, classifier).columns == docs.columns
    assert toxicity.score(empty, classifier).count() == 0
    assert toxicity.fit(["a"], np.array([False])).scores([""])[0] < 0.5


@pytest.mark.parametrize(("n_toxic", "n_clean", "n_insulting"), [(10, 60, 5), (300, 300, 30)])
def test_insults_that_no_clean_text_has_become_landmarks(n_toxic, n_clean, n_insulting):
    # Made up for this test: harmless nonsense words stand for insults.
    insults = ["blorfig", "snarkle"]
    texts = [PROSE + insults[i // n_insulting % 2] * (i < 2 * n_insulting) for i in range(n_toxic)] + [PROSE] * n_clean
    classifier = toxicity.fit(texts, np.arange(len(texts)) < n_toxic)
    assert set(classifier.kernel.landmarks) & {"blorfig", "blorf"} and set(classifier.kernel.landmarks) & {"snarkle", "snark"}
    plain, *insulting = classifier.scores([PROSE, *(PROSE + word for word in insults)])
    assert plain < 0.5 < min(insulting)


def test_equal_texts_hash_alike():
    assert simhash.simhash("A b") == simhash.simhash("a  B\n") != simhash.simhash("")
