"""Removing passages that already occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.corpus import documents, keyed_texts, rows, slices
from wharf.llm.fm_index import PassageIndex
from wharf.llm.storage import store

WINDOW = 20
# Windows of a stretch at most; stretches of one shard; stretches that one task combines.
LONGEST = 64
SHARD = 50_000
COMBINED = 200_000
# A phrase in more stretches than this, and than a millionth of all, is split up by whole windows.
COMMON = 5_000
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
ODD = np.uint64(0x9E3779B97F4A7C15)
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * ODD
    return x ^ x >> np.uint64(29)


def phrase_hashes(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on."""
    out = np.zeros(len(at), np.uint64)
    for k in range(length):
        out = out * ODD + words[at + k]
    return mix(out)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


@dataclass
class Stretches:
    """Runs of windows that share their least phrase, over a batch of texts."""

    text: np.ndarray  # index of the text
    start: np.ndarray  # its words before the stretch
    windows: np.ndarray
    phrase: np.ndarray  # hash of the phrase
    several: np.ndarray  # whether the phrase occurs more than once in the stretch
    word: np.ndarray  # index of the first word in the batch
    data: bytes
    starts: np.ndarray  # where the batch's words start and end in the data
    ends: np.ndarray
    hashes: np.ndarray


def stretches(texts: pa.Array, window: int) -> Stretches:
    """Cut the windows of each text into stretches by content alone.

    Of the phrases in a window, of two fifths of its length, the one with the
    least hash names it. Equal windows have equal names wherever they occur.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2].slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes() if offsets[-1] > offsets[0] else b""
    offsets = offsets - offsets[0]
    solid = ~SPACE[np.frombuffer(data, np.uint8)]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate([[False], solid[:-1]])))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate([solid[1:], [False]]))) + 1

    # A word's hash covers its first and last eight bytes and its length, which is enough to name phrases.
    eight = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    tails = np.where(sizes > 8, eight[np.maximum(ends - 8, 0)], np.uint64(0))
    hashes = mix((eight[starts] & FIRST_BYTES[np.minimum(sizes, 8)]) * ODD + tails) + sizes.astype(np.uint64)

    text = np.searchsorted(offsets, starts, "right") - 1
    whole = np.flatnonzero(text[: max(0, len(text) - window + 1)] == text[window - 1 :])
    if not len(whole):
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none.astype(np.uint64), none.astype(bool), none, data, starts, ends, hashes)
    length = max(1, window * 2 // 5)
    phrases = phrase_hashes(hashes, np.arange(len(hashes) - length + 1), length)
    places = window - length + 1
    names = sliding_minimum(phrases, places)[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (np.diff(whole) != 1) | (names[1:] != names[:-1])
    run = np.flatnonzero(new)
    new |= (np.arange(len(whole)) - run[np.cumsum(new) - 1]) % LONGEST == 0
    run = np.flatnonzero(new)
    word, windows, phrase = whole[run], np.diff([*run, len(whole)]), names[run]
    first, last = np.zeros(len(word), int), np.zeros(len(word), int)
    for k in range(places):
        after, before = word + windows - 1 + k, word + places - 1 - k
        last = np.where(phrases[after] == phrase, after, last)
        first = np.where(phrases[before] == phrase, before, first)
    start = np.searchsorted(starts, offsets)[text[word]]
    return Stretches(text[word], word - start, windows, phrase, first < last, word, data, starts, ends, hashes)


def known_phrases(texts: DataFrame, window: int) -> DataFrame:
    """The stretches of texts whose phrase occurs more than once: ``id``, ``start``, ``phrase`` and ``times``.

    A task sends each phrase on once, with its number there (``times``). The
    others of its kind are known to be repeated and are dealt out at random
    (``times`` 0), so a phrase of all texts makes one row a task in one place.
    """

    def refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def combined() -> pa.RecordBatch:
            ids = pa.concat_arrays([x[0] for x in waiting])
            start, phrase, several = (np.concatenate([x[i] for x in waiting]) for i in (1, 2, 3))
            waiting.clear()
            _, first, count = np.unique(phrase, return_index=True, return_counts=True)
            times = np.zeros(len(phrase), np.int32)
            times[first] = count
            times[several & (times == 1)] = 2
            phrase = np.where(times > 0, phrase, mix(phrase + np.arange(len(phrase), dtype=np.uint64)))
            return pa.RecordBatch.from_arrays([ids, pa.array(start.astype(np.int32)), pa.array(phrase.view(np.int64)), pa.array(times)], names)

        for batch in slices(batches, 500):
            found = stretches(batch.column(1), window)
            waiting.append((batch.column(0).take(pa.array(found.text)), found.start, found.phrase, found.several))
            if sum(len(x[0]) for x in waiting) > COMBINED:
                yield combined()
        if waiting:
            yield combined()

    names = ["id", "start", "phrase", "times"]
    referred = texts.select("id", "text").mapInArrow(refer, f"id {texts.schema['id'].dataType.simpleString()}, start int, phrase long, times int")
    held = F.expr("count(*) over (partition by phrase)")
    return referred.withColumn("held", held).where("times <> 1 or held > 1").drop("held")


PLACE = ["id", "part", "start"]


def in_order(table: pa.Table) -> pa.Table:
    """Stretches in order of the corpus, each place once."""
    table = table.sort_by([(c, "ascending") for c in PLACE]).combine_chunks()
    if table.num_rows < 2:
        return table
    same = np.ones(table.num_rows - 1, bool)
    for c in PLACE:
        before, after = table.column(c)[:-1], table.column(c)[1:]
        alike = pc.or_(pc.fill_null(pc.equal(before, after), False), pc.and_(pc.is_null(before), pc.is_null(after)))
        same &= np.asarray(alike.combine_chunks().to_numpy(zero_copy_only=False), bool)
    return table.filter(pa.array(np.concatenate([[True], ~same])))


def first_of_each(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split stretches in order into the first of every wording and those that repeat one."""
    codes = table.column("words").combine_chunks().dictionary_encode().indices
    first = np.zeros(table.num_rows, bool)
    first[np.unique(np.asarray(codes), return_index=True)[1]] = True
    return table.filter(pa.array(first)), table.filter(pa.array(~first))


def find_repeats(table: pa.Table, window: int) -> pa.Table:
    """Words to remove, as ``id``, ``part``, ``start`` and ``length``, from the stretches of one shard.

    Stretches without their words are known to be repeated.
    """
    known = table.filter(pc.is_null(table.column("words")))
    fresh, copies = first_of_each(in_order(table.filter(pc.is_valid(table.column("words")))))
    out = [
        x.select(PLACE).append_column("length", pc.cast(pc.add(x.column("windows"), window - 1), pa.int32()))
        for x in (known, copies)
    ]
    if fresh.num_rows:
        words = pc.ascii_split_whitespace(fresh.column("words").combine_chunks().cast(pa.string()))
        codes = np.asarray(words.flatten().dictionary_encode().indices) + 1
        sizes = np.asarray(pc.list_value_length(words)).astype(np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        text = np.zeros(len(codes) + len(sizes), np.int64)
        text[np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)] = codes
        repeated = PassageIndex(text, window).repeated(starts, sizes)
        edges = np.diff(repeated.astype(np.int8), prepend=0, append=0)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        stretch = np.searchsorted(starts, first, "right") - 1
        found = fresh.select(PLACE).take(pa.array(stretch))
        start = pc.cast(pc.add(found.column("start"), pa.array(first - starts[stretch])), pa.int32())
        found = found.set_column(2, "start", start).append_column("length", pa.array((last - first + window - 1).astype(np.int32)))
        out.append(found)
    return pa.concat_tables(out)


def repeated_words(texts: DataFrame, window: int) -> DataFrame:
    """Where texts (``id``, ``part``, ``text``) repeat earlier ones: ``id``, ``part``, ``start`` and ``length`` in words.

    Only stretches whose phrase occurs more than once are looked at with their
    words. They meet in shards by phrase, and every shard is indexed and searched
    by itself. Phrases too common for one shard are replaced by whole windows.
    """
    known = store(known_phrases(texts, window))
    n = known.count()
    common = known.where("times > 0").groupBy("phrase").agg(F.sum("times").alias("n")).where(F.col("n") > max(COMMON, n // 1_000_000))
    common = np.sort(np.array([r.phrase for r in common.select("phrase").collect()], np.int64).view(np.uint64))
    shards = n // SHARD + 1
    names = ["shard", "id", "part", "start", "windows", "words"]
    kind = texts.schema["id"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []

        def combined() -> Iterator[pa.RecordBatch]:
            fresh, copies = first_of_each(in_order(pa.concat_tables(waiting)))
            waiting.clear()
            shard = np.arange(copies.num_rows) % shards
            copies = copies.set_column(5, "words", pa.nulls(copies.num_rows, pa.binary())).set_column(0, "shard", pa.array(shard))
            yield from copies.to_batches(10_000)
            yield from split_common(fresh, common, window, shards).to_batches(10_000)

        for batch in slices(batches, 500):
            found = stretches(batch.column("text"), window)
            starts = batch.column("starts")
            listed = np.repeat(np.arange(batch.num_rows), np.asarray(pc.list_value_length(starts))) << 32 | np.asarray(starts.flatten())
            at = np.flatnonzero(np.isin(found.text << 32 | found.start, listed))
            first, last = found.starts[found.word[at]], found.ends[found.word[at] + found.windows[at] + window - 2]
            words = pa.array([found.data[a:b] for a, b in zip(first.tolist(), last.tolist(), strict=True)], pa.binary())
            text = pa.array(found.text[at])
            columns = [pa.array(found.phrase[at].view(np.int64)), batch.column("id").take(text), batch.column("part").take(text)]
            columns += [pa.array(x[at].astype(np.int32)) for x in (found.start, found.windows)]
            waiting.append(pa.table([*columns, words], names))
            if sum(x.num_rows for x in waiting) > COMBINED // 4:
                yield from combined()
        if waiting:
            yield from combined()

    listed = known.groupBy(F.col("id").alias("known_id")).agg(F.collect_set("start").alias("starts"))
    chosen = texts.join(listed, F.col("id").eqNullSafe(F.col("known_id"))).select("id", "part", "text", "starts")
    dealt = chosen.mapInArrow(deal, f"shard long, id {kind}, part long, start int, windows int, words binary")
    return dealt.groupBy("shard").applyInArrow(lambda t: find_repeats(t, window), f"id {kind}, part long, start int, length int")


def split_common(table: pa.Table, common: np.ndarray, window: int, shards: int) -> pa.Table:
    """Name the shard of each stretch, after cutting those with a common phrase into single windows."""
    phrase = np.asarray(table.column("shard")).view(np.uint64)
    apart = np.isin(phrase, common)
    out = [table.filter(pa.array(~apart)).set_column(0, "shard", pa.array((phrase[~apart] % np.uint64(shards)).astype(np.int64)))]
    many = table.filter(pa.array(apart)).combine_chunks()
    if many.num_rows:
        found = stretches(many.column("words").combine_chunks(), window)
        sizes = np.asarray(pc.binary_length(many.column("words")))
        first = np.searchsorted(found.starts, np.cumsum(sizes) - sizes)
        windows = np.asarray(many.column("windows"))
        row = np.repeat(np.arange(many.num_rows), windows)
        shift = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        word = first[row] + shift
        shard = phrase_hashes(found.hashes, word, window) % np.uint64(shards)
        ends = found.ends[word + window - 1]
        words = [found.data[a:b] for a, b in zip(found.starts[word].tolist(), ends.tolist(), strict=True)]
        single = many.take(pa.array(row))
        start = pa.array((np.asarray(single.column("start")) + shift).astype(np.int32))
        ones = pa.array(np.ones(len(row), np.int32))
        columns = [pa.array(shard.astype(np.int64)), single.column("id"), single.column("part"), start, ones, pa.array(words, pa.binary())]
        out.append(pa.table(columns, table.column_names))
    return pa.concat_tables(out)


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove from each text the passages of ``window`` words or more that occur earlier.

    Words are what ASCII white space separates. A word goes if some ``window``
    consecutive words around it, in one text, are also found from an earlier word
    on: in a text with a smaller id, or further up in the same one. All is judged
    on the texts as given.

    Returns one row per input row: the id column, ``n_words``, ``n_removed`` and
    ``text``, the words left with single spaces between them. Null texts count as
    empty. Null ids come last. Texts that share an id come in a fixed order of
    their own; rows that share id and text are one text, which does not repeat
    itself. An empty table gives no rows. Other columns are left out.
    """
    texts = keyed_texts(df, id_col, text_col).withColumn("part", F.xxhash64("text"))
    gone = repeated_words(texts, window).groupBy(F.col("id").alias("gone_id"))
    gone = gone.agg(F.collect_list(F.struct("part", "start", "length")).alias("gone"))
    marked = texts.join(gone, F.col("id").eqNullSafe(F.col("gone_id")), "left").select("id", "part", "text", "gone")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            done = []
            for key, part, text, spans in rows([batch]):
                words = text.encode().split()
                keep = np.ones(len(words), bool)
                for span in spans or ():
                    if span["part"] == part:
                        keep[span["start"] : span["start"] + span["length"]] = False
                left = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
                done.append((len(words), len(words) - len(left), b" ".join(left).decode()))
            columns = zip(*done, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["id", "n_words", "n_removed", "text"])

    kind = texts.schema["id"].dataType.simpleString()
    return marked.mapInArrow(cut, f"id {kind}, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier, with a digest in place of the text."""
    left = remove_repeats(documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
