"""SentencePiece encoding, the likeliest few segmentations of every text, and decoding."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from itertools import batched, chain, pairwise
from math import inf
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wharf.llm.corpus import documents, keyed_texts, portions, slices
from wharf.llm.encoding import tokenizer_file
from wharf.llm.storage import store

BEST = 3
SPACE = "▁"
# Distinct words a worker remembers, which bounds its memory.
REMEMBERED = 500_000
# Longer words are segmented one by one.
TOGETHER = 40
WORDS_A_PASS = 8000
ID_BYTES = 4
BYTES_A_BATCH = 4_000_000  # of text that is encoded at once


class Segmenter:
    """Finds the ``best`` segmentations of a text by the sum of its pieces' ``costs``, one for each id.

    Characters without a piece are spelt in byte pieces.
    """

    def __init__(self, model: SentencePieceProcessor, costs: np.ndarray, best: int = BEST):
        self.best = best
        size = model.get_piece_size()
        kinds = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        plain = [i for i in range(size) if not any(kind(i) for kind in kinds)]
        names = [model.id_to_piece(i) for i in plain]
        # Beginnings of pieces are listed too, at a cost that rules them out, so a search knows when to stop.
        self.costs = {name[:end]: inf for name in names for end in range(1, len(name))}
        self.costs |= {name: float(costs[i]) for name, i in zip(names, plain, strict=True)}
        self.ids = {model.id_to_piece(i): array("I", [i]).tobytes() for i in plain}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.byte_costs = {byte: float(costs[i]) for byte, i in self.bytes.items()}
        self.longest = max(map(len, self.costs))
        # Pieces hold spaces at their start only, and no piece holds a character outside ``letters``, so parts
        # between these are segmented one by one.
        letters = re.escape("".join(set("".join(names)) - {SPACE}))
        self.word = re.compile(f"{SPACE}*[{letters}]+|{SPACE}+|.", re.DOTALL)
        # Finds parts of a text, without the space in front, that are empty or more than one word.
        self.not_one_word = f"\\A\\z|[^{letters}]"
        # The same pieces as a tree of characters, for many words at a time. An edge is its upper node and a character.
        nodes = {"": 0} | {name: i for i, name in enumerate(self.costs, 1)}
        edges = np.array([nodes[name[:-1]] << 21 | ord(name[-1]) for name in self.costs])
        order = np.argsort(edges)
        self.edges, self.below = edges[order], order + 1
        self.node_costs = np.array([inf, *self.costs.values()])
        self.node_ids = np.zeros(len(nodes), "<u4")
        self.node_ids[[nodes[name] for name in names]] = plain
        self.without_piece = np.array([ord(c) for c in set("".join(names)).difference(self.ids)], np.uint32)
        self.known = learnt_words({})
        self.searched: dict[str, list[tuple[float, bytes]]] = {}

    def spell(self, character: str) -> None:
        """Make a piece of a character that has none, out of its bytes."""
        spelt = character.encode()
        self.costs[character] = sum(self.byte_costs[b] for b in spelt)
        self.ids[character] = array("I", [self.bytes[b] for b in spelt]).tobytes()

    def least_costs(self, word: str) -> tuple[list[float], float, list[int]]:
        """Forward Viterbi pass: the least cost of every prefix, the word's second least, where last pieces start."""
        for character in set(word).difference(self.ids):
            self.spell(character)
        cost_of, size = self.costs.get, len(word)
        first, second, starts = [0.0] + [inf] * size, [inf] * (size + 1), [0] * (size + 1)
        for start in range(size):
            least, next_least = first[start], second[start]
            for end in range(start + 1, size + 1):
                cost = cost_of(word[start:end])
                if cost is None:
                    break
                total = least + cost
                if total < first[end]:
                    second[end] = min(first[end], next_least + cost)
                    first[end], starts[end] = total, start
                elif total < second[end]:
                    second[end] = total
        return first, second[-1], starts

    def search(self, word: str, least: list[float], best: int) -> list[tuple[float, bytes]]:
        """Costs and ids of the ``best`` segmentations of a word, cheapest first.

        The search runs backward from the end, ordered by the cost so far plus the
        least cost of the prefix left. That is exact, so each path it finishes is
        the next best.
        """
        queue: list[tuple] = [(least[-1], 0, len(word), 0.0, b"")]
        found, pushed = [], 0
        while queue and len(found) < best:
            total, _, end, behind, ids = heappop(queue)
            if not end:
                found.append((total, ids))
                continue
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                if piece in self.ids:
                    cost = self.costs[piece]
                    pushed -= 1
                    heappush(queue, (least[start] + cost + behind, pushed, start, cost + behind, self.ids[piece] + ids))
        return found

    def learn(self, word: str) -> tuple[float, float, bytes]:
        """The least cost of a word, how much more its second segmentation costs, and the ids of the first."""
        least, second, starts = self.least_costs(word)
        ids, end = [], len(word)
        while end:
            ids.append(self.ids[word[starts[end] : end]])
            end = starts[end]
        return least[-1], second - least[-1], b"".join(reversed(ids))

    def learn_together(self, words: list[str]) -> Iterator[tuple[str, tuple[float, float, bytes]]]:
        """Every word and what :meth:`learn` finds for it, thousands of words of like length at a time."""
        short = sorted((word for word in words if len(word) <= TOGETHER), key=len, reverse=True)
        passes = (self.forward(short[start : start + WORDS_A_PASS]) for start in range(0, len(short), WORDS_A_PASS))
        return chain(((word, self.learn(word)) for word in words if len(word) > TOGETHER), chain.from_iterable(passes))

    def forward(self, short: list[str]) -> Iterator[tuple[str, tuple[float, float, bytes]]]:
        """One Viterbi pass over words, the longest first."""
        lengths = np.array([len(word) for word in short])
        longest = int(lengths[0])
        letters = np.array(short, f"<U{longest}").view("<u4").reshape(len(short), longest)
        reaching = [int(np.count_nonzero(lengths >= size)) for size in range(longest + 1)]  # words of at least a length come first
        first, second = (np.full((longest + 1, len(short)), inf) for _ in range(2))
        last = np.zeros((longest + 1, len(short)), np.int64)  # the last piece's node and length
        first[0] = 0
        for start in range(longest):
            row = np.flatnonzero(first[start, : reaching[start + 1]] < inf)
            node = np.zeros(len(row), np.int64)
            for end in range(start + 1, longest + 1):
                reached = np.searchsorted(row, reaching[end])
                row = row[:reached]
                edge = node[:reached] << 21 | letters[row, end - 1]
                at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
                found = self.edges[at] == edge
                row, node = row[found], self.below[at[found]]
                if not len(row):
                    break
                cost = self.node_costs[node]
                total, least = first[start, row] + cost, first[end, row]
                better = total < least
                second[end, row] = np.where(better, np.minimum(least, second[start, row] + cost), np.minimum(second[end, row], total))
                first[end, row] = np.minimum(least, total)
                last[end, row[better]] = node[better] << 8 | end - start
        every = np.arange(len(short))
        least, margins = first[lengths, every], second[lengths, every]
        spelt = np.isinf(least) | np.isin(letters, self.without_piece).any(axis=1)
        margins = np.where(spelt, 0, margins) - np.where(spelt, 0, least)
        # Pieces are read from a word's end and written from the right.
        ids, begin = np.zeros((len(short), longest), "<u4"), np.full(len(short), longest)
        row, end = every[~spelt], lengths[~spelt]
        while len(row):
            piece = last[end, row]
            begin[row] -= 1
            ids[row, begin[row]] = self.node_ids[piece >> 8]
            end = end - (piece & 255)
            row, end = row[end > 0], end[end > 0]
        written, width = ids.tobytes(), ID_BYTES * longest
        starts = (every * width + ID_BYTES * begin).tolist()
        found = [written[start:end] for start, end in zip(starts, range(width, len(written) + 1, width), strict=True)]
        learnt = list(zip(least.tolist(), margins.tolist(), found, strict=True))
        for i in np.flatnonzero(spelt).tolist():
            learnt[i] = self.learn(short[i])
        return zip(short, learnt, strict=True)

    def look_up(self, words: pa.Array) -> pa.Table:
        """What is known of each of the words; those that are not remembered are learnt.

        When the memory is full, only the words asked for stay.
        """
        at = pc.index_in(words, self.known["word"])
        if at.null_count:
            new = words.filter(at.is_null()).unique()
            if len(self.known) + len(new) > REMEMBERED:
                self.known = self.known.take(at.drop_null().unique())
                at = pc.index_in(words, self.known["word"])
            found = pa.concat_tables(learnt_words(dict(some)) for some in batched(self.learn_together(plain_list(new)), WORDS_A_PASS))
            at = pc.coalesce(at, pc.add(pc.index_in(words, found["word"]), len(self.known)))
            self.known = pa.concat_tables([self.known, found]).combine_chunks()
        return self.known.take(at)

    def ways(self, word: str) -> list[tuple[float, bytes]]:
        """The best segmentations of a word that may change in a text."""
        if word not in self.searched:
            if len(self.searched) > REMEMBERED // 8:
                self.searched.clear()
            self.searched[word] = self.search(word, self.least_costs(word)[0], self.best)
        return self.searched[word]

    def split(self, names: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The words of parts of texts, the places of each part's words among them, and the bounds of each part."""
        several = pc.match_substring_regex(names, self.not_one_word)
        odd = [self.word.findall(SPACE + name) if name else [] for name in plain_list(names.filter(several))]
        single = pc.binary_join_element_wise(SPACE, names.filter(pc.invert(several)), "").cast(pa.large_string())
        several = several.to_numpy(zero_copy_only=False)
        sizes = np.ones(len(names), np.int64)
        sizes[several] = [len(words) for words in odd]
        order = np.empty(sizes.sum(), np.int64)
        in_odd = np.repeat(several, sizes)
        order[~in_odd] = np.arange(len(single))
        order[in_odd] = np.arange(len(single), len(order))
        return pa.concat_arrays([single, pa.array(chain.from_iterable(odd), pa.large_string())]), order, np.append(0, np.cumsum(sizes))

    def segment(self, texts: list[str]) -> list[list[tuple[float, bytes]]]:
        """Scores and ids of each text's best segmentations.

        The next best texts change only words whose second way costs least more
        than their first, so only these few are searched.
        """
        names, places, bounds = parts(pa.array(texts, pa.string()))
        words, order, ends = self.split(names)
        if not len(words):
            return [[(0.0, b"")] for _ in texts]
        known = self.look_up(words)
        # From the words of each distinct part to the words of each text.
        spread = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(order)).take(pa.array(places))
        at, bounds = np.array(spread.flatten()), np.cumsum([0, *np.diff(ends)[places]])[bounds]
        costs, margins = known["cost"].to_numpy()[at], known["margin"].to_numpy()[at]
        ends, written = placed(known["ids"].combine_chunks(), at)
        found = []
        for start, end in pairwise(bounds.tolist()):
            few = start + np.argsort(margins[start:end], kind="stable")[: self.best - 1]
            ways = [(i, costs[i], self.ways(words[at[i]].as_py())) for i in few.tolist() if margins[i] < inf]
            total = sum(costs[start:end].tolist())
            found.append([(-total - more, self.joined(written, ends, start, end, chosen)) for more, chosen in self.cheapest(ways)])
        return found

    def cheapest(self, words: list[tuple[int, float, list[tuple[float, bytes]]]]) -> list[tuple[float, dict[int, bytes]]]:
        """The best joint choices of ways for a few words, given by place, least cost and ways, and what each costs more."""
        choices: list[tuple[float, dict[int, bytes]]] = [(0.0, {})]
        for place, least, ways in words:
            both = ((more + (cost - least), chosen | {place: way}) for more, chosen in choices for cost, way in ways)
            choices = nsmallest(self.best, both, key=itemgetter(0))
        return choices

    @staticmethod
    def joined(written: memoryview, ends: np.ndarray, start: int, end: int, chosen: dict[int, bytes]) -> bytes:
        """The ids of the words from ``start`` to ``end``, some of them replaced by the ``chosen`` ones."""
        found, done = [], ends[start]
        for place in sorted(chosen):
            found += written[done : ends[place]], chosen[place]
            done = ends[place + 1]
        return b"".join([*found, written[done : ends[end]]])


def plain_list(texts: pa.Array) -> list[str]:
    """The strings of an array without nulls."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def learnt_words(found: dict[str, tuple[float, float, bytes]]) -> pa.Table:
    """Words and what :meth:`Segmenter.learn` finds for them, in columns, which take a fraction of the memory of objects."""
    costs, margins, ids = zip(*found.values(), strict=True) if found else ((), (), ())
    kinds = {"word": pa.large_string(), "cost": pa.float64(), "margin": pa.float64(), "ids": pa.large_binary()}
    return pa.table([list(found), costs, margins, ids], pa.schema(kinds.items()))


def parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct parts of texts between single spaces, each text's parts among them, and the bounds of each text.

    The model reads a part as if a space stood before it, and pieces hold spaces at
    their start only, so none crosses parts. Other spaces stay within a part, in the
    model's own spelling.
    """
    for spaces in ("  ", f"{SPACE} "):
        texts = pc.replace_substring(texts, spaces, 2 * SPACE)
    if pc.any(pc.or_(pc.starts_with(texts, " "), pc.ends_with(texts, " "))).as_py():
        texts = pc.replace_substring_regex(texts, r"\A | \z", SPACE)
    split = pc.split_pattern(texts, " ")
    coded = split.values.dictionary_encode()
    return coded.dictionary, np.array(coded.indices), np.array(split.offsets)


@lru_cache(maxsize=1)
def reads_parts(model: SentencePieceProcessor) -> bool:
    """Whether a model's ids of a text are those of its :func:`parts`: it only respells spaces, which begin its pieces."""
    spaces_and_ligature = " \ufb01  b\t "
    names = map(model.id_to_piece, range(model.get_piece_size()))
    return model.normalize(spaces_and_ligature) == SPACE + spaces_and_ligature.replace(" ", SPACE) and not any(SPACE in name.lstrip(SPACE) for name in names)


def placed(ids: pa.Array, places: np.ndarray) -> tuple[np.ndarray, memoryview]:
    """The ids at each place, one after another, and where each place's begin and end."""
    found = ids.take(pa.array(places))
    return np.frombuffer(found.buffers()[1], np.int64, len(places) + 1), memoryview(found.buffers()[2] or b"")


def model_ids(model: SentencePieceProcessor, texts: pa.Array) -> pa.Array:
    """The model's ids of each text; where the model allows it, every distinct part of the texts is encoded once."""
    names, places, bounds = parts(texts) if reads_parts(model) else (texts, np.arange(len(texts)), np.arange(len(texts) + 1))
    some = (plain_list(names[start : start + WORDS_A_PASS]) for start in range(0, len(names), WORDS_A_PASS))
    found = (array("I", ids).tobytes() for few in some for ids in model.encode(few, num_threads=1))
    ends, written = placed(pa.array(found, pa.large_binary()), places)
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends[bounds].astype(np.int32)), pa.py_buffer(written)])


@lru_cache(maxsize=1)
def processor(path: str) -> SentencePieceProcessor:
    """This worker's copy of a model."""
    return SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=1)
def segmenter(path: str, costs: bytes, best: int) -> Segmenter:
    """This worker's segmenter for a model file and the costs of its pieces."""
    return Segmenter(processor(path), np.frombuffer(costs), best)


def piece_costs(encoded: DataFrame, model: str, ids_col: str = "ids") -> np.ndarray:
    """What each piece of the model costs: its negative log probability in encoded texts.

    Every piece counts once more than it occurs. The result has one number for
    each id, whatever the size of the table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(processor(model).get_piece_size(), np.int64)
        for batch in slices(batches, 200):
            ids = np.frombuffer(b"".join(filter(None, batch.column(0).to_pylist())), "<u4")
            found += np.bincount(ids, minlength=len(found))
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["piece", "n"])

    counted = encoded.select(F.col(f"`{ids_col}`")).mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    counts = np.ones(processor(model).get_piece_size())
    for piece, n in counted.collect():
        counts[piece] += n
    return np.log(counts.sum()) - np.log(counts)


def encode(df: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", best: int = BEST) -> DataFrame:
    """Every text in the pieces of a SentencePiece model file, and its ``best`` likeliest segmentations.

    Returns one row per input row: the id column, ``ids`` (the model's own
    encoding, little-endian unsigned 32-bit integers) and ``segmentations``, an
    array of ``score`` (log probability by the pieces' frequencies in the encoded
    table) and ``ids``, best first; of equal scores any may come first. A text may
    have fewer. Null and empty texts have one without ids. Other columns are left
    out; repeated rows each give a row; an empty table gives none.
    """

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, BYTES_A_BATCH):
            yield batch.append_column("ids", model_ids(processor(model), batch.column("text")))

    def likeliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = segmenter(model, costs.value, best).segment
        kind = pa.list_(pa.struct([("score", pa.float64()), ("ids", pa.binary())]))
        for batch in portions(batches, BYTES_A_BATCH):
            found = [[{"score": s, "ids": i} for s, i in ways] for ways in segment(batch.column("text").to_pylist())]
            yield batch.drop_columns(["text"]).append_column("segmentations", pa.array(found, kind))

    texts = keyed_texts(df, id_col, text_col)
    id_type = texts.schema["id"].dataType.simpleString()
    encoded = store(texts.mapInArrow(own, f"id {id_type}, text string, ids binary"))
    costs = df.sparkSession.sparkContext.broadcast(piece_costs(encoded, model).tobytes())
    schema = f"id {id_type}, ids binary, segmentations array<struct<score:double,ids:binary>>"
    return encoded.mapInArrow(likeliest, schema).withColumnRenamed("id", id_col)


def decode(df: DataFrame, model: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of the ids in ``ids_col``, in place of any column of that name; null ids give null."""
    ids = df.select(F.col(f"`{ids_col}`").alias("ids"), F.struct(*(F.col(f"`{c}`") for c in df.columns if c.lower() != "decoded")).alias("rest"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            back = processor(model).decode
            texts = [None if ids is None else back(np.frombuffer(ids, "<u4").tolist()) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.string())], ["rest", "decoded"])

    done = ids.mapInArrow(apply, ids.select("rest", F.lit(None).cast("string").alias("decoded")).schema)
    return done.select("rest.*", "decoded")


def segmentation_report(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in pieces: their number and digest, the scores of the likeliest segmentations, and the digest of the text decoded."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode(documents(spark, folder), model).select("doc_id", "ids", F.col("segmentations.score").alias("scores"))
    return decode(encoded, model).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        "scores",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
