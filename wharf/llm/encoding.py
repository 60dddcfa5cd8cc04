"""Token ids of whole texts, with every distinct piece of text encoded only once per worker."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Texts may be cut at a space that a visible character follows: byte-level and
# word-level vocabularies alike never join the characters on its two sides.
CUT = re.compile(r" (?=\S)")
# A space that is not such a place.
NO_CUT = re.compile(r" (?:\s|$)")
# Letters and what follows them from an ASCII punctuation mark on: tokens do not cross from one to the other.
WORD_AND_TAIL = re.compile(r"([^\W\d_]+)([!-/:-@\[-^`{-~].*)", re.DOTALL)
# Small letters of Western Europe beyond ASCII.
LATIN = "ßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœ"
# Distinct pieces a worker remembers, which bounds its memory. The older half goes when
# the newer one is full, but pieces met again in the meantime have moved over.
REMEMBERED = 800_000
# Stands between pieces that are encoded together: a word of one token, which no piece
# without the digit has among its own.
MARK = " 0"
TOGETHER = 200
ID_BYTES = 4
# Characters split at a time; longer texts go through in several steps.
STEP = 1_000_000


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stretches(text: str) -> Iterator[str]:
    """The text in stretches of about ``STEP`` characters, cut where tokens cannot cross.

    Each stretch but the first begins with the space at its cut.
    """
    start = 0
    while len(text) - start > STEP and (cut := CUT.search(text, start + STEP)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class Encoder:
    """Encodes texts with a ``tokenizers`` vocabulary file.

    Strings that look like special tokens are ordinary text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        # Where the vocabulary ignores case, pieces that differ only by it are encoded once.
        upper, lower = self._ids([ascii_uppercase, ascii_lowercase])
        self.ignores_case = upper == lower
        letters = (ascii_lowercase if self.ignores_case else ascii_letters) + LATIN
        self.images = self._images(letters)
        self.plain = re.compile(f"[{letters}]+").fullmatch
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}

    def _images(self, letters: str) -> dict[int, str]:
        """What the steps before the vocabulary's model make of a space and of each letter, if they only replace characters.

        Words of such letters can then go straight to the model.
        """
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

        def steps(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [word for word, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

        first = letters[0]
        before = steps(" " + first)[0].removesuffix(first)
        images = {" ": before} | {letter: "".join(steps(" " + letter)).removeprefix(before) for letter in letters}
        whole = "".join(map(images.__getitem__, " " + letters))
        return {ord(c): image for c, image in images.items()} if steps(" " + letters) == [whole] else {}

    def encode(self, text: str) -> bytes:
        """The ids of one text as little-endian unsigned 32-bit integers."""
        if self.ignores_case:
            text = text.encode().lower().decode()
        return b"".join(map(self._encode, stretches(text)))

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many texts, one text after another, and the bounds of each text among them.

        Every distinct piece is looked up once, whatever the number of its places.
        """
        if not len(texts):
            return np.empty(0, "<u4"), np.zeros(1, np.int64)
        if self.ignores_case:
            texts = pc.ascii_lower(texts)
        split = pc.split_pattern(texts, " ")
        bounds = np.array(split.offsets)
        starts, coded = bounds[:-1], split.values.dictionary_encode()
        places, names = np.array(coded.indices), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        first = self._ids(coded.dictionary.take(pa.array(places[starts])).to_pylist())
        # Texts with a space that is not a cut are encoded whole, in the place of their first piece.
        no_cut = np.array([not name or name[0].isspace() for name in names])[places]
        no_cut[starts] = False
        places[starts] = len(names) + np.arange(len(texts))
        for row in np.flatnonzero(np.add.reduceat(no_cut, starts, dtype=np.int64)):
            first[row] = b"".join(map(self._encode, stretches(texts[row].as_py())))
            places[starts[row] + 1 : bounds[row + 1]] = len(names) + len(texts)
        used = np.flatnonzero(np.bincount(places, minlength=len(names))[: len(names)]).tolist()
        self._prepare({names[i] for i in used})
        found = [b""] * len(names)
        for i in used:
            found[i] = self.known[names[i]]
        ids = pa.array([*found, *first, b""], pa.large_binary()).take(pa.array(places))
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(places) + 1)
        return np.frombuffer(ids.buffers()[2], "<u4", ends[-1] // ID_BYTES), ends[bounds] // ID_BYTES

    def _encode(self, text: str) -> bytes:
        head, *pieces = CUT.split(text) if NO_CUT.search(text) else text.split(" ")
        self._prepare(set(pieces))
        return self._ids([head])[0] + b"".join(map(self.known.__getitem__, pieces))

    def _prepare(self, pieces: set[str]) -> None:
        """Have all these pieces among the newer ones."""
        new = pieces.difference(self.known)
        if new:
            if len(self.known) + len(new) > REMEMBERED // 2:
                self.older, self.known = self.known, {}
                new = pieces
            if len(self.tails) > REMEMBERED // 8:
                self.tails.clear()
            self._learn(self._unknown(new))

    def _unknown(self, pieces: set[str]) -> set[str]:
        """Those pieces that have to be encoded; the others are among the newer ones afterwards."""
        pieces = pieces.difference(self.known)
        again = {piece for piece in pieces if piece in self.older}
        self.known.update(zip(again, map(self.older.__getitem__, again), strict=True))
        return pieces.difference(again)

    def _learn(self, new: set[str]) -> None:
        """Encode new pieces, those with punctuation after a word in two parts that others share."""
        parts = {piece: m.groups() for piece in new if not piece.isalpha() and (m := WORD_AND_TAIL.fullmatch(piece))}
        words = self._unknown(new.difference(parts).union(word for word, _ in parts.values()))
        plain = list(filter(self.plain, words)) if self.images else []
        tokenize, images = self.tokenizer.model.tokenize, self.images
        for word in plain:
            self.known[word] = array("I", [token.id for token in tokenize(f" {word}".translate(images))]).tobytes()
        self.known.update(self._together(words.difference(plain), " "))
        self.tails.update(self._together({tail for _, tail in parts.values()}.difference(self.tails), ""))
        self.known.update((piece, self.known[word] + self.tails[tail]) for piece, (word, tail) in parts.items())

    def _together(self, pieces: set[str], before: str) -> Iterator[tuple[str, bytes]]:
        """Pieces, each with ``before`` in front, and their ids; many are encoded in one text.

        Only those that hold the mark's digit are encoded alone.
        """
        alone = [piece for piece in pieces if MARK[1] in piece or len(self.mark) > 1]
        yield from zip(alone, self._ids([before + piece for piece in alone]), strict=True)
        joined = list(pieces.difference(alone))
        for at in range(0, len(joined), TOGETHER):
            some = joined[at : at + TOGETHER]
            (ids,) = self._ids([before + f"{MARK}{before}".join(some)])
            marks = np.flatnonzero(np.frombuffer(ids, "<u4") == self.mark[0]) * ID_BYTES
            ends = [*marks.tolist(), len(ids)]
            starts = [0, *(marks + ID_BYTES).tolist()]
            yield from ((piece, ids[a:b]) for piece, a, b in zip(some, starts, ends, strict=True))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This worker's encoder for a vocabulary file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
