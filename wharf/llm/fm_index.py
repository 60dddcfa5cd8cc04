"""A compressed full-text index over word numbers, searched backwards for many passages at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A sequence of symbols as one bit vector for each of their bits, with fast counts of any symbol."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        largest = int(symbols.max(initial=0))
        everything = np.arange(largest + 1)
        for bit in reversed(range(largest.bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros(len(symbols) // 64 * 8 + 8, np.uint8)
            packed[: -(-len(symbols) // 8)] = np.packbits(ones, bitorder="little")
            words = packed.view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self.levels.append((bit, words, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.first = self._follow(everything, np.zeros(largest + 1, np.int64))

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self.levels:
            word = at >> 6
            rest = words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(rest)
            at = np.where(symbols >> bit & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each position."""
        return self._follow(symbols, at) - self.first[symbols]


def pair_ranks(ranks: np.ndarray, shift: int) -> np.ndarray:
    """Ranks of each position's rank joined with that of the position ``shift`` further on."""
    return np.unique(ranks * (int(ranks.max()) + 1) + np.roll(ranks, -shift), return_inverse=True)[1]


class PassageIndex:
    """Tells where a run of ``length`` symbols also occurs earlier in the text.

    ``text`` holds symbols from 1 and a 0 after every passage. Its positions are
    sorted by the ``length`` symbols that follow them; the symbols before them,
    in that order, are what the wavelet matrix stores. Searching needs no more
    than the matrix, the symbols' counts and the bounds of equal runs.
    """

    def __init__(self, text: np.ndarray, length: int):
        self.text, self.length = text, length
        ranks, known = text.astype(np.int64), 1
        while 2 * known < length:
            ranks, known = pair_ranks(ranks, known), 2 * known
        runs = pair_ranks(ranks, length - known) if length > known else ranks
        shorter = pair_ranks(ranks, length - 1 - known) if length - 1 > known else ranks
        order = np.argsort(runs, kind="stable")
        self.before = WaveletMatrix(text[order - 1])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))[:-1]])
        starts = self._starts(runs[order])
        # The first position with the same run, as equal ones keep the text's order.
        self.earliest = np.repeat(order[starts], np.diff([*starts, len(text)]))
        starts = self._starts(shorter[order])
        sizes = np.diff([*starts, len(text)])
        self.low, self.high = np.repeat(starts, sizes), np.repeat(starts + sizes, sizes)

    @staticmethod
    def _starts(ranks: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.diff(ranks, prepend=-1))

    def repeated(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Mark every position of the text at which a run starts that also starts earlier.

        All passages are read from their ends, a symbol at a time. The range of
        positions that match what was read is kept to ``length - 1`` symbols, so
        one more symbol tells whether a whole run matches, and where first.
        """
        found = np.zeros(len(self.text), bool)
        longest_first = np.argsort(-sizes, kind="stable")
        ends, sizes = (starts + sizes)[longest_first], sizes[longest_first]
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.text), np.int64)
        for step in range(int(sizes.max(initial=0))):
            active = np.searchsorted(-sizes, -step)
            at = ends[:active] - 1 - step
            symbols = self.text[at]
            low, high = (self.smaller[symbols] + self.before.rank(symbols, x[:active]) for x in (low, high))
            if step >= self.length - 1:
                found[at] = self.earliest[low] < at
                low, high = self.low[low], self.high[low]
        return found
