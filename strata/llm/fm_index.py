"""A compressed full-text index over integer sequences, searched for many patterns at once.

The Burrows-Wheeler transform of the text is held as a wavelet matrix of packed
bits.  Backward search narrows the range of suffixes that start with a
pattern, one symbol at a time from its end; the width of the range is the
number of occurrences.
"""

from __future__ import annotations

import numpy as np


class FmIndex:
    """Index of sequences; patterns up to ``reach`` symbols long never match across two of them."""

    def __init__(self, sequences: list[np.ndarray], reach: int):
        self.symbols = np.unique(np.concatenate([*sequences, np.empty(0, dtype=np.uint32)]))
        # 0 ends every sequence; no pattern holds it.
        text = np.concatenate([np.append(np.searchsorted(self.symbols, s) + 1, 0) for s in sequences])
        order = self._suffixes(text, reach)
        last = text[order - 1]
        self.bits = max(int(len(self.symbols)).bit_length(), 1)
        counts = np.bincount(text, minlength=len(self.symbols) + 2)
        self.starts = np.concatenate(([0], np.cumsum(counts)))
        self._build(last)
        every = np.arange(len(self.symbols) + 1)
        self.base = self.starts[every] - self._walk(every, np.zeros(len(every), dtype=np.int64))

    @staticmethod
    def _suffixes(text: np.ndarray, reach: int) -> np.ndarray:
        """Suffix order by their first symbols, at least ``reach`` of them, by prefix doubling."""
        rank, length = text.astype(np.int64), 1
        while True:
            ahead = np.zeros(len(text), dtype=np.int64)
            ahead[:-length] = rank[length:] + 1
            key = rank * (len(text) + len(text) + 2) + ahead if length > 1 else rank * (int(text.max()) + 2) + ahead
            order = np.argsort(key, kind="stable")
            length *= 2
            if length >= reach or length >= len(text):
                return order
            ordered = key[order]
            rank = np.empty(len(text), dtype=np.int64)
            rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))

    def _build(self, symbols: np.ndarray) -> None:
        self.words, self.sums, self.zeros = [], [], []
        for level in reversed(range(self.bits)):
            ones = (symbols >> level & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, dtype=np.uint8)
            padded[: len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            self.words.append(words)
            self.sums.append(np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64))))
            self.zeros.append(int(len(ones) - ones.sum()))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def _walk(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follow positions down the wavelet matrix along their symbols' bits."""
        for depth, (words, sums, zeros) in enumerate(zip(self.words, self.sums, self.zeros)):
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = sums[block] + np.bitwise_count(words[block] & below)
            set_bit = (symbols >> (self.bits - 1 - depth) & 1).astype(bool)
            at = np.where(set_bit, zeros + ones, at - ones)
        return at

    def at_least_twice(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether each pattern ``text[start:end]`` occurs at least twice; its symbols must be indexed ones."""
        codes = np.searchsorted(self.symbols, text) + 1
        found = np.zeros(len(starts), dtype=bool)
        active, at = np.arange(len(starts)), ends.copy()
        low = np.zeros(len(starts), dtype=np.int64)
        high = np.full(len(starts), self.starts[-1])
        while len(active):
            at = at - 1
            symbol = codes[at]
            base = self.base[symbol]
            low, high = base + self._walk(symbol, low), base + self._walk(symbol, high)
            several = high - low >= 2
            done = several & (at == starts[active])
            found[active[done]] = True
            more = several & ~done
            active, at, low, high = active[more], at[more], low[more], high[more]
        return found
