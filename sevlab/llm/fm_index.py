"""An FM-index over a sequence of word numbers, searched for many phrases at once.

Suffixes are sorted by prefix doubling.  The last column is kept as a wavelet
matrix: one bit row for each binary digit of the symbols, with running counts.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; the last symbol must be a unique smallest one."""
    ranks = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    reach, size = 1, len(symbols)
    while True:
        later = np.zeros(size, np.int64)
        later[: size - reach] = ranks[reach:] + 1
        keys = ranks * (size + 1) + later
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        ranks[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if ranks[order[-1]] == size - 1:
            return order
        reach *= 2


class FMIndex:
    def __init__(self, symbols: np.ndarray):
        """``symbols``: non-negative numbers, of which 0 separates passages."""
        text = np.concatenate([symbols.astype(np.int64) + 1, [0]])
        order = suffix_order(text)
        last = text[order - 1]
        top = int(text.max())
        self.before = np.searchsorted(text[order], np.arange(top + 2))  # suffixes that start with a smaller symbol
        self.digits = range(max(top.bit_length(), 1) - 1, -1, -1)
        self.ones, self.zeros = [], []
        column = last
        for digit in self.digits:
            bits = (column >> digit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]))
            self.zeros.append(len(bits) - int(bits.sum()))
            column = np.concatenate([column[bits == 0], column[bits == 1]])
        self.last = last
        sampled = order % SAMPLE_EVERY == 0
        self.is_sampled = sampled
        self.sample_rank = np.concatenate([[0], np.cumsum(sampled)])
        self.samples = order[sampled]

    def _rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the last column above its row."""
        start = np.zeros(len(rows), np.int64)
        for digit, ones, zeros in zip(self.digits, self.ones, self.zeros, strict=True):
            one = ((symbols >> digit) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            rows = np.where(one, zeros + ones[rows], rows - ones[rows])
        return rows - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges (from, to) that start with each row of ``phrases``, all of one length."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        alive = np.flatnonzero((phrases + 1 < len(self.before) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(phrases)), alive)] = 0
        for place in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[alive, place] + 1
            low[alive] = self.before[symbols] + self._rank(symbols, low[alive])
            high[alive] = self.before[symbols] + self._rank(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the next sampled one and count the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        moving = np.flatnonzero(~self.is_sampled[rows])
        while len(moving):
            symbols = self.last[rows[moving]]
            rows[moving] = self.before[symbols] + self._rank(symbols, rows[moving])
            steps[moving] += 1
            moving = moving[~self.is_sampled[rows[moving]]]
        return self.samples[self.sample_rank[rows]] + steps
