"""An FM-index over a sequence of small integers, with every query done for many patterns at once."""

from __future__ import annotations

import numpy as np

#: Every so many text positions one suffix position is stored.
SAMPLE_STEP = 8


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    n, step = len(text), 1
    while True:
        following = np.zeros(n, np.int64)
        following[: n - step] = rank[step:] + 1
        key = rank * (n + 2) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class WaveletMatrix:
    """Rank and access on a sequence, bit by bit from the highest."""

    def __init__(self, values: np.ndarray) -> None:
        self.bits = max(int(values.max()).bit_length(), 1)
        self.ones, self.zeros = [], []
        for b in range(self.bits - 1, -1, -1):
            bit = (values >> b & 1).astype(bool)
            self.ones.append(np.concatenate(([0], np.cumsum(bit, dtype=np.int32))).astype(np.int32))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.concatenate((values[~bit], values[bit]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before position ``end``."""
        start = np.zeros_like(end)
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros, strict=True)):
            is_one = (symbol >> (self.bits - 1 - level) & 1).astype(bool)
            start = np.where(is_one, zeros + ones[start], start - ones[start])
            end = np.where(is_one, zeros + ones[end], end - ones[end])
        return end - start

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at the given positions."""
        value = np.zeros_like(at)
        for ones, zeros in zip(self.ones, self.zeros, strict=True):
            is_one = ones[at + 1] > ones[at]
            value = value * 2 + is_one
            at = np.where(is_one, zeros + ones[at], at - ones[at])
        return value


class FMIndex:
    """Index of ``text``, whose symbols are 1 or more and 0 where nothing may match."""

    def __init__(self, text: np.ndarray) -> None:
        text = np.concatenate((text + 1, [0])).astype(np.int64)  # its end sorts before all symbols
        order = _suffix_order(text)
        self.last = WaveletMatrix(text[order - 1])
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))  # suffixes that begin with a smaller symbol
        self.sampled = order % SAMPLE_STEP == 0
        self.samples = order[self.sampled]
        self.sample_rank = np.concatenate(([0], np.cumsum(self.sampled)))

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, row of ``patterns``) of every occurrence; all patterns have one length."""
        patterns = patterns + 1
        which = np.flatnonzero((patterns < len(self.before) - 1).all(axis=1))
        lo, hi = np.zeros(len(which), np.int64), np.full(len(which), self.before[-1], np.int64)
        for k in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[which, k]
            lo = self.before[symbol] + self.last.rank(symbol, lo)
            hi = self.before[symbol] + self.last.rank(symbol, hi)
            found = lo < hi
            which, lo, hi = which[found], lo[found], hi[found]
        n = hi - lo
        row = np.repeat(lo - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return self._locate(row), np.repeat(which, n)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back through the text until a stored position is met."""
        position, steps = np.zeros_like(row), 0
        open_ = np.arange(len(row))
        while len(open_):
            known = self.sampled[row]
            position[open_[known]] = self.samples[self.sample_rank[row[known]]] + steps
            open_, row = open_[~known], row[~known]
            symbol = self.last.access(row)
            row = self.before[symbol] + self.last.rank(symbol, row)
            steps += 1
        return position
