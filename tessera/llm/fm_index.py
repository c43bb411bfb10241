"""Full-text index over sequences of small integers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks over a sequence of symbols below ``2 ** bits``, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[np.ndarray, int]] = []
        self.bits = bits
        for shift in range(bits - 1, -1, -1):
            ones = (symbols >> shift) & 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((before, len(symbols) - int(before[-1])))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start = np.zeros_like(at)
        for level, (before, zeros) in enumerate(self.levels):
            one = ((symbol >> (self.bits - 1 - level)) & 1).astype(bool)
            ones, first = before[at], before[start]
            at = np.where(one, zeros + ones, at - ones)
            start = np.where(one, zeros + first, start - first)
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        found = np.zeros_like(at)
        for before, zeros in self.levels:
            ones = before[at]
            one = before[at + 1] > ones
            found = found * 2 + one
            at = np.where(one, zeros + ones, at - ones)
        return found


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order.  Zeros end a piece: each counts as a
    symbol of its own, so no comparison runs past the end of a piece."""
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text + ends.sum()).astype(np.int64)
    n, step = len(text), 1
    order = np.argsort(rank, kind="stable")
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[: max(n - step, 0)] = rank[step:] + 1
        key = rank * np.int64(int(rank.max()) + 2 + n) + ahead
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.zeros(n, np.int64)
        new[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
        rank, step = new, step * 2
        if rank[order[-1]] == n - 1:
            return order


class FMIndex:
    """Burrows-Wheeler transform of ``text`` with wavelet ranks and sampled positions.

    ``text`` consists of pieces of symbols from 1 to ``largest``, each ended by a zero.
    Every ``sample``-th position and every start of a piece is sampled.
    """

    def __init__(self, text: np.ndarray, largest: int, sample: int = 16):
        order = _sorted_suffixes(text)
        self.size = len(text)
        self.last = WaveletMatrix(text[order - 1], max(1, int(largest).bit_length()))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=largest + 1))])
        sampled = (order % sample == 0) | (text[order - 1] == 0)
        self.positions = np.where(sampled, order, -1)

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the range of suffixes that start with each pattern (a row of
        ``patterns``, aligned to the right)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        live = np.arange(len(patterns))
        for back in range(1, patterns.shape[1] + 1):
            live = live[(lengths[live] >= back) & (high[live] > low[live])]
            if not len(live):
                break
            symbol = patterns[live, -back]
            low[live] = self.first[symbol] + self.last.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.last.rank(symbol, high[live])
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to the nearest sampled position."""
        found, steps = np.full(len(rows), -1, np.int64), np.zeros(len(rows), np.int64)
        rows = rows.copy()
        open_ = np.arange(len(rows))
        while len(open_):
            at = self.positions[rows[open_]]
            known = at >= 0
            found[open_[known]] = at[known] + steps[open_[known]]
            open_ = open_[~known]
            symbol = self.last.symbol(rows[open_])
            rows[open_] = self.first[symbol] + self.last.rank(symbol, rows[open_])
            steps[open_] += 1
        return found
