"""A full-text index over a sequence of symbols, searched for many phrases at once.

Suffix order, Burrows-Wheeler transform, a wavelet matrix for symbol ranks, and every
``step``-th suffix position.  All steps are array operations over all phrases together.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix doubling."""
    n = len(text)
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - length)] = rank[length:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])]) if n else rank
        if not n or rank[order[-1]] == n - 1:
            return order
        length *= 2


class FMIndex:
    """Index of ``text``, symbols from 1 to ``top``; 0 parts stretches that no phrase may cross."""

    def __init__(self, text: np.ndarray, top: int, step: int = 8):
        text = np.concatenate([text + 1, [0]]).astype(np.int64)  # one end, below every other symbol
        top += 1
        order = suffix_order(text)
        self.size = len(text)
        last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top + 1))])
        self.levels = []
        level = last
        for bit in range(max(1, int(top).bit_length()) - 1, -1, -1):
            ones = (level >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), int(self.size - ones.sum())))
            level = np.concatenate([level[ones == 0], level[ones == 1]])
        self.sampled = order % step == 0
        self.sample = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each row."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = ((symbol >> bit) & 1).astype(bool)
            row = np.where(up, zeros + ones[row], row - ones[row])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return row - start

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The transform's symbol at each row."""
        value = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = ones[row + 1] > ones[row]
            value |= up.astype(np.int64) << bit
            row = np.where(up, zeros + ones[row], row - ones[row])
        return value

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the rows of each phrase.  ``phrases`` is padded on the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            active = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[active, lengths[active] - back] + 1
            low[active] = self.before[symbol] + self.rank(symbol, low[active])
            high[active] = self.before[symbol] + self.rank(symbol, high[active])
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of rows: walk back to the next sampled suffix and add the steps."""
        row, steps, found = row.copy(), np.zeros_like(row), np.empty_like(row)
        left = np.arange(len(row))
        while len(left):
            done = self.sampled[row[left]]
            at = left[done]
            found[at] = self.positions[self.sample[row[at]]] + steps[at]
            left = left[~done]
            symbol = self.symbol(row[left])
            row[left] = self.before[symbol] + self.rank(symbol, row[left])
            steps[left] += 1
        return found
