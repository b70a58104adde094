"""A full-text index of word sequences: backward search and location of occurrences.

The indexed sequence holds symbols from 1 up; 0 separates parts, and no search
crosses a separator.
"""

from __future__ import annotations

import numpy as np

#: One position in so many is stored, besides the first of each part.
SAMPLE_STEP = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes that start there; each 0 is a symbol of its own.

    Suffixes sorted by their first h symbols are sorted by 2h with one more sort.
    """
    breaks = text == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, text + breaks.sum()).astype(np.int64)
    span, reach = int(rank.max()) + 2, 1
    while True:
        key = rank * span
        key[:-reach] += rank[reach:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(len(text), dtype=np.int64)
        rank[order] = new
        if new[-1] == len(text) - 1:
            return order
        span, reach = len(text) + 1, min(2 * reach, len(text) - 1)


class WaveletRanks:
    """How often a symbol occurs before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(symbols.max(initial=0)).bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            zeros_before = np.concatenate([[0], np.cumsum(~ones)]).astype(np.int64)
            self.levels.append((bit, zeros_before))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        start = np.zeros_like(end)
        for bit, zeros_before in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start, end = (np.where(one, zeros_before[-1] + at - zeros_before[at], zeros_before[at])
                          for at in (start, end))
        return end - start


class FmIndex:
    """Index of a non-empty sequence that starts and ends with 0."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        self.before = text[order - 1]
        self.ranks = WaveletRanks(self.before)
        self.first = np.searchsorted(text[order], np.arange(int(text.max()) + 2))
        stored = (order % SAMPLE_STEP == 0) | (self.before == 0)
        self.stored = stored
        self.stored_before = np.cumsum(stored) - 1
        self.positions = order[stored]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each row of ``patterns``, read from its end."""
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self.before), dtype=np.int64)
        alive = np.flatnonzero(patterns.max(axis=1, initial=0) < len(self.first) - 1)
        high[np.setdiff1d(np.arange(len(patterns)), alive)] = 0
        for column in reversed(range(patterns.shape[1])):
            symbol = patterns[alive, column]
            low[alive] = self.first[symbol] + self.ranks.rank(symbol, low[alive])
            high[alive] = self.first[symbol] + self.ranks.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position of each suffix: step back to a stored position and add the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        while len(away := np.flatnonzero(~self.stored[rows])):
            symbol = self.before[rows[away]]
            rows[away] = self.first[symbol] + self.ranks.rank(symbol, rows[away])
            steps[away] += 1
        return self.positions[self.stored_before[rows]] + steps
