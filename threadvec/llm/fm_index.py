"""A full-text index over word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE = 8  # every so many positions are kept; others are found by walking back
END = 0   # closes the indexed sequence; symbols of the text start at 1


def suffix_order(seq: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank = np.unique(seq, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        following = np.zeros(len(seq), np.int64)
        following[:-length or None] = rank[length:] + 1
        key = rank * (len(seq) + 1) + following
        order = np.argsort(key, kind="stable")
        changed = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(changed)
        rank[order] = changed
        length *= 2
        if changed[-1] == len(seq) - 1 or length >= len(seq):
            return order


class WaveletMatrix:
    """Counts of a symbol before a position, by one bit row per binary digit of the symbols."""

    def __init__(self, seq: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in range(n_symbols.bit_length() - 1, -1, -1):
            ones = (seq >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, len(seq) - int(before[-1]), before))
            seq = np.concatenate([seq[ones == 0], seq[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start = np.zeros_like(position)
        for bit, zeros, ones in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            position = np.where(one, zeros + ones[position], position - ones[position])
        return position - start


class FMIndex:
    """Finds every occurrence of phrases in a sequence of symbols from 1 to ``n_symbols``."""

    def __init__(self, seq: np.ndarray, n_symbols: int):
        seq = np.append(seq, END).astype(np.int64)
        order = suffix_order(seq)
        self.last = seq[order - 1]  # the symbol before each suffix
        self.ranks = WaveletMatrix(self.last, n_symbols)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(seq, minlength=n_symbols + 1))])
        self.kept = np.where(order % SAMPLE == 0, order, -1)

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.below[symbol] + self.ranks.rank(symbol, row)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, position)`` of all occurrences.

        ``phrases`` has a row per phrase, filled up with 0 on the left.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        alive = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[alive, column]
            going = symbol > 0
            rows = alive[going]
            low[rows] = self._step(symbol[going], low[rows])
            high[rows] = self._step(symbol[going], high[rows])
            alive = alive[low[alive] < high[alive]]
        many = (high - low)[alive]
        phrase = np.repeat(alive, many)
        row = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low[alive], many)
        position = np.empty(len(row), np.int64)
        steps, walking = 0, np.arange(len(row))
        while len(walking):
            kept = self.kept[row[walking]]
            position[walking[kept >= 0]] = kept[kept >= 0] + steps
            walking = walking[kept < 0]
            row[walking] = self._step(self.last[row[walking]], row[walking])
            steps += 1
        return phrase, position
