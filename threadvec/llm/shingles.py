"""Word shingles of many texts at once, as 64-bit hashes, and their MinHash values."""

from __future__ import annotations

from functools import cache

import numpy as np

from threadvec.llm.decontamination import TO_WORDS

WORDS = 5
SPACE = 32
_random = np.random.default_rng(20240501)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
INVERSE = pow(BASE, -1, 1 << 64)
N_HASHES = 160
FACTORS = _random.integers(0, 1 << 31, N_HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, N_HASHES, np.uint32)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHashes:
    """Hashes of any stretches of ``data``, from sums of its bytes weighted by place."""

    def __init__(self, data: np.ndarray):
        self.size = 1 << (len(data) + 1).bit_length()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _powers(BASE, self.size)[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * _powers(INVERSE, self.size)[start])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of all ``texts`` in order, and the number of words of each text."""
    data = np.frombuffer(b" " + b" ".join(t.translate(TO_WORDS) for t in texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff((data != SPACE).view(np.int8))) + 1
    start, stop = edges[::2], edges[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(start, ends, side="right"), prepend=0)
    return SpanHashes(data).of(start, stop), counts


def shingles(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every ``words`` words in a row, text by text, and how many each text has.

    A text with fewer words, but not none, has one shingle of all its words.
    """
    hashes, counts = word_hashes(texts)
    first = np.cumsum(counts) - counts
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    weights = _powers(BASE, words)
    joined = sum((padded[k:k + len(hashes)] * weights[k] for k in range(words)), np.zeros(len(hashes), np.uint64))
    for doc in np.flatnonzero((counts > 0) & (counts < words)):
        own = hashes[first[doc]:first[doc] + counts[doc]]
        joined[first[doc]] = (own * weights[:len(own)]).sum() + np.uint64(len(own))
    many = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    ends = np.cumsum(many)
    take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - many), many)
    return _mixed(joined[take]), many


def minhashes(hashes: np.ndarray, counts: np.ndarray, n: int = N_HASHES) -> np.ndarray:
    """The ``n`` MinHash values of each text; texts without shingles have zeros."""
    out = np.zeros((len(counts), n), np.uint32)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        values = (hashes >> np.uint64(32)).astype(np.uint32)
        room = np.empty_like(values)
        for k in range(n):
            np.multiply(values, FACTORS[k], out=room)
            np.add(room, SHIFTS[k], out=room)
            out[full, k] = np.minimum.reduceat(room, starts)
    return out
