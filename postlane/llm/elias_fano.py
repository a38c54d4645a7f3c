"""Elias-Fano sequences in numpy: non-decreasing integers in about two bits more than their spacing needs.

A value's low bits lie packed side by side; its high part is the number of zeros before its
one in a bit vector.  Access and search work on whole arrays of queries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

WORD = np.uint64(64)


def first_at_least(value: Callable[[np.ndarray], np.ndarray], low: np.ndarray, high: np.ndarray,
                   wanted: np.ndarray) -> np.ndarray:
    """For each query the first index in [low, high) whose value is at least `wanted`, else high."""
    low, high = low.copy(), high.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = (low[open_] + high[open_]) >> 1
        below = value(middle) < wanted[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
        open_ = open_[low[open_] < high[open_]]
    return low


ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def _select(words: np.ndarray, before: np.ndarray, rank: np.ndarray, flip: np.uint64 = np.uint64(0)) -> np.ndarray:
    """Position of the one (with flip=ALL: the zero) with this rank; before[i] counts the ones ahead of word i."""
    at = np.searchsorted(before, rank, side="right") - 1
    word, left, place = words[at] ^ flip, rank - before[at], np.zeros(len(rank), np.uint64)
    for width in (32, 16, 8, 4, 2, 1):
        width = np.uint64(width)
        ones = np.bitwise_count((word >> place) & ((np.uint64(1) << width) - np.uint64(1))).astype(np.int64)
        right = left >= ones
        left = left - np.where(right, ones, 0)
        place = place + np.where(right, width, np.uint64(0))
    return at * 64 + place.astype(np.int64)


def _next(words: np.ndarray, before: np.ndarray, start: np.ndarray, rank: np.ndarray, flip: np.uint64 = np.uint64(0)) -> np.ndarray:
    """The same for ones that are the first from `start` on: most lie in the word where the search starts."""
    word = (words[start >> 6] ^ flip) >> (start & 63).astype(np.uint64)
    place = start + np.bitwise_count((word & (~word + np.uint64(1))) - np.uint64(1)).astype(np.int64)
    far = np.flatnonzero(word == 0)
    place[far] = _select(words, before, rank[far], flip)
    return place


class EliasFano:
    """arrays holds all that a sequence needs, ready to be stored and memory-mapped."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.size, self.low_bits, self.buckets = (int(x) for x in arrays["shape"])
        self.low, self.high, self.arrays = arrays["low"], arrays["high"], arrays
        self.ones = arrays["ones"]
        self.zeros = np.arange(len(self.ones), dtype=np.int64) * 64 - self.ones

    @classmethod
    def of(cls, values: np.ndarray, universe: int) -> EliasFano:
        """values are sorted, unsigned and below `universe`."""
        n = len(values)
        low_bits = min(max((universe // max(n, 1)).bit_length() - 1, 0), 56)
        top = (values >> np.uint64(low_bits)).astype(np.int64)
        buckets = int(top[-1]) + 1 if n else 1
        high = np.zeros((n + buckets) // 64 + 1, np.uint64)
        place = top + np.arange(n)
        np.bitwise_or.at(high, place >> 6, np.uint64(1) << (place & 63).astype(np.uint64))
        low = np.zeros(n * low_bits // 64 + 2, np.uint64)
        if low_bits:
            rest = values & np.uint64((1 << low_bits) - 1)
            bit = np.arange(n, dtype=np.int64) * low_bits
            shift = (bit & 63).astype(np.uint64)
            np.bitwise_or.at(low, bit >> 6, rest << shift)
            over = np.flatnonzero(shift + np.uint64(low_bits) > WORD)
            np.bitwise_or.at(low, (bit[over] >> 6) + 1, rest[over] >> (WORD - shift[over]))
        ones = np.concatenate(([0], np.cumsum(np.bitwise_count(high), dtype=np.int64)[:-1]))
        return cls({"shape": np.array([n, low_bits, buckets]), "low": low, "high": high, "ones": ones})

    def low_part(self, index: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(index), np.uint64)
        bit = index * self.low_bits
        at, shift = bit >> 6, (bit & 63).astype(np.uint64)
        over = np.where(shift > 0, self.low[at + 1] << ((WORD - shift) & np.uint64(63)), np.uint64(0))
        return ((self.low[at] >> shift) | over) & np.uint64((1 << self.low_bits) - 1)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        top = (_select(self.high, self.ones, index) - index).astype(np.uint64)
        return (top << np.uint64(self.low_bits)) | self.low_part(index)

    def neighbours(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values at each index and at the one after it."""
        first = _select(self.high, self.ones, index)
        second = _next(self.high, self.ones, first + 1, index + 1)
        return tuple(((place - i).astype(np.uint64) << np.uint64(self.low_bits)) | self.low_part(i)
                     for place, i in ((first, index), (second, index + 1)))

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, or -1 where the sequence lacks it."""
        top = (values >> np.uint64(self.low_bits)).astype(np.int64)
        found = np.full(len(values), -1, np.int64)
        inside = np.flatnonzero(top < self.buckets)
        if not self.size or not len(inside):
            return found
        top, low = top[inside], values[inside] & np.uint64((1 << self.low_bits) - 1)
        after_zero = np.where(top > 0, _select(self.high, self.zeros, np.maximum(top - 1, 0), ALL) + 1, 0)
        starts, ends = after_zero - top, _next(self.high, self.zeros, after_zero, top, ALL) - top
        at = first_at_least(self.low_part, starts, ends, low)
        hit = at < ends
        hit[hit] = self.low_part(at[hit]) == low[hit]
        found[inside[hit]] = at[hit]
        return found
