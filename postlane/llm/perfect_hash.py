"""Minimal perfect hashing of 128-bit keys in numpy.

Keys that fall alone on a bit of the first level set it; the others go on to the next
level.  A key's slot is the number of set bits before its own, so n keys fill the slots
0 to n - 1 and need three to four bits each.
"""

from __future__ import annotations

import numpy as np

#: Bits of a level for each key that reaches it.
ROOM = 2


def _bits_of(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit that each key (a row of two 64-bit numbers) falls on at a level of `size` bits."""
    mixed = keys[:, 0] ^ (keys[:, 1] * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64((level + 1) * 0xD1B54A32D192ED03 % (1 << 64))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)


class PerfectHash:
    """arrays holds all that the function needs, ready to be stored and memory-mapped."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.sizes, self.bits, self.before, self.arrays = arrays["sizes"], arrays["bits"], arrays["before"], arrays

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """keys are distinct rows of two unsigned 64-bit numbers."""
        sizes, levels = [], []
        while len(keys):
            size = -(-ROOM * len(keys) // 64) * 64
            bit = _bits_of(keys, len(sizes), size).astype(np.int64)
            alone = np.bincount(bit, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[bit]]
        bits = np.concatenate(levels) if levels else np.empty(0, np.uint64)
        before = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
        return cls({"sizes": np.array(sizes, np.int64), "bits": bits, "before": before})

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot.  Of keys outside the set, some give -1 and others any slot."""
        slot, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            bit = _bits_of(keys[left], level, size) + np.uint64(start)
            word, at = self.bits[bit >> np.uint64(6)], bit & np.uint64(63)
            hit = (word >> at) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << at) - np.uint64(1)))
            slot[left[hit]] = self.before[bit[hit] >> np.uint64(6)] + lower[hit]
            left, start = left[~hit], start + size
        return slot
