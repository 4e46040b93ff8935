"""Minimal perfect hashing: n distinct 64-bit keys get the slots 0 to n-1, with no table of keys.

Keys are thrown into a bit array; those that land alone keep their bit and the rest go on to the
next, smaller array. A key's slot is the number of set bits before its own, so a lookup costs a
few probes whatever the number of keys.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPREAD = np.uint64(0x9E3779B97F4A7C15)
ROOM = 2.0


def mix(keys: np.ndarray, salt: int) -> np.ndarray:
    """Well-spread 64-bit hashes of the keys, different for every salt."""
    x = (keys.astype(np.uint64) ^ np.uint64(salt * 0x632BE59BD9B4E019 % 2**64)) * SPREAD
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass(frozen=True)
class PerfectHash:
    """Levels as one bit array: `sizes` in bits, `words` of 64 bits, set bits before each word."""

    sizes: np.ndarray
    words: np.ndarray
    before: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """From distinct keys; raises ValueError when they are not."""
        sizes, levels = [], []
        while len(keys):
            if len(sizes) == 60:
                raise ValueError("keys are not distinct")
            bits = -(-max(64, int(len(keys) * ROOM)) // 64) * 64
            at = (mix(keys, len(sizes)) % np.uint64(bits)).astype(np.int64)
            alone = np.bincount(at, minlength=bits) == 1
            sizes.append(bits)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[at]]
        words = np.concatenate(levels or [np.zeros(0, np.uint64)])
        ones = np.bitwise_count(words).astype(np.int64)
        return cls(np.array(sizes, np.int64), words, np.cumsum(ones) - ones)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 where no bit is set. A stranger may get a slot: compare fingerprints."""
        found = np.full(len(keys), -1, np.int64)
        open_keys = np.arange(len(keys))
        first = 0
        for level, bits in enumerate(self.sizes):
            at = (mix(keys[open_keys], level) % np.uint64(bits)).astype(np.int64)
            word, bit = first + at // 64, (at % 64).astype(np.uint64)
            held = self.words[word]
            hit = (held >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(held & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_keys[hit]] = (self.before[word] + lower)[hit]
            open_keys = open_keys[~hit]
            first += bits // 64
        return found
