"""Word shingles of texts as 64-bit hashes, MinHash signatures, and early pruning by Bayes' rule."""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa

from opskpi.llm.arrow_text import word_hashes

SHINGLE_WORDS = 5
CHUNK = 1 << 15
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and where each text starts.

    A shingle is five successive words; a text with fewer words is one shingle, without words none.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    begin = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + offsets[owner]
    left = offsets[owner + 1] - begin
    mixed = np.zeros(len(owner), np.uint64)
    for place in range(SHINGLE_WORDS):
        word = words[np.minimum(begin + place, max(len(words) - 1, 0))] if len(words) else mixed
        mixed = np.where(place < left, (mixed ^ word) * SPREAD, mixed)
        mixed ^= mixed >> np.uint64(31)
    order = np.lexsort((mixed, owner))
    mixed, owner = mixed[order], owner[order]
    fresh = np.append(True, (mixed[1:] != mixed[:-1]) | (owner[1:] != owner[:-1]))[:len(mixed)]
    return mixed[fresh], np.append(0, np.cumsum(np.bincount(owner[fresh], minlength=len(sizes))))


def signatures(shingles: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """MinHash signatures (one row per text) of non-empty sets; rows of empty sets are zero."""
    random = np.random.default_rng(17)
    factors = random.integers(0, 1 << 63, length, np.uint64) * np.uint64(2) + np.uint64(1)
    terms = random.integers(0, 1 << 63, length, np.uint64)
    found = np.zeros((len(offsets) - 1, length), np.uint64)
    filled = np.flatnonzero(np.diff(offsets))
    k = 0
    while k < len(filled):  # a chunk fits the processor's cache
        stop = max(k + 1, int(np.searchsorted(offsets[filled + 1], offsets[filled[k]] + CHUNK, side="right")))
        rows = filled[k:stop]
        part = shingles[offsets[rows[0]]:offsets[rows[-1] + 1]]
        cuts = offsets[rows] - offsets[rows[0]]
        for i in range(length):
            found[rows, i] = np.minimum.reduceat(part * factors[i] + terms[i], cuts)
        k = stop
    return (found >> np.uint64(32)).astype(np.uint32)


def least_matches(length: int, batch: int, similarity: float, miss: float) -> list[tuple[int, int]]:
    """After each batch of signature places: (places compared, fewest matches worth going on with).

    With an even prior, the similarity of a pair that agrees in m of n places follows a beta
    distribution. A pair is given up when it leaves less than `miss` for the wanted similarity.
    """
    bounds = []
    for n in range(batch, length + 1, batch):
        tail, m = 0.0, 0
        while True:
            tail += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if tail >= miss:
                break
            m += 1
        bounds.append((n, m))
    return bounds


def promising(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray,
              bounds: list[tuple[int, int]]) -> np.ndarray:
    """Numbers of the pairs (row i of `left`, row j of `right`) that survive every batch."""
    alive = np.arange(len(i))
    matches = np.zeros(len(i), np.int16)
    start = 0
    for n, least in bounds:
        matches = matches + (left[i[alive], start:n] == right[j[alive], start:n]).sum(1, dtype=np.int16)
        good = matches >= least
        alive, matches = alive[good], matches[good]
        start = n
    return alive
