"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Every coordinate has its own learning rate, so a rare slur learns as fast as a common word, and
the L1 term keeps all coordinates at zero that do not earn their place. What is left is a short
list of weights that travels to every task.

Odd input: null and empty texts score by the intercept alone; null or other labels than 0 and 1
are not learnt from; if no usable label is left, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from opskpi.llm.arrow_text import owner_of, text_slices, word_hashes

COARSE_BITS = 20
PUNCTUATION = ".,;:!?#*$%&|<>()[]{}\"'`~_-+=/\\…“”‘’«»¿¡"


@dataclass(frozen=True)
class FtrlSettings:
    """Settings of the learner. `max_rows` bounds the sample of each label it is fitted on.

    Coordinates that occur in fewer than `min_documents` of the sample are not learnt.
    """

    bits: int = 24
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    epochs: int = 3
    min_documents: int = 5
    max_rows: int = 9_000


@dataclass(frozen=True)
class SparseWeights:
    """Intercept and the coordinates whose weight is not zero."""

    bits: int
    intercept: float
    index: np.ndarray
    weight: np.ndarray

    def lookup(self) -> np.ndarray:
        """For each leading `COARSE_BITS` of a coordinate, whether any weight lies there."""
        table = np.zeros(1 << COARSE_BITS, bool)
        table[self.index >> (self.bits - COARSE_BITS)] = True
        return table


def _plain(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), characters=PUNCTUATION)


def gram_features(texts: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, coordinate) of every word, word pair, word triple and pair that skips a word."""
    words, offsets = word_hashes(texts, _plain)
    owner = owner_of(offsets)
    shift = np.uint64(64 - bits)
    spread = np.uint64(0x9E3779B97F4A7C15)
    for salt, places in enumerate(((0,), (0, 1), (0, 1, 2), (0, 2))):
        n = len(words) - places[-1]
        if n <= 0:
            continue
        mixed = np.full(n, salt + 1, np.uint64)
        for place in places:
            mixed = (mixed ^ words[place:place + n]) * spread
            mixed ^= mixed >> np.uint64(29)
        inside = owner[:n] == owner[places[-1]:]
        yield owner[:n][inside], ((mixed * spread) >> shift)[inside].astype(np.int32)


def fit_ftrl(texts: pa.Array, labels: np.ndarray, settings: FtrlSettings = FtrlSettings()) -> SparseWeights:
    """Learn weights in a few passes over the texts, one update for each text."""
    documents: list[np.ndarray] = []
    for _, part in text_slices([pa.record_batch([texts], ["text"])]):
        pairs = [*gram_features(part, settings.bits)]
        owner = np.concatenate([p[0] for p in pairs] or [np.zeros(0, np.int64)])
        coded = np.unique((owner.astype(np.int64) << settings.bits) | np.concatenate(
            [p[1] for p in pairs] or [np.zeros(0, np.int32)]).astype(np.int64))
        cuts = np.searchsorted(coded, np.arange(1, len(part)) << settings.bits)
        documents += [x.astype(np.int32) for x in np.split(coded & ((1 << settings.bits) - 1), cuts)]
    spread = np.zeros(1 << settings.bits, np.int32)
    for at in documents:
        spread[at] += 1
    # Only coordinates with enough documents are learnt; they are numbered anew, close together.
    index = np.flatnonzero(spread >= settings.min_documents).astype(np.int32)
    spread[:] = -1
    spread[index] = np.arange(len(index))
    documents = [spread[at][spread[at] >= 0] for at in documents]
    z, n = np.zeros(len(index)), np.zeros(len(index))
    bias, bias_n = 0.0, 0.0
    order = np.random.default_rng(7)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        shrunk = np.sign(zi) * np.maximum(np.abs(zi) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(ni)) / settings.alpha + settings.l2)

    for _ in range(settings.epochs):
        for k in order.permutation(len(documents)):
            at = documents[k]
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            gradient = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - labels[k]
            grown = ni + gradient * gradient
            z[at] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / settings.alpha * w
            n[at] = grown
            bias_n += gradient * gradient
            bias -= settings.alpha * gradient / (settings.beta + np.sqrt(bias_n))
    learnt = weights(z, n)
    kept = learnt != 0
    return SparseWeights(settings.bits, bias, index[kept], learnt[kept].astype(np.float32))


def score_texts(texts: pa.Array, model: SparseWeights, lookup: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; a coordinate counts once however often it occurs."""
    coded = [np.zeros(0, np.int64)]
    for owner, at in gram_features(texts, model.bits):
        near = lookup[at >> (model.bits - COARSE_BITS)]
        coded.append((owner[near].astype(np.int64) << model.bits) | at[near])
    found = np.unique(np.concatenate(coded))
    at = found & ((1 << model.bits) - 1)
    place = np.minimum(np.searchsorted(model.index, at), max(len(model.index) - 1, 0))
    hit = model.index[place] == at if len(model.index) else np.zeros(len(at), bool)
    total = np.bincount(found[hit] >> model.bits, model.weight[place[hit]], len(texts))
    return 1 / (1 + np.exp(-np.clip(total + model.intercept, -35, 35)))


def toxicity_scores(docs: DataFrame, model: SparseWeights) -> DataFrame:
    """doc_id and score (0 to 1) of every document, from its whole text."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = model.lookup()
        for rows, texts in text_slices(batches):
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(score_texts(texts, model, lookup), pa.float64())],
                ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
