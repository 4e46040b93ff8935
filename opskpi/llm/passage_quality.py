"""Quality scores from attention-based multiple-instance learning.

A document is a bag of passages and only the document carries a label. Every passage is encoded
from its letters, letter pairs and character classes; a gated attention layer, learnt from the
document labels alone, weighs the passages; the weighted sum of their encodings is scored. One
page of litter in a long clean text can so weigh as much as it should.

Odd input: null and empty texts are one empty passage and get that passage's score; null or other
labels than 0 and 1 are not learnt from; if no usable label is left, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from opskpi.llm.arrow_text import owner_of, text_slices

PASSAGE_BYTES = 400
SLICE = 1 << 20  # bytes of text that are encoded at once; the work arrays take about 50 times as much
PAIR_BUCKETS = 192
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\t\r", ".,;:?'\"-()",
           "!", "|", "#*$%&", "<>{}[]\\/=_@~^`+")


@dataclass(frozen=True)
class MilSettings:
    """Settings of the learner. `max_rows` bounds the sample of each label it is fitted on."""

    encoding: int = 24
    attention: int = 12
    epochs: int = 12
    batch: int = 64
    rate: float = 0.01
    decay: float = 1e-4
    max_rows: int = 4_000


@dataclass
class MilModel:
    """Encoder `we, be`; attention `v` (tanh) and `u` (gate) combined by `wa`; scorer `wo, bo`."""

    we: np.ndarray
    be: np.ndarray
    v: np.ndarray
    u: np.ndarray
    wa: np.ndarray
    wo: np.ndarray
    bo: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        return [getattr(self, f.name) for f in fields(self)]


def _class_table() -> np.ndarray:
    table = np.full(256, len(CLASSES), np.uint8)  # the last class: bytes beyond ASCII
    for number, members in enumerate(CLASSES):
        table[[ord(c) for c in members]] = number
    return table


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages (one row each), and where each text's passages start.

    A text is cut into equal passages of about `PASSAGE_BYTES`; together they cover all of it.
    """
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint8)
    pieces = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    offsets = np.concatenate([[0], np.cumsum(pieces)])
    owner = owner_of(offsets)
    place = np.arange(offsets[-1]) - offsets[owner]
    begins = starts[owner] + place * lengths[owner] // pieces[owner]
    sizes = np.diff(np.append(begins, len(data)))
    passage = np.repeat(np.arange(len(begins)), sizes)
    kinds = len(CLASSES) + 1
    classes = np.bincount(passage * kinds + _class_table()[data], minlength=len(begins) * kinds)
    # Both letters of a pair lie in one passage, so no text's features depend on the next one.
    first = np.flatnonzero(passage[1:] == passage[:-1])
    pairs = (data[first].astype(np.int64) * 31 + data[first + 1]) % PAIR_BUCKETS
    hist = np.bincount(passage[first] * PAIR_BUCKETS + pairs, minlength=len(begins) * PAIR_BUCKETS)
    size = np.maximum(sizes, 1)[:, None]
    hist = hist.reshape(-1, PAIR_BUCKETS)
    features = np.hstack([
        np.sqrt(hist / size), np.sqrt(classes.reshape(-1, kinds) / size),
        (hist > 0).sum(1, keepdims=True) / np.sqrt(size * PAIR_BUCKETS), np.minimum(size / PASSAGE_BYTES, 1),
    ])
    return features.astype(np.float32), offsets


def _forward(m: MilModel, x: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    h = np.tanh(x @ m.we + m.be)
    t, g = np.tanh(h @ m.v), 1 / (1 + np.exp(-(h @ m.u)))
    logit = (t * g) @ m.wa
    owner = owner_of(offsets)
    raised = np.exp(logit - np.maximum.reduceat(logit, offsets[:-1])[owner])
    weight = raised / np.add.reduceat(raised, offsets[:-1])[owner]
    bag = np.add.reduceat(h * weight[:, None], offsets[:-1])
    p = 1 / (1 + np.exp(-np.clip(bag @ m.wo + m.bo[0], -35, 35)))
    return h, t, g, weight, owner, bag, p


def _gradients(m: MilModel, x: np.ndarray, offsets: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    h, t, g, weight, owner, bag, p = _forward(m, x, offsets)
    d = (p - y) / len(y)
    d_bag = np.outer(d, m.wo)[owner]
    pull = (d_bag * h).sum(1)
    d_logit = weight * (pull - np.add.reduceat(weight * pull, offsets[:-1])[owner])
    d_t = d_logit[:, None] * m.wa * g * (1 - t * t)
    d_g = d_logit[:, None] * m.wa * t * g * (1 - g)
    d_h = (d_bag * weight[:, None] + d_t @ m.v.T + d_g @ m.u.T) * (1 - h * h)
    return [x.T @ d_h, d_h.sum(0), h.T @ d_t, h.T @ d_g, (t * g).T @ d_logit, bag.T @ d, np.array([d.sum()])]


def fit_mil(texts: pa.Array, labels: np.ndarray, settings: MilSettings = MilSettings()) -> MilModel:
    """Learn encoder, attention and scorer together with Adam over small batches of documents."""
    parts = [encode_passages(part) for _, part in text_slices([pa.record_batch([texts], ["text"])], SLICE)]
    bags = [x[a:b] for x, offsets in parts for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    random = np.random.default_rng(11)
    width = PAIR_BUCKETS + len(CLASSES) + 3

    def start(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    e, a = settings.encoding, settings.attention
    model = MilModel(start(width, e), np.zeros(e, np.float32), start(e, a), start(e, a), start(a),
                     np.zeros(e, np.float32), np.zeros(1, np.float32))
    first = [np.zeros_like(w) for w in model.arrays()]
    second = [np.zeros_like(w) for w in model.arrays()]
    step = 0
    for _ in range(settings.epochs):
        order = random.permutation(len(bags))
        for k in range(0, len(order), settings.batch):
            chosen = order[k:k + settings.batch]
            offsets = np.concatenate([[0], np.cumsum([len(bags[i]) for i in chosen])])
            x = np.concatenate([bags[i] for i in chosen])
            step += 1
            for w, m1, m2, grad in zip(model.arrays(), first, second,
                                       _gradients(model, x, offsets, labels[chosen]), strict=True):
                grad = grad + settings.decay * w
                m1 += 0.1 * (grad - m1)
                m2 += 0.001 * (grad * grad - m2)
                w -= settings.rate * (m1 / (1 - 0.9**step)) / (np.sqrt(m2 / (1 - 0.999**step)) + 1e-8)
    return model


def score_texts(texts: pa.Array, model: MilModel) -> np.ndarray:
    """Probability of label 1 for each text, from all its passages."""
    x, offsets = encode_passages(texts)
    return _forward(model, x, offsets)[-1].astype(np.float64)


def quality_scores(docs: DataFrame, model: MilModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document, from its whole text."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, SLICE):
            yield pa.record_batch([rows.column("doc_id"), pa.array(score_texts(texts, model))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: MilModel, min_score: float) -> DataFrame:
    """The documents that score at least `min_score`, all their columns as they came."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, SLICE):
            yield rows.filter(pa.array(score_texts(texts, model) >= min_score))

    return docs.mapInArrow(keep, docs.schema)
