"""Fitting a small text model on a bounded sample of labelled documents."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    max_rows: int) -> tuple[DataFrame, float]:
    """At most `max_rows` labelled documents of each label, among those where `usable` holds.

    Returns doc_id, text and label, and the log odds that the choice took from label 1: add them
    to a fitted intercept to get probabilities for the whole table. The choice follows a hash of
    the id, so it is spread over the table and the same in every run. The broadcast side is the
    sample itself, which `max_rows` bounds.
    """
    known = labels.filter(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    parts = [
        known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        for value in (0, 1)
    ]
    shift = 0.0
    if counts.get(0) and counts.get(1):
        taken = {value: min(counts[value], max_rows) for value in (0, 1)}
        shift = math.log(counts[1] / counts[0]) - math.log(taken[1] / taken[0])
    chosen = parts[0].union(parts[1])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), shift


def fit_on_sample(sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], Any]) -> Any:
    """Run `fit(texts, labels)` over the whole bounded sample in one task; returns its model.

    The rows are put in order of their ids first, so the model does not depend on how the sample
    was spread over tasks.
    """

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema(
            [("doc_id", pa.int64()), ("text", pa.string()), ("label", pa.int32())]))
        table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")]).combine_chunks()
        texts = pa.concat_arrays(table["text"].chunks or [pa.array([], pa.string())])
        model = fit(texts.fill_null(""), table["label"].to_numpy())
        yield pa.record_batch([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    rows = sample.select(F.col("doc_id").cast("long"), "text", "label").repartition(1)
    fitted = rows.mapInArrow(train, "model binary").head()
    if fitted is None:  # Spark runs no task for a sample that it knows to be empty
        return fit(pa.array([], pa.string()), np.zeros(0, np.int32))
    return pickle.loads(fitted["model"])
