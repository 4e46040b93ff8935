"""Best-fit packing of tokenised documents, planned on a histogram of lengths.

How documents fit together depends on their lengths alone. So best-fit runs over counts of
lengths, at most one per possible length, on any number of documents; documents then take the
planned slots by their rank among the pieces of their length.

Odd input: a null or empty text is its end id alone; every row is packed, repeated rows too; other
columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opskpi.llm.arrow_text import text_slices
from opskpi.llm.tokens import library_encoder

SLICE = 2 << 20  # bytes of text that are encoded at once
PIECES = "doc_id long, piece int, start long, length int, ids binary, part int, place long"
Slot = tuple[int, int, int, int, int]


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[Slot]:
    """Best-fit decreasing over counts: (length, first rank, end rank, first sequence, offset).

    Pieces of a length with ranks from `first rank` to before `end rank` go to consecutive
    sequences from `first sequence` on, at `offset`. The number of slots depends on `capacity`,
    not on the counts.
    """
    slots: list[Slot] = []
    free: list[tuple[int, int, int]] = []  # (room left, first sequence, number of sequences)
    sequences = 0

    def fill(length: int, rank: int, room: int, first: int, bins: int, each: int) -> int:
        for k in range(each):
            slots.append((length, rank, rank + bins, first, capacity - room + k * length))
            rank += bins
        if room - each * length:
            insort(free, (room - each * length, first, bins))
        return rank

    for length in sorted(counts, reverse=True):
        rank, count = 0, counts[length]
        while rank < count:
            at = bisect_left(free, (length, -1, -1))
            if at < len(free):
                room, first, bins = free.pop(at)
            else:
                room, first, bins = capacity, sequences, -(-(count - rank) // (capacity // length))
                sequences += bins
            each = room // length
            whole = min(bins, (count - rank) // each)
            if whole < bins:
                rest = 1 if whole == 0 else 0
                if bins - whole - rest:
                    insort(free, (room, first + whole + rest, bins - whole - rest))
                if rest:
                    rank = fill(length, rank, room, first, 1, count - rank)
            if whole:
                rank = fill(length, rank, room, first, whole, each)
    return slots


def cut_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """Token pieces of all documents, at most `capacity` ids each, the first one the short one.

    `part` and `place` number the pieces of each length within the task that made them. Write the
    result before it is used twice: the numbers hold for one run.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for rows, texts in text_slices(batches, SLICE):
            ids, lengths = encoder.encode_closed(texts, end_id)
            pieces = -(-lengths // capacity)
            owner = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = lengths - (pieces - 1) * capacity
            start = np.where(piece > 0, head[owner] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, head[owner])
            order = np.argsort(length, kind="stable")
            sizes = np.bincount(length, minlength=capacity + 1)
            place = np.empty(len(owner), np.int64)
            place[order] = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(seen, sizes)
            seen += sizes
            offsets = np.append(0, np.cumsum(length)).astype(np.int32) * 4
            values = pa.Array.from_buffers(pa.binary(), len(owner), [
                None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.record_batch([
                rows.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start),
                pa.array(length, pa.int32()), values, pa.array(np.full(len(owner), part), pa.int32()),
                pa.array(place)], ["doc_id", "piece", "start", "length", "ids", "part", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece its sequence_id and offset; needs columns length, part and place.

    A rank within a length is the piece's place within its task plus the pieces of that length in
    earlier tasks, so no length is ever sorted or counted in one task.
    """
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(
        plan_slots(histogram, capacity) or [(0, 0, 0, 0, 0)],
        "length int, first_rank long, end_rank long, first_sequence long, offset long")
    earlier = F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = sizes.select("length", "part", F.coalesce(earlier, F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    # The plan's size is bounded by the capacity, whatever the number of documents.
    fits = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    seated = ranked.join(F.broadcast(plan.withColumnRenamed("length", "of_length")),
                         (F.col("length") == F.col("of_length")) & fits)
    return seated.withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank")).drop(
        "of_length", "first_rank", "end_rank", "first_sequence", "before", "rank", "part", "place")
