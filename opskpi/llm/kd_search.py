"""Exact top-k by inner product over KD-trees, one tree for each shard of the vectors.

Components are scaled to integers, so scores are exact and ties are real ties. A tree splits at
medians and keeps a tight box around every node. A search opens nodes best first, by the highest
inner product that a box allows, and stops when that falls below the k-th score found so far.
Queries travel in blocks: each block first searches one shard, and the k-th scores that it finds
there prune the search of all the others.

Odd input: vectors that are null or hold null or non-finite components take no part, nor do rows
without vec_id; vectors of different length have no inner product and never meet; rows that repeat
a query's vec_id count as the query itself; other repeated rows are candidates of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
SHARD_ROWS = 4096
QUERY_ROWS = 128
LEAF_ROWS = 64
EXACT = 2.0**53


def _packed(rows: int):
    """Task function that packs valid vectors, by length, into rows of at most `rows` vectors."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def packed(size: int) -> pa.RecordBatch:
            taken = waiting.pop(size)
            return pa.record_batch([
                pa.array([size], pa.int32()), pa.array([np.array([i for i, _ in taken], np.int64).tobytes()]),
                pa.array([np.stack([v for _, v in taken]).tobytes()])], ["size", "ids", "vectors"])

        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["vector"], strict=True):
                if vec_id is None or not vector.is_valid or vector.values.null_count or not len(vector.values):
                    continue
                scaled = np.floor(SCALE * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
                if np.isfinite(scaled).all():
                    waiting.setdefault(len(scaled), []).append((vec_id, scaled))
                    if len(waiting[len(scaled)]) == rows:
                        yield packed(len(scaled))
        for size in [*waiting]:
            yield packed(size)

    return pack


class KdTree:
    """Nodes in arrays; node k has the children 2k + 1 and 2k + 2, leaves hold a range of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids,))
        self.ids, self.vectors = ids[order], vectors[order]
        levels = max(0, int(np.ceil(np.log2(max(1, len(ids) / LEAF_ROWS)))))
        count = 2 ** (levels + 1) - 1
        self.leaves = count // 2
        self.low = np.zeros((count, vectors.shape[1]))
        self.high = np.zeros_like(self.low)
        self.rows = np.zeros((count, 2), np.int64)
        self.rows[0] = 0, len(ids)
        for node in range(count):
            start, stop = self.rows[node]
            part = self.vectors[start:stop]
            self.low[node], self.high[node] = part.min(0), part.max(0)
            if node < self.leaves:
                axis = int(np.argmax(self.high[node] - self.low[node]))
                split = np.argsort(part[:, axis], kind="stable")
                self.vectors[start:stop], self.ids[start:stop] = part[split], self.ids[start:stop][split]
                middle = (start + stop) // 2
                self.rows[2 * node + 1], self.rows[2 * node + 2] = (start, middle), (middle, stop)

    def search(self, query_id: int, query: np.ndarray, k: int, floor: float) -> list[tuple[float, int]]:
        """The k best (score, -id) other than the query, of those that score at least `floor`."""
        bounds = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)
        best: list[tuple[float, int]] = []
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= floor:
            node = heapq.heappop(heap)[1]
            if node < self.leaves:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            start, stop = self.rows[node]
            scores = self.vectors[start:stop] @ query
            near = np.flatnonzero((scores >= floor) & (self.ids[start:stop] != query_id))
            if len(near):
                found = [(scores[i], -int(self.ids[start + i])) for i in near]
                best = heapq.nlargest(k, best + found)
                if len(best) == k:
                    floor = max(floor, best[-1][0])
        return best


def _unpacked(ids: bytes, vectors: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, size)


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """query_id, vec_id and score of the best k of each query in each shard, and the query's block."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, tree = None, None
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            if row["shard"] != last:
                ids, vectors = _unpacked(row["ids"], row["vectors"], row["size"])
                last, tree = row["shard"], KdTree(ids, vectors)
            query_ids, queries = _unpacked(row["query_ids"], row["queries"], row["size"])
            floors = dict(zip(row["floor_ids"] or (), row["floors"] or (), strict=True))
            # Beyond 2^53 doubles are no longer exact: score with Python's integers, without pruning.
            exact = np.abs(tree.vectors).max() * np.abs(queries).max() * row["size"] < EXACT
            found = []
            for query_id, query in zip(query_ids.tolist(), queries, strict=True):
                if exact:
                    best = tree.search(query_id, query, k, floors.get(query_id, -np.inf))
                else:
                    whole = [int(x) for x in query]
                    best = heapq.nlargest(k, (
                        (sum(int(a) * b for a, b in zip(v, whole, strict=True)), -i)
                        for i, v in zip(tree.ids.tolist(), tree.vectors, strict=True) if i != query_id))
                found += [(row["block"], query_id, -i, min(max(int(s), -2**63), 2**63 - 1)) for s, i in best]
            columns = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["block", "query_id", "vec_id", "score"])

    return pairs.mapInArrow(search, "block long, query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int, folder: str) -> DataFrame:
    """query_id, rank, vec_id and score: each query's `k` best other vectors, ties to the smaller id.

    `vectors` has vec_id and vector; the rows where `is_query` holds are searched for among all.
    """
    spark = vectors.sparkSession
    kept = "size int, ids binary, vectors binary"

    def numbered(frame: DataFrame, rows: int, name: str) -> DataFrame:
        frame.mapInArrow(_packed(rows), kept).withColumn(
            name, F.monotonically_increasing_id()).write.parquet(f"{folder}/{name}")
        packed = spark.read.parquet(f"{folder}/{name}")
        order = Window.partitionBy("size").orderBy(name)  # a row is a whole shard or block
        numbers = packed.select("size", name).withColumn("number", F.row_number().over(order) - 1)
        return packed.join(numbers, ["size", name])

    shards = numbered(vectors.select(F.col("vec_id").cast("long"), "vector"), SHARD_ROWS, "shard")
    queries = vectors.filter(is_query).groupBy(F.col("vec_id").cast("long")).agg(F.min("vector").alias("vector"))
    blocks = numbered(queries, QUERY_ROWS, "block").withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})

    # Every block meets every shard of its vector length; `turn` 0 is the shard it starts with.
    counts = shards.groupBy("size").agg(F.count("*").cast("int").alias("shards"))
    meetings = blocks.join(counts, "size").withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).withColumn(
        "number", ((F.col("number") + F.col("turn")) % F.col("shards")).cast("int"))
    paired = shards.join(meetings, ["size", "number"])
    nothing = [F.lit(None).cast("array<long>").alias("floor_ids"), F.lit(None).cast("array<double>").alias("floors")]
    _search(paired.filter("turn = 0").select("*", *nothing), k).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    floors = first.groupBy("block", "query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n")).filter(
        F.col("n") == k).groupBy("block").agg(
        F.collect_list("query_id").alias("floor_ids"), F.collect_list(F.col("floor").cast("double")).alias("floors"))
    rest = _search(paired.filter("turn > 0").join(floors, "block", "left"), k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.union(rest).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
