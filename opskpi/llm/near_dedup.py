"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact verification, components.

1. Every text becomes its set of five-word shingles and a signature. Texts with the same set are
   one node from here on, however many copies there are.
2. Signature bands put nodes into buckets. A bucket is cut into blocks of bounded size.
3. Blocks compare signatures a batch at a time and drop a pair as soon as its posterior chance of
   being similar enough falls below `miss`. The survivors are checked on their full sets.
4. Links make components. First every block meets itself and its bucket's first block, which costs
   a large bucket no more than its size. Then only nodes that are still outside their bucket's
   main component meet the rest of it, so no link is lost and no group is compared all with all
   once it hangs together.

Pairs never leave a task: a block returns the nodes worth checking, then links that join them.

Odd input: a text without words has no shingles and is linked with nothing; rows without doc_id
are linked with nothing and kept; other columns are ignored. `near_duplicates` takes rows that repeat
a doc_id for one document, so the groups of their texts may join; `keep_one_of_each` numbers the rows
itself and judges each by its own text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.functions.components import smallest_reachable
from opskpi.llm.arrow_text import released, text_slices
from opskpi.llm.minhash import least_matches, promising, shingle_sets, signatures
from opskpi.llm.own_columns import keeps_columns

FILTER_BITS = 1 << 24
BITMAP_BITS = 1 << 15  # of each of Spark's bitmaps
SLICE = 1 << 20  # bytes of text that are cut into shingles at once
SIGNED = "doc_id long, n_shingles long, set_id binary, signature binary"


@dataclass(frozen=True)
class DedupSettings:
    """Two sets are linked when 100 * shared >= percent * united.

    With 32 bands of 4 places, a pair at 75 percent misses every bucket about once in 200,000.
    """

    percent: int = 75
    bands: int = 32
    rows: int = 4
    batch: int = 16
    miss: float = 1e-6
    block: int = 256


def sign_documents(docs: DataFrame, settings: DedupSettings) -> DataFrame:
    """Set size, identity of the shingle set and MinHash signature of every document."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, SLICE):
            shingles, offsets = shingle_sets(texts)
            signed = signatures(shingles, offsets, settings.bands * settings.rows)
            sets = [xxhash.xxh3_128_digest(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.record_batch([
                rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(sets, pa.binary()),
                pa.array([row.tobytes() for row in signed], pa.binary())],
                ["doc_id", "n_shingles", "set_id", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNED)


def _bucket_members(nodes: DataFrame, settings: DedupSettings) -> DataFrame:
    """(band, bucket, n, node) for all buckets with two nodes or more."""
    width = 4 * settings.rows
    hashes = F.transform(F.sequence(F.lit(0), F.lit(settings.bands - 1)), lambda k: F.xxhash64(
        k, F.substring(F.col("signature"), k * width + 1, F.lit(width))))
    banded = nodes.select("node", F.posexplode(hashes).alias("band", "bucket"))
    sizes = banded.groupBy("band", "bucket").agg(F.count("*").alias("n")).filter("n > 1")
    return banded.join(sizes, ["band", "bucket"])


def _blocks(members: DataFrame, nodes: DataFrame, settings: DedupSettings) -> DataFrame:
    """One row for each block of a bucket, with its nodes' components and signatures."""
    parts = F.ceil(F.col("n") / settings.block)
    return (
        members.join(nodes.select("node", "n_shingles", "signature"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), parts))
        .groupBy("band", "bucket", "block")
        .agg(F.max("n").alias("n"), F.collect_list("node").alias("nodes"),
             F.collect_list("component").alias("components"), F.collect_list("n_shingles").alias("sizes"),
             F.collect_list("signature").alias("signatures"))
    )


def _worth_checking(pairs: DataFrame, settings: DedupSettings) -> DataFrame:
    """(check, node): nodes with a promising partner of another component in the same pair of blocks.

    A pair counts only in the first band that it shares. Blocks without a right side meet themselves.
    Sets whose sizes alone rule out a link are not compared.
    """
    bounds = least_matches(settings.bands * settings.rows, settings.batch, settings.percent / 100, settings.miss)

    def side(row: dict, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        signed = np.frombuffer(b"".join(row[name + "signatures"]), np.uint32)
        return (np.array(row[name + "nodes"]), np.array(row[name + "components"]), np.array(row[name + "sizes"]),
                signed.reshape(len(row[name + "nodes"]), -1))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            checks, found = [], []
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                nodes, components, sizes, signed = side(row, "")
                if row["right_nodes"] is None:
                    others, other_components, other_sizes, other_signed = nodes, components, sizes, signed
                    i, j = np.triu_indices(len(nodes), 1)
                else:
                    others, other_components, other_sizes, other_signed = side(row, "right_")
                    i, j = np.indices((len(nodes), len(others))).reshape(2, -1)
                least, most = np.minimum(sizes[i], other_sizes[j]), np.maximum(sizes[i], other_sizes[j])
                open_pairs = (components[i] != other_components[j]) & (100 * least >= settings.percent * most)
                i, j = i[open_pairs], j[open_pairs]
                good = promising(signed, other_signed, i, j, bounds)
                i, j = i[good], j[good]
                banded = (signed[i] == other_signed[j]).reshape(len(i), settings.bands, settings.rows).all(2)
                first = banded.argmax(1) == row["band"] if len(i) else np.zeros(0, bool)
                worth = np.unique(np.concatenate([nodes[i[first]], others[j[first]]]))
                found.append(worth)
                checks += [f"{row['band']}:{row['bucket']}:{row['block']}:{row['right_block']}"] * len(worth)
            yield pa.record_batch([pa.array(checks, pa.string()),
                                   pa.array(np.concatenate(found or [[]]).astype(np.int64))], ["check", "node"])

    return pairs.mapInArrow(compare, "check string, node long")


def _is_set(packed: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bits at these places are set, in bytes made by `np.packbits`."""
    return packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 > 0


def _shingle_table(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, shingles): the full shingle sets of the wanted documents, and of a few others.

    A bitmap of fixed size tells the tasks which documents can be wanted, so texts stay where they
    are read; documents that share a bit with a wanted one fall away in the next join.
    """
    bit = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    rows = wanted.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS + 2 * BITMAP_BITS, bool)
    for row in rows:
        start = row["bucket"] * BITMAP_BITS
        bits[start:start + BITMAP_BITS] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (batch.filter(pa.array(_is_set(packed.value, batch.column("at").to_numpy()))) for batch in batches)
        for rows, texts in text_slices(chosen, SLICE):
            shingles, offsets = shingle_sets(texts)
            yield pa.record_batch([rows.column("node"), pa.array(
                [shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())],
                ["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").filter("node is not null")
    at = F.bitmap_bucket_number(bit) * BITMAP_BITS + F.bitmap_bit_position(bit)
    return texts.withColumn("at", at).mapInArrow(cut, "node long, shingles binary")


def link_sets(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (larger, smaller node) that join the same sets as all pairs that are similar enough."""
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared, code, times = np.unique(every, return_inverse=True, return_counts=True)
    common = np.cumsum(times > 1) - 1
    some = times[code] > 1
    both = np.zeros((len(sets), len(sets)), np.int64)
    code, owner = common[code[some]], owner[some]
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    for start in range(0, int(common[-1]) + 1 if len(common) else 0, 4096):  # shingles, a slice at a time
        a, b = np.searchsorted(code, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], code[a:b] - start] = 1
        both += (held @ held.T).astype(np.int64)
    united = sizes[:, None] + sizes[None, :] - both
    linked = (100 * both >= percent * united) & (united > 0)
    links, left = [], np.ones(len(sets), bool)
    for seed in range(len(sets)):  # one walk for each component
        if not left[seed]:
            continue
        left[seed] = False
        edge = [seed]
        while edge:
            at = edge.pop()
            fresh = np.flatnonzero(linked[at] & left)
            left[fresh] = False
            edge += fresh.tolist()
            links += [(int(max(nodes[at], nodes[k])), int(min(nodes[at], nodes[k]))) for k in fresh]
    return [link for link in links if link[0] != link[1]]


def _links(checks: DataFrame, sets: DataFrame, settings: DedupSettings) -> DataFrame:
    """(a, b): exact links among the nodes of each check."""

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            links: list[tuple[int, int]] = []
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                links += link_sets(np.array(row["nodes"]), [np.frombuffer(s, np.uint64) for s in row["sets"]],
                                   settings.percent)
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    grouped = checks.join(sets, "node").groupBy("check").agg(
        F.collect_list("node").alias("nodes"), F.collect_list("shingles").alias("sets"))
    return grouped.select("nodes", "sets").mapInArrow(verify, "a long, b long").distinct()


RIGHT = ("nodes", "components", "sizes", "signatures")


def _with_right(left: DataFrame, right: DataFrame) -> DataFrame:
    renamed = right.select("band", "bucket", F.col("block").alias("right_block"),
                           *(F.col(c).alias("right_" + c) for c in RIGHT))
    return left.join(renamed, ["band", "bucket"])


def near_duplicates(docs: DataFrame, folder: str, settings: DedupSettings = DedupSettings()) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document; work files go below `folder`."""
    spark = docs.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = saved(sign_documents(docs, settings), "signed")
    usable = signed.filter("n_shingles > 0 and doc_id is not null")
    one = usable.groupBy("set_id").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("one"))
    nodes = saved(one.select("set_id", F.col("one.doc_id").alias("node"), "one.n_shingles", "one.signature"), "nodes")
    members = saved(_bucket_members(nodes, settings), "members")

    def check(pairs: DataFrame, name: str) -> DataFrame:
        checks = saved(_worth_checking(pairs, settings), f"checks-{name}")
        return saved(_links(checks, _shingle_table(docs, checks), settings), f"links-{name}")

    # Every block with itself and with its bucket's first block.
    blocks = _blocks(members.withColumn("component", F.col("node")), nodes, settings)
    alone = blocks.select("*", F.lit(None).cast("long").alias("right_block"),
                          *(F.lit(None).cast(blocks.schema[c].dataType).alias("right_" + c) for c in RIGHT))
    large = _blocks(members.filter(F.col("n") > settings.block).withColumn("component", F.col("node")), nodes, settings)
    first = _with_right(large.filter("block > 0"), large.filter("block = 0"))
    links = check(alone.unionByName(first), "near")
    found = smallest_reachable(links, f"{folder}/components-near")

    # In buckets of several blocks: what is still outside the main component, with all the rest.
    wide = members.filter(F.col("n") > settings.block).join(
        found.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    sizes = wide.groupBy("band", "bucket", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("band", "bucket").agg(F.max(F.struct("size", "component"))["component"].alias("main"))
    wide = saved(wide.join(main, ["band", "bucket"]), "wide")
    outside = wide.filter("component != main")
    if not outside.isEmpty():
        rest = _with_right(_blocks(outside.drop("main"), nodes, settings), _blocks(wide.drop("main"), nodes, settings))
        more = check(rest, "far")
        found = smallest_reachable(links.union(more).distinct(), f"{folder}/components-far")

    placed = nodes.select("set_id", "node").join(found.withColumnRenamed("a", "node"), "node", "left").select(
        "set_id", F.coalesce("b", "node").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("set_id"))
    result = signed.select("doc_id", "n_shingles", own.alias("set_id")).join(placed, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


@keeps_columns
def keep_one_of_each(docs: DataFrame, folder: str, settings: DedupSettings = DedupSettings()) -> DataFrame:
    """One document of every group of near-duplicates; columns as in `docs`.

    Rows are told apart by a number of their own, so repeated or missing ids lose no document.
    """
    spark = docs.sparkSession
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    groups = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"), folder, settings)
    copies = groups.filter("not kept").select(F.col("doc_id").alias("_row"))
    return numbered.join(copies, "_row", "left_anti").select(*docs.columns)
