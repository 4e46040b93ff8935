"""Token-id shards with keyed access: raw id payloads and a minimal perfect hash index beside them.

`write_shards` encodes documents and writes them in ascending doc_id order, one payload file per
range of ids. Its index maps a document's key to a slot that holds the document's place in the
payload and a fingerprint of its key, so one document is read with one lookup and one range read.

A payload is nothing but ids, little-endian, two bytes each where the vocabulary allows, else four.
The index file is a NumPy archive: the hash levels, and per slot `fingerprint`, `start`, `length`.

A task that is run again writes new files under new names; the list of shards names only the files
of the tasks that succeeded, so a lost executor never leaves a half-written shard in use.

Odd input: a null text is encoded as empty, so it holds the end id alone; a null doc_id sorts first;
rows that share a doc_id are told apart by their number within the shard; other columns are ignored.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opskpi.llm.arrow_text import text_slices
from opskpi.llm.perfect_hash import PerfectHash, mix
from opskpi.llm.shared_files import open_store
from opskpi.llm.tokens import library_encoder

SHARDS = "shard int, payload string, index string, width int, documents long, ids long"
READ_IDS = 1 << 20


def document_keys(doc_ids: pa.Array, repeats: np.ndarray) -> np.ndarray:
    """64-bit keys of documents from their id and their number among the rows with that id."""
    ids = doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    missing = doc_ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint64)
    return mix(ids, 101) ^ mix(repeats.astype(np.uint64) * np.uint64(2) + missing, 102)


def _repeat_numbers(doc_ids: pa.Array) -> np.ndarray:
    """For ids in ascending order, each row's number among the rows with its id, from 0."""
    n = len(doc_ids)
    ids = doc_ids.fill_null(0).to_numpy(zero_copy_only=False)
    missing = doc_ids.is_null().to_numpy(zero_copy_only=False)
    fresh = np.append(True, (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1]))[:n]
    starts = np.flatnonzero(fresh)
    return np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))


def write_shards(docs: DataFrame, folder: str, vocabulary: str, end_id: int) -> DataFrame:
    """Write all documents below `folder`; returns the list of shards, itself kept in the folder."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary)
        store, inner = open_store(folder)
        shard = TaskContext.get().partitionId()
        name = f"{inner}/shard-{shard:06d}-{uuid.uuid4().hex}"
        store.create_dir(inner, recursive=True)
        ids_seen, lengths_seen = [pa.array([], pa.int64())], [np.zeros(0, np.int64)]
        with store.open_output_stream(name + ".ids") as payload:
            for rows, texts in text_slices(batches, 8 << 20):
                ids, lengths = encoder.encode_closed(texts, end_id)
                payload.write(ids.tobytes())
                ids_seen.append(rows.column("doc_id"))
                lengths_seen.append(lengths)
        doc_ids, lengths = pa.concat_arrays(ids_seen), np.concatenate(lengths_seen)
        if not len(doc_ids):
            store.delete_file(name + ".ids")
            return
        keys = document_keys(doc_ids, _repeat_numbers(doc_ids))
        table = PerfectHash.build(keys)
        order = np.argsort(table.slots(keys))
        archive = io.BytesIO()
        np.savez(archive, sizes=table.sizes, words=table.words, before=table.before,
                 fingerprint=(mix(keys, 103) >> np.uint64(32)).astype(np.uint32)[order],
                 start=(np.cumsum(lengths) - lengths)[order], length=lengths[order],
                 doc_id=doc_ids.fill_null(0).to_numpy(zero_copy_only=False),
                 missing=doc_ids.is_null().to_numpy(zero_copy_only=False))
        with store.open_output_stream(name + ".idx") as index:
            index.write(archive.getvalue())
        outer = folder + name[len(inner):]
        yield pa.record_batch([
            pa.array([shard], pa.int32()), pa.array([outer + ".ids"]), pa.array([outer + ".idx"]),
            pa.array([np.dtype(encoder.id_type).itemsize], pa.int32()), pa.array([len(doc_ids)]),
            pa.array([int(lengths.sum())])], ["shard", "payload", "index", "width", "documents", "ids"])

    # A second sort key splits an id that very many rows share over several shards.
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ranged = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.mapInArrow(write, SHARDS).write.parquet(folder + "/shards")
    return docs.sparkSession.read.parquet(folder + "/shards")


class Shard:
    """Keyed access to one payload through its index."""

    def __init__(self, payload: str, index: str, width: int):
        store, inner = open_store(index)
        with store.open_input_file(inner) as file:
            self.index = dict(np.load(io.BytesIO(file.read())))
        self.hash = PerfectHash(*(self.index[k] for k in ("sizes", "words", "before")))
        store, inner = open_store(payload)
        self.file = store.open_input_file(inner)
        self.type = np.dtype(f"<u{width}")

    def doc_ids(self) -> pa.Array:
        """Ids of the shard's documents in the order of the payload."""
        return pa.array(self.index["doc_id"], pa.int64(), mask=self.index["missing"])

    def find(self, doc_ids: pa.Array, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length (in ids) of each document; length -1 for a document it does not hold."""
        keys = document_keys(doc_ids, repeats)
        slots = self.hash.slots(keys)
        known = (slots >= 0) & (self.index["fingerprint"][slots] == (mix(keys, 103) >> np.uint64(32)))
        return np.where(known, self.index["start"][slots], 0), np.where(known, self.index["length"][slots], -1)

    def read(self, start: int, length: int) -> np.ndarray:
        """`length` ids from place `start` of the payload."""
        width = self.type.itemsize
        return np.frombuffer(self.file.read_at(int(length) * width, int(start) * width), self.type)


def read_shards(shards: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (32-bit little-endian) of every document.

    Every document is looked up by its key; neighbours in the payload are fetched with one read.
    """
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.withColumn("first", F.coalesce(before, F.lit(0)))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(row["payload"], row["index"], row["width"])
            doc_ids = shard.doc_ids()
            starts, lengths = shard.find(doc_ids, _repeat_numbers(doc_ids))
            if (lengths < 0).any():
                raise ValueError(f"{row['index']} lacks documents of its own list")
            ends = starts + lengths
            k = 0
            while k < len(starts):
                stop = max(k + 1, int(np.searchsorted(ends, starts[k] + READ_IDS, side="right")))
                ids = shard.read(starts[k], ends[stop - 1] - starts[k]).astype("<u4")
                offsets = np.append(starts[k:stop], ends[stop - 1]) - starts[k]
                values = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), stop - k, [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)])
                yield pa.record_batch([doc_ids.slice(k, stop - k), pa.array(row["first"] + starts[k:stop]),
                                       values.cast(pa.binary())], ["doc_id", "start", "ids"])
                k = stop

    spread = placed.repartition(max(1, shards.count()))
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def read_document(spark: SparkSession, shards: DataFrame, doc_id: int) -> list[np.ndarray]:
    """Ids of the documents with this id, by lookups in the shards' indexes."""
    found = []
    for row in shards.orderBy("shard").toLocalIterator():
        shard = Shard(row["payload"], row["index"], row["width"])
        repeat = 0
        while (place := shard.find(pa.array([doc_id], pa.int64()), np.array([repeat])))[1][0] >= 0:
            found.append(shard.read(place[0][0], place[1][0]))
            repeat += 1
    return found
