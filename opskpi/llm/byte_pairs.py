"""Byte-level byte-pair encoding and decoding by recursive DuckDB queries inside every task.

A word starts as one row per byte. The query joins neighbouring rows with the merge table and, in
each word, contracts the pair of lowest rank from left to right, until no word has a pair left. Decoding joins ids with the vocabulary and strings their bytes together in order.

Odd input: a null text is read as empty and has no ids; every text decodes to its own UTF-8 bytes;
other columns are ignored.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.llm.arrow_text import text_slices
from opskpi.llm.shared_files import open_store
from opskpi.llm.tokens import Encoded, WordEncoder, take_runs

# Where texts are cut before merging: the split pattern that belongs to the rank files.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
DECODED_AT_ONCE = 1 << 17
MERGED_AT_ONCE = 1 << 17  # bytes of words, or one longer word

# `bytes(word, place, id)` holds the single bytes. The recursion keeps one row for each of them and
# updates it in place; a byte that a merge took up has id -1. In each step, every word that changed in
# the last one contracts its pair of lowest rank wherever it stands, from left to right. That is the
# same as contracting the leftmost one again and again, as a longer token always has a higher rank
# than its parts. Pairs overlap only in a run of one token, where every other one is taken.
ENCODE = """
WITH RECURSIVE state(word, place, id) USING KEY (word, place) AS (
    SELECT word, place, id FROM bytes
  UNION
    SELECT word, unnest([place, next_place]), unnest([merged, -1]) FROM (
        SELECT *, row_number() OVER (PARTITION BY word, run ORDER BY place) AS turn FROM (
            SELECT *, n - row_number() OVER (PARTITION BY word ORDER BY place) AS run FROM (
                SELECT p.word, p.place, p.next_place, p.n, m.merged, min(m.merged) OVER (PARTITION BY p.word) AS least
                FROM (
                    SELECT word, place, id, lead(id) OVER w AS next_id, lead(place) OVER w AS next_place, row_number() OVER w AS n
                    FROM recurring.state WHERE id >= 0 AND word IN (SELECT word FROM state)
                    WINDOW w AS (PARTITION BY word ORDER BY place)
                ) p JOIN merges m ON m.first = p.id AND m.second = p.next_id
            ) WHERE merged = least
        )
    ) WHERE turn % 2 = 1
)
SELECT word, id FROM state WHERE id >= 0 ORDER BY word, place
"""

DECODE = """
SELECT token FROM tokens JOIN vocabulary USING (id) ORDER BY place
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a rank file (base64 and number on each line)."""
    store, inner = open_store(path)
    with store.open_input_stream(inner) as file:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.read().splitlines())}


class BytePairs:
    """One DuckDB connection with the merge table and vocabulary of a rank file."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB", "temp_directory": ""})
        merges = [(self.ranks[t[:k]], self.ranks[t[k:]], rank) for t, rank in self.ranks.items()
                  for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        first, second, merged = (pa.array(x, pa.int32()) for x in zip(*merges, strict=True))
        self._table("merges", first=first, second=second, merged=merged)
        self._table("vocabulary", id=pa.array(list(self.ranks.values()), pa.int32()),
                    token=pa.array(list(self.ranks), pa.binary()))
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def encode_words(self, words: list[bytes]) -> Encoded:
        """Ids of distinct non-empty words, and how many each has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        whole = np.fromiter((self.ranks.get(w, -1) for w in words), np.int64, len(words))
        owners, ids = [np.flatnonzero(whole >= 0)], [whole[whole >= 0]]
        rest = np.flatnonzero(whole < 0)
        # Words of like length go together: a batch takes as many steps as its slowest word.
        rest = rest[np.argsort(sizes[rest], kind="stable")]
        ends, start = np.cumsum(sizes[rest]), 0
        while start < len(rest):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + MERGED_AT_ONCE, side="right")))
            part, start = rest[start:stop], stop
            data = np.frombuffer(b"".join(words[k] for k in part), np.uint8)
            starts = np.cumsum(sizes[part]) - sizes[part]
            place = np.arange(len(data)) - np.repeat(starts, sizes[part])
            self._table("bytes", word=pa.array(np.repeat(part, sizes[part]), pa.int32()),
                        place=pa.array(place, pa.int32()), id=pa.array(self.single[data]))
            found = self.db.execute(ENCODE).fetchnumpy()
            owners.append(found["word"].astype(np.int64))
            ids.append(found["id"].astype(np.int64))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(ids)[order].astype(np.uint32), np.bincount(owner, minlength=len(words))

    def encode_texts(self, texts: pa.Array) -> Encoded:
        """Ids of all texts: cut by the split pattern, each distinct piece merged once."""
        cut = [PATTERN.findall(text) for text in texts.to_pylist()]
        numbers: dict[str, int] = {}
        pieces = np.fromiter((numbers.setdefault(p, len(numbers)) for text in cut for p in text), np.int64)
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        ids, lengths = self.encode_words([p.encode() for p in numbers])
        sizes = lengths[pieces]
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        return take_runs(ids, (np.cumsum(lengths) - lengths)[pieces], sizes), np.diff(ends)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> Iterator[pa.Array]:
        """The bytes that each run of ids stands for, in arrays of bounded size (or of one longer text)."""
        ends, start = np.cumsum(lengths), 0
        while start < len(lengths):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + DECODED_AT_ONCE, side="right")))
            yield self._decode_part(ids[base:ends[stop - 1]], lengths[start:stop])
            start = stop

    def _decode_part(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        self._table("tokens", place=pa.array(np.arange(len(ids)), pa.int32()), id=pa.array(ids.astype(np.int32)))
        tokens = self.db.sql(DECODE).to_arrow_table()["token"].combine_chunks()
        ends = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(ends, tokens), b"")


@lru_cache(maxsize=1)
def byte_pairs(ranks: str) -> tuple[BytePairs, WordEncoder]:
    """Tables and encoder of a rank file; a worker process keeps them from one task to the next."""
    pairs = BytePairs(ranks)
    return pairs, WordEncoder(pairs.encode_texts, np.uint32)


def _id_lists(ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(ids.astype(np.int32)))


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and ids of every document's whole text."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pairs(ranks)[1]
        for rows, texts in text_slices(batches):
            yield pa.record_batch([rows.column("doc_id"), _id_lists(*encoder.encode(texts))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """doc_id, ids and decoded (UTF-8 bytes) of encoded documents."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks)[0]
        for batch in batches:
            lengths = pc.list_value_length(batch.column("ids")).to_numpy(zero_copy_only=False).astype(np.int64)
            done = 0
            for texts in pairs.decode(batch.column("ids").flatten().to_numpy(), lengths):
                part = batch.slice(done, len(texts))
                yield pa.record_batch([*part.columns, texts], ["doc_id", "ids", "decoded"])
                done += len(texts)

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id, ids and decoded, as from `encode_documents` and `decode_documents`, in one pass.

    Both steps share a worker process and its tables, which takes half the memory of two.
    """
    def there_and_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, encoder = byte_pairs(ranks)
        for rows, texts in text_slices(batches):
            ids, lengths = encoder.encode(texts)
            lists, done = _id_lists(ids, lengths), 0
            for decoded in pairs.decode(ids, lengths):
                yield pa.record_batch([rows.column("doc_id").slice(done, len(decoded)), lists.slice(done, len(decoded)),
                                       decoded], ["doc_id", "ids", "decoded"])
                done += len(decoded)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        there_and_back, "doc_id long, ids array<int>, decoded binary")
