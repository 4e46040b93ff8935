"""Arrow batches of texts: bounded slices, and word hashes by dictionary encoding."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20


def released(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches; after each, what Arrow no longer uses goes back to the system.

    Worker processes live on through many tasks, and would keep the most that any of them needed.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def text_slices(batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES,
                column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches so that a slice holds at most `max_bytes` of text, or one longer text.

    Yields each slice with its texts, null read as empty. Work arrays made from a slice are a
    small multiple of its size, so a task's memory does not depend on the number of documents.
    """
    for batch in released(batches):
        texts = pc.fill_null(batch.column(column), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(texts):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start), pa.concat_arrays([texts.slice(start, stop - start)])
            start = stop


def word_hashes(texts: pa.Array, normalise: Callable[[pa.Array], pa.Array] = pc.ascii_lower,
                ) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words start (one more entry than texts).

    Words are what lies between ASCII white space. Each distinct word of the slice is normalised
    and hashed once; words that normalise to nothing are left out.
    """
    split = pc.ascii_split_whitespace(texts)
    encoded = split.flatten().dictionary_encode()
    offsets = split.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0] if len(offsets) else 0
    distinct = normalise(encoded.dictionary)
    table = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct.to_numpy(zero_copy_only=False)), np.uint64, len(distinct))
    codes = encoded.indices.to_numpy()
    empty = pc.equal(pc.binary_length(distinct), 0).to_numpy(zero_copy_only=False)
    if empty.any():
        keep = ~empty[codes]
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        codes = codes[keep]
    return table[codes], offsets


def owner_of(offsets: np.ndarray) -> np.ndarray:
    """For every element of a flattened list array, the number of the list it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
