from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from opskpi.llm.arrow_text import text_slices

MEMORY = Path("/proc/self/smaps_rollup")


def own_megabytes() -> float:
    return int(re.search(r"Anonymous: +([0-9]+)", MEMORY.read_text())[1]) / 1024


@pytest.mark.skipif(not MEMORY.exists(), reason="the system does not tell a process's memory")
def test_unused_memory_goes_back_after_a_batch():
    texts = [" ".join(f"w{k * j % 99_991}" for k in range(300)) for j in range(10_000)]
    batch = pa.record_batch([pa.array(texts)], ["text"])
    pa.default_memory_pool().release_unused()
    before = own_megabytes()
    for _, some in text_slices([batch]):
        words = pc.ascii_split_whitespace(some).flatten().dictionary_encode()
    del some, words
    assert own_megabytes() - before < 25
