"""Helpers for corpus tests: small documents that the tests build themselves."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    """Documents from (doc_id, text) pairs; `extra` adds columns whose names operators use inside."""

    def make(rows, extra=()):
        frame = spark.createDataFrame(
            [(i, t, "en", "made", None if t is None else len(t)) for i, t in rows], DOCUMENTS)
        for name in extra:
            frame = frame.selectExpr("*", f"'mine' as {name}")
        return frame

    return make


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
