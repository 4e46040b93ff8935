from __future__ import annotations

import random
import re

import pytest

from opskpi.llm import simhash

from odd_texts import ODD_TEXTS


def test_equal_texts_alone_have_equal_fingerprints(make_docs):
    texts = [*ODD_TEXTS, "One two three", "one  two\nthree"]
    docs = make_docs(list(enumerate(texts)), extra=["word", "place", "hi"])
    got = {r.doc_id: (r.hi, r.lo) for r in simhash.fingerprints(docs.select("doc_id", "text"), ["doc_id"]).collect()}
    words = [tuple(re.findall(r"[^ \t-\r]+", (t or "").lower())) for t in texts]
    assert len(got) == len(texts)
    for a in range(len(texts)):
        assert (got[a] == (0, 0)) == (not words[a])
        for b in range(a):
            assert (got[a] == got[b]) == (words[a] == words[b]), (texts[a], texts[b])


def test_likeness_follows_shared_words(make_docs, spark):
    some = random.Random(1)
    base = some.choices([f"word{k}" for k in range(5000)], k=2000)
    versions = [base[:2000 - cut] + [f"new{k}" for k in range(cut)] for cut in (0, 20, 200, 1000, 2000)]
    prints = simhash.fingerprints(make_docs([(k, " ".join(v)) for k, v in enumerate(versions)]).select("doc_id", "text"), ["doc_id"])
    first = prints.filter("doc_id = 0").selectExpr("hi as a", "lo as b")
    got = [r.x for r in prints.crossJoin(first).select("doc_id", simhash.likeness(("hi", "lo"), ("a", "b")).alias("x")).orderBy("doc_id").collect()]
    assert got[0] == 1 and got[1] > 0.9 and got[1] > got[2] > got[3] > got[4] and 0.35 < got[4] < 0.65


@pytest.mark.parametrize("radius,chunk", [(3, 4), (7, 256)])
def test_search_equals_comparing_all(spark, monkeypatch, radius, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    some = random.Random(radius)
    centres = [some.getrandbits(128) for _ in range(20)] + [0, (1 << 128) - 1]
    values = []
    for k in range(400):
        value = centres[k % 22] if k % 3 else centres[0]
        for _ in range(some.randrange(radius + 1)):
            value ^= 1 << some.randrange(128)
        values.append(value)

    def signed(x):
        return x - (1 << 64) if x >> 63 else x

    rows = [(signed(v >> 64), signed(v & ((1 << 64) - 1))) for v in values]
    got = {(r.hi, r.lo): r.near for r in simhash.count_within(spark.createDataFrame(rows, "hi long, lo long"), radius).collect()}
    assert got == {row: sum((v ^ w).bit_count() <= radius for w in values) - 1 for row, v in zip(rows, values)}


def test_edited_texts(make_docs, scratch):
    texts = {3: "abcdefgh", 5: "日本語テキスト", 9: "", 12: "x", 20: "0123456789abcdef", 21: None}
    docs = make_docs([*texts.items(), (3, "abcdefgh"), (None, "lost text")], extra=["edited", "head"])
    got = sorted((r.doc_id or 0, r.next_id, r.edited) for r in simhash.edit_documents(docs, scratch + "/run").collect())
    ids = sorted(texts)
    wanted = [(0, None, "lost te")]
    for k, doc_id in enumerate(ids):
        text, after = texts[doc_id] or "", ids[(k + 1) % len(ids)]
        quarter = len(text) // 4
        wanted += [(doc_id, after, text[:len(text) - quarter] + (texts[after] or "")[:quarter])] * (1 + (doc_id == 3))
    assert [(a, b or 0, c) for a, b, c in got] == [(a, b or 0, c) for a, b, c in sorted(wanted, key=lambda r: (r[0], r[1] or 0))]


def test_empty_table(make_docs, scratch):
    assert simhash.edit_documents(make_docs([]), scratch + "/run").count() == 0
