from __future__ import annotations

import random
import re

import numpy as np
import pytest
from odd_texts import ODD_TEXTS

from opskpi.functions.components import smallest_reachable
from opskpi.llm.near_dedup import DedupSettings, keep_one_of_each, link_sets, near_duplicates

WORD = re.compile(r"[^ \t-\r]+")


def shingles(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    """Smallest id reachable by links between all pairs."""
    sets = [(i, shingles(t)) for i, t in rows]
    smallest = {i: i for i, _ in sets}
    changed = True
    links = [(i, j) for i, a in sets for j, b in sets if i < j and a and 100 * len(a & b) >= 75 * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            low = min(smallest[i], smallest[j])
            changed |= smallest[i] != low or smallest[j] != low
            smallest[i] = smallest[j] = low
    return {i: (len(s), smallest[i], smallest[i] == i) for i, s in sets}


def edited(rng, words, edits):
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


@pytest.mark.parametrize("block", [256, 8])
def test_groups_equal_all_pairs(make_docs, scratch, block):
    # Small blocks make the larger groups take the way of very large ones.
    rng = random.Random(block)
    rows = list(enumerate(ODD_TEXTS))
    for size, edits in ((60, 6), (12, 2), (3, 1), (2, 0)):
        base = [f"w{rng.randrange(10**6)}" for _ in range(110)]
        rows += [(100 * size + k, edited(rng, base, rng.randrange(edits + 1))) for k in range(size)]
    rng.shuffle(rows)
    out = near_duplicates(make_docs(rows, extra=["node", "component"]), scratch + "/dedup", DedupSettings(block=block))
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out.collect()} == groups(rows)


def test_large_sets_at_exactly_the_limit_are_linked():
    # 671,097 of 894,796 shingles are shared, which is exactly 75 percent; one less is not enough.
    shared, united = 671_097, 894_796
    every = np.arange(united, dtype=np.uint64)
    assert link_sets(np.array([1, 2]), [every, every[:shared]], 75) == [(2, 1)]
    assert link_sets(np.array([1, 2]), [every, every[:shared - 1]], 75) == []


def test_missing_and_repeated_ids(make_docs, scratch):
    text = "one two three four five six seven"
    docs = make_docs([(None, text), (1, text), (1, text), (2, text.upper()), (2, "other words"), (3, None)])
    out = sorted((tuple(r) for r in near_duplicates(docs, scratch + "/a").collect()), key=str)
    assert out == sorted([(None, 3, None, True), (1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (2, 1, 2, True),
                          (3, 0, 3, True)], key=str)
    kept = keep_one_of_each(docs, scratch + "/b")
    assert kept.columns == docs.columns
    assert sorted(str(r.text).lower() for r in kept.collect()) == sorted([text, "other words", "none"])
    assert near_duplicates(make_docs([]), scratch + "/c").count() == 0


def test_components_of_a_long_chain(spark, scratch):
    edges = spark.createDataFrame([(k + 1, k) for k in range(1, 60)] + [(101, 100)], "a long, b long")
    found = {r.a: r.b for r in smallest_reachable(edges, scratch + "/chain").collect()}
    assert found == {**{k: 1 for k in range(2, 61)}, 101: 100}
