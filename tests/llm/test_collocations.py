from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from opskpi.llm import collocations, count_automata
from opskpi.llm.collocations import PhraseRules

from odd_texts import ODD_TEXTS


def by_counting(rows, rules):
    """The same report from counts of all runs of words, without any pruning."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            run = re.findall(r"[^ \t]+", piece)
            words[lang] += len(run)
            for n in range(1, rules.longest + 1):
                counts[lang].update(tuple(run[k:k + n]) for k in range(len(run) - n + 1))
    out = []
    for lang, f in counts.items():
        scored = []
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= rules.least}
        inside = defaultdict(int)
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        for p, a in frequent.items():
            if p in inside and 100 * inside[p] >= rules.percent * a:
                continue
            score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:rules.top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def documents(spark, rows):
    return spark.createDataFrame([(lang, text, "mine") for lang, text in rows], "lang string, text string, words string")


@pytest.mark.parametrize("rules", [PhraseRules(least=4, top=50), PhraseRules(longest=3, least=2, percent=60, top=10_000)])
def test_report_equals_counting_all_runs(spark, scratch, rules):
    some = random.Random(3)
    vocabulary = ["the", "of", "New", "York", "city", "é", "漢字", "a.b", "x\x01y", "end!", "\n", "and,", "to\t", "be", "or", "not"]
    rows = [(some.choice(["en", "fr", None]), " ".join(some.choices(vocabulary, weights=range(16, 0, -1), k=some.randrange(60))))
            for _ in range(150)]
    rows += [("en", "the new york city of the " * 300), ("en", "the same text here")] + [("fr", "the same text here")] * 5
    rows += [("de", t) for t in ODD_TEXTS] + [("", "quite alone")]
    got = collocations.collocations(documents(spark, rows).repartition(5), scratch + "/run", rules).collect()
    assert sorted(map(tuple, got)) == by_counting(rows, rules)


def test_words_that_are_names_of_languages(spark, scratch):
    rules = PhraseRules(least=3)
    rows = [("de", "es ist es ist so")] * 4 + [("es", "de ist de la es")] * 5 + [("de", "de la de"), ("es", "es ist")] * 3
    got = collocations.collocations(documents(spark, rows), scratch + "/run", rules).collect()
    assert sorted(map(tuple, got)) == by_counting(rows, rules)


def test_held_runs_are_written_out_once():
    held, written = collocations.HeldRuns(), []

    def columns(starts):
        written.extend(starts.tolist())
        return [starts]

    for hashes in ([7, 0, 7], [7, 9], [], [2**64 - 1, 0, 9]):
        held.add(np.array(hashes, np.uint64), np.array(hashes, np.uint64), columns)
    assert sorted(written) == [0, 7, 9, 2**64 - 1]
    assert dict(zip(held.runs, held.times.tolist())) == {(0,): 2, (7,): 3, (9,): 2, (2**64 - 1,): 1}


def test_products_beyond_64_bits_are_exact(spark, scratch, monkeypatch):
    # Made-up counts of a huge corpus, put in the place of counted ones.
    a, left, right, n = 3_000_000_019, 5_000_000_029, 4_000_000_007, 9_000_000_000_037
    runs = sorted({("x",): left, ("y",): right, ("x", "y"): a}.items())
    united = spark.createDataFrame([("en", 0, bytearray(collocations.pickle.dumps(count_automata.build(runs))), n)],
                                   "lang string, range int, automaton binary, words long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: (united, []))
    row, = collocations.collocations(documents(spark, []), scratch + "/run").collect()
    assert tuple(row) == ("en", 1, "x y", a, left, right, n, 1000 * a * n // (left * right))


def test_counting_runs_takes_little_memory():
    """A task's work arrays stay small, however much text comes in one batch."""
    text = " ".join(f"w{k % 997}" for k in range(1000))
    batch = pa.record_batch([pa.array(["en"] * 5000), pa.array([text] * 5000)], ["lang", "text"])
    every_run = np.full(collocations.FILTER_BITS // 8, 255, np.uint8)
    tracemalloc.start()
    try:
        total = sum(found.column("times").to_numpy().sum() for found in collocations.count_runs([batch], every_run, 2))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == 5000 * 999
    assert most < 160 << 20


def test_empty_table(spark, scratch):
    assert collocations.collocations(documents(spark, []), scratch + "/run").collect() == []


PHRASES = st.dictionaries(st.lists(st.sampled_from("abcd"), min_size=1, max_size=4).map(tuple), st.integers(1, 50), max_size=40)


@settings(max_examples=60, deadline=None)
@given(PHRASES, PHRASES)
def test_automata_hold_sums_and_answer_lookups(one, other):
    built = [count_automata.build(sorted(p.items())) for p in (one, other)]
    assert dict(count_automata.entries(built[0])) == one
    summed = Counter(one) + Counter(other)
    united = count_automata.union(built)
    assert list(count_automata.entries(united)) == sorted(summed.items())
    assert dict(count_automata.compose(built[1], united)) == {p: summed[p] for p in other}
    assert len(set(united)) == len(united)
