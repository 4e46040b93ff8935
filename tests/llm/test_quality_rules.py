from __future__ import annotations

import random
import re
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from opskpi.llm.quality_rules import apply_rules, clean_documents

from odd_texts import ODD_TEXTS

WORD = re.compile(r"[^ \t-\r]+")
SENTENCE = "The quick brown fox jumped over the lazy dog near the old stone bridge. "
PROSE = " ".join(f"Sentence {n} tells of {n * 7} different things that people saw." for n in range(12))


def counts(text):
    words = WORD.findall(text or "")
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    covered = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def judged(docs):
    return {r.doc_id: r._rules for r in apply_rules(docs).collect()}


def test_counts_equal_plain_python(make_docs):
    texts = [*ODD_TEXTS, SENTENCE * 4, SENTENCE * 2 + "x " + SENTENCE, "a b\na b\n\na b c\n"]
    got = judged(make_docs(list(enumerate(texts))))
    assert {k: tuple(v)[:5] for k, v in got.items()} == {k: counts(t) for k, t in enumerate(texts)}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab \n|", max_size=120), min_size=1, max_size=20))
def test_counts_of_repetitive_texts(make_docs, texts):
    got = judged(make_docs(list(enumerate(texts))))
    assert [tuple(got[k])[:5] for k in range(len(texts))] == [counts(t) for t in texts]


def test_lines_are_removed_before_the_document_is_judged(make_docs):
    menu = "Home | News | Sport | Contact | Help"
    docs = make_docs([(1, f"{menu}\n{PROSE}\nAll rights reserved"), (2, "\n".join([menu] * 9)), (3, "Too short.")],
                     extra=["_rules_kept", "kept"])
    out = clean_documents(docs).collect()
    assert [(r.doc_id, r.text, r.n_chars, r.kept) for r in out] == [(1, PROSE, len(PROSE), "mine")]


def test_variety_of_a_line_does_not_depend_on_its_length(make_docs):
    some = random.Random(5)
    prose = " ".join(some.choices([f"word{k}" for k in range(3000)], k=30_000)) + "."
    dull = " ".join(some.choices([f"word{k}" for k in range(50)], k=30_000)) + "."
    got = judged(make_docs([(1, prose), (2, dull), (3, "again " * 1500)]))
    assert [(got[k].kept, got[k].lost_share) for k in (1, 2, 3)] == [(True, 0.0), (False, 1.0), (False, 1.0)]


def test_boilerplate_phrases_fail_only_lines_they_make_up(make_docs):
    clean = ["You will find the catalog in the hall.", "It showed a dialog in French.", "We kept the design up to now.",
             "The guide explains how visitors log in at the desk before the tour starts."]
    furniture = ["All rights reserved.", "Log in / Sign up", "Copyright 2020 Example Ltd. All rights reserved.",
                 "© 2020 Example Ltd, all rights reserved", "Privacy policy, terms of use"]
    got = judged(make_docs([(1, "\n".join([*clean, *furniture])), (2, " ".join(clean))]))
    assert got[1].clean_text.split("\n") == clean
    assert (got[2].kept, got[2].lost_share) == (True, 0.0)


def test_structure_of_a_clean_page_is_kept(make_docs):
    page = ["## Usage", "* First item", "| name | age |", "Introduction", SENTENCE.strip(), "Chapter One", SENTENCE.strip() * 2,
            "x = a[i] & b", "你好吗？", "- two words", "1. Mix well"]
    litter = ["Home | News | Sport | Contact | Help", "$$$ ### &&& %%%", "* * * # # # | | |", "Read more"]
    got = judged(make_docs([(1, "\n".join([*page, *litter]))]))
    assert got[1].clean_text.split("\n") == page


def test_empty_table(make_docs):
    assert apply_rules(make_docs([])).count() == 0
