from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from odd_texts import ODD_TEXTS

from opskpi.llm import personal_data
from opskpi.llm.personal_data import Disclosure, find_personal_data, fixed_formats, sanitise

# The formats as plain patterns; the addresses and numbers below are made up for the tests.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    doubled = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
            "card": 13 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def plain(text):
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])]


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a1@._+- ()2", max_size=40))
def test_formats_equal_plain_patterns(text):
    assert fixed_formats(text) == plain(text)


def test_formats_in_a_sentence():
    text = "Write to ann.b@mail.example.com, 10.0.0.255 or 999.1.1.1, pay 4111 1111 1111 1111, call +1 (555) 010-9999."
    assert [k for k, _, _ in fixed_formats(text)] == ["email", "ip", "card", "phone"] and fixed_formats(text) == plain(text)
    assert fixed_formats("9" * 200_000 + "a" * 200_000) == []


def test_terms_that_reveal_an_entity_are_marked(make_docs, scratch):
    # A made-up nickname goes with one address in several contexts; common words go with everything.
    rows = [(k, f"Number {k} wrote that {w} Quillfeather used q@x.example.com {w} again {k}") for k, w in
            enumerate(["today", "often", "never", "later"])]
    rows += [(k, f"People wrote that this was used again by number {k}") for k in range(10, 60)]
    rows += [(k, "Rareword met r@y.example.com here") for k in range(60, 70)]  # copies are one context
    docs = make_docs(rows, extra=["terms", "entity"])
    found = find_personal_data(docs, ["doc_id", "text"], scratch + "/a").collect()
    marked = {(r.text[s.start:s.end], s.kind) for r in found for s in r._spans}
    assert marked == {("q@x.example.com", "email"), ("r@y.example.com", "email"), ("Quillfeather", "term")}
    cleaned = sanitise(docs, scratch + "/b")
    assert cleaned.columns == docs.columns
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts[0] == "Number 0 wrote that today <term> used <email> today again 0"
    assert texts[10] == "People wrote that this was used again by number 10"


def test_terms_are_found_and_marked_in_whole_documents(make_docs, scratch):
    # A made-up name in the heading, far from the made-up address in the footer.
    def page(k, heading, footer):
        lines = "\n".join(f"Line {n} of page {k} says that nothing much happened on day {n * k}." for n in range(9))
        return f"{k} notes by {heading} for everyone\n{lines}\nAsked on day {k}, {heading} agreed.\n{lines}\n{footer} {k}"

    rows = [(k, page(k, "Quillfeather", "Write to q@x.example.com")) for k in range(4)]
    rows += [(k, page(k, "somebody", "Write to nobody")) for k in range(10, 60)]
    found = find_personal_data(make_docs(rows), ["doc_id", "text"], scratch + "/a").collect()
    marked = {r.doc_id: [r.text[s.start:s.end] for s in r._spans] for r in found if r._spans}
    assert marked == {k: ["q@x.example.com", "Quillfeather", "Quillfeather"] for k in range(4)}


def test_short_names_and_identifiers_are_terms(make_docs, scratch):
    # A made-up short name and customer number that go with one made-up address.
    rows = [(k, f"On day {k} we heard {w} that Kim with number c48x213 has q@x.example.com {w} on day {k}")
            for k, w in enumerate(["today", "often", "never", "later"])]
    rows += [(k, f"On day {k} we heard today often never later that somebody with a number has it on day {k}")
             for k in range(60)]
    found = find_personal_data(make_docs(rows), ["doc_id", "text"], scratch + "/a").collect()
    assert [sorted(r.text[s.start:s.end] for s in r._spans) for r in found if r._spans] == [
        ["Kim", "c48x213", "q@x.example.com"]] * 4


def test_names_with_combining_marks_are_whole_terms(make_docs, scratch):
    # Made-up names that go with made-up addresses, in scripts that write marks inside words.
    names = ["हिन्दीराम", "Jose\u0301lito", "İbrahimoğlu"]
    rows = [(10 * n + k, f"On day {k} we heard {w} that {name} has u{n}@x.example.com {w} on day {k}")
            for n, name in enumerate(names) for k, w in enumerate(["today", "often", "never", "later"])]
    rows += [(100 + k, f"On day {k} we heard today often never later that somebody has it on day {k}") for k in range(90)]
    out = {r.doc_id: r.text for r in sanitise(make_docs(rows), scratch + "/a").collect()}
    assert {out[10 * n] for n in range(3)} == {"On day 0 we heard today that <term> has <email> today on day 0"}


def test_words_too_common_to_reveal_an_entity_are_never_paired_with_it(make_docs, scratch, monkeypatch):
    # Made-up pages: many addresses each, a few made-up names, and words that every page has.
    everyday = " ".join(f"everyday{n}" for n in range(200))
    rows = [(k, f"{k} {everyday} " + " ".join(f"day{k} name{n} u{n}@x.example.com {k}" for n in range(20))) for k in range(5)]
    rows += [(k, f"{everyday} {k}") for k in range(10, 200)]
    pairs = list(personal_data._together(rows[0][1], fixed_formats(rows[0][1]), {
        e: Disclosure().most_documents(5, len(rows)) for e in personal_data._mentions(rows[0][1], fixed_formats(rows[0][1]))},
        {f"everyday{n}": len(rows) for n in range(200)}, Disclosure()))
    assert pairs and not any(term.startswith("everyday") for _, term, *_ in pairs)

    def marked(name):
        found = find_personal_data(make_docs(rows), ["doc_id"], f"{scratch}/{name}").collect()
        return sorted((r.doc_id, [tuple(s) for s in r._spans]) for r in found)

    counted_first = marked("a")
    monkeypatch.setattr(personal_data, "COMMON_WORDS", 0)  # pairs every word, as nothing is known to be common
    assert counted_first == marked("b") and any(kind == "term" for _, spans in counted_first for kind, *_ in spans)


def test_odd_rows(make_docs, scratch):
    rows = [*enumerate(ODD_TEXTS), (None, "a@b.example"), (1, None)]
    out = sanitise(make_docs(rows), scratch + "/a").collect()
    assert sorted(map(str, [(r.doc_id, r.text) for r in out])) == sorted(
        map(str, [(i, "<email>" if t == "a@b.example" else t) for i, t in rows]))
    assert find_personal_data(make_docs([]), ["doc_id"], scratch + "/b").count() == 0
