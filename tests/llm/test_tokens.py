from __future__ import annotations

import random
import resource

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from opskpi.llm.byte_pairs import PATTERN, BytePairs, byte_pairs, decode_documents, encode_documents, read_ranks, round_trip
from opskpi.llm.packing import assign_sequences, cut_pieces, plan_slots
from opskpi.llm.perfect_hash import PerfectHash
from opskpi.llm.token_shards import read_document, read_shards, write_shards
from opskpi.llm.tokens import WordEncoder, library_encoder

from odd_texts import ODD_TEXTS


def library_ids(vocabulary, text):
    return library_encoder(vocabulary).encode_texts(pa.array([text or ""]))[0].tolist()


@settings(max_examples=200, deadline=None)
@given(text=st.text(alphabet="ab1é'. \x1c\x85 \n\t", max_size=30))
def test_word_by_word_equals_whole_text(vocabulary, text):
    assert library_encoder(vocabulary).encode(pa.array([text]))[0].tolist() == library_ids(vocabulary, text)


@settings(max_examples=100, deadline=None)
@given(texts=st.lists(st.text(alphabet="abSé漢'’.,!1²\u0301 \x1c\r\n\t", max_size=20), min_size=1, max_size=4))
def test_cut_words_equal_whole_texts(vocabulary, ranks, texts):
    for encoder in (library_encoder(vocabulary), byte_pairs(ranks)[1]):
        ids, lengths = encoder.encode(pa.array(texts))
        whole = [encoder.encode_texts(pa.array([text]))[0].tolist() for text in texts]
        assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == whole


def test_words_that_differ_in_punctuation_share_their_letters():
    """Letters are encoded once, whatever stands around them."""
    seen = []

    def encode(parts):
        seen.extend(parts.to_pylist())
        return np.zeros(len(parts), np.uint32), np.ones(len(parts), np.int64)

    encoder = WordEncoder(encode, np.uint32)
    encoder.encode(pa.array(["So word, word. word! (word) word.\nword", "So word's word?"]))
    encoder.encode(pa.array(["So word; word"]))
    assert sorted(seen) == sorted([" word", "word", "So", ",", ".", "!", " (", ")", ".\n", "'s", "?", ";",
                                   " So"])


def test_known_parts_stay_few_and_frequent_ones_are_kept():
    """Numbers that come once make room; the word among them is encoded once, and all ids stay right."""
    seen = []

    def encode(parts):
        seen.extend(parts.to_pylist())
        return np.array([hash(part) % 1000 for part in parts.to_pylist()], np.uint32), np.ones(len(parts), np.int64)

    encoder = WordEncoder(encode, np.uint32, 1000)
    for start in range(0, 10_000, 400):
        numbers = range(start, start + 400)
        ids, lengths = encoder.encode(pa.array([f"word {k} word" for k in numbers]))
        assert lengths.tolist() == [3] * 400
        assert ids.tolist() == [hash(part) % 1000 for k in numbers for part in ("word", f" {k}", " word")]
        assert len(encoder.parts) <= 1000 + 402
    assert seen.count(" word") == seen.count("word") == 1


def test_library_encoder_stays_small_over_many_different_words(vocabulary):
    encoder = library_encoder.__wrapped__(vocabulary)  # not the one that other tests use
    encoder.encode_texts = lambda parts: (np.zeros(len(parts), np.uint16), np.ones(len(parts), np.int64))
    for start in range(0, 1_000_000, 50_000):
        encoder.encode(pa.array([" ".join(map(str, range(start, start + 50_000)))]))
    held = (encoder.parts, encoder.starts, encoder.lengths, encoder.ids)
    assert sum(part.nbytes for part in held) < 16 << 20


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000, np.uint64)
    table = PerfectHash.build(keys)
    assert sorted(table.slots(keys)) == list(range(5000))
    assert len(PerfectHash.build(keys[:0]).slots(keys[:0])) == 0
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([1, 1], np.uint64))


def test_shards_hold_every_document_in_order(spark, make_docs, vocabulary, scratch):
    rows = list(enumerate(ODD_TEXTS)) + [(3, "again"), (3, "again"), (None, "no id"), (None, None)]
    shards = write_shards(make_docs(rows, extra=["start", "ids"]), scratch + "/shards", vocabulary, 0)
    out = sorted(read_shards(shards).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in out] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    want = sorted((-1 if i is None else i, [*library_ids(vocabulary, t), 0]) for i, t in rows)
    got = [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in out]
    assert sorted(got) == want
    assert [r.start for r in out] == np.cumsum([0] + [len(ids) for _, ids in got])[:-1].tolist()
    assert sorted(x.tolist() for x in read_document(spark, shards, 3)) == [ids for i, ids in want if i == 3]
    assert read_document(spark, shards, 12345) == []
    assert read_shards(write_shards(make_docs([]), scratch + "/none", vocabulary, 0)).count() == 0


def one_by_one(counts, capacity):
    """Sequences that best-fit decreasing needs when it places one piece at a time."""
    rooms = []
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return len(rooms)


@settings(max_examples=200, deadline=None)
@given(counts=st.dictionaries(st.integers(1, 16), st.integers(1, 40), max_size=16))
def test_planned_slots_fill_sequences_without_gaps(counts):
    sequences, seen = {}, dict.fromkeys(counts, 0)
    for length, first, end, sequence, offset in plan_slots(counts, 16):
        assert first == seen[length]
        seen[length] = end
        for k in range(end - first):
            sequences.setdefault(sequence + k, []).append((offset, length))
    assert seen == counts
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0] + [n for _, n in held])[:-1].tolist()
        assert sum(n for _, n in held) <= 16
    assert len(sequences) == one_by_one(counts, 16)


def test_packed_pieces_rebuild_every_document(spark, make_docs, vocabulary, scratch):
    rows = list(enumerate(ODD_TEXTS))
    cut_pieces(make_docs(rows, extra=["part"]), vocabulary, 2, 64).write.parquet(scratch + "/pieces")
    out = assign_sequences(spark.read.parquet(scratch + "/pieces"), 64).collect()
    for i, text in rows:
        pieces = sorted((r for r in out if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in pieces for x in np.frombuffer(r.ids, "<u4").tolist()] == [*library_ids(vocabulary, text), 2]
        assert all(r.length == 64 for r in pieces[1:])
    places = {}
    for r in out:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0] + [n for _, n in held])[:-1].tolist()


def test_byte_pairs_equal_tiktoken_and_decode_back(make_docs, ranks):
    rows = list(enumerate([*ODD_TEXTS, "\x00 control", "a​b", "aaaaaaaabaaaaaaaab" * 40]))
    coder = tiktoken.Encoding("test", pat_str=PATTERN.pattern, mergeable_ranks=read_ranks(ranks), special_tokens={})
    docs = make_docs(rows, extra=["ids"])
    out = {r.doc_id: r for r in decode_documents(encode_documents(docs, ranks), ranks).collect()}
    assert {r.doc_id: r for r in round_trip(docs, ranks).collect()} == out
    for i, text in rows:
        assert out[i].ids == coder.encode_ordinary(text or "")
        assert bytes(out[i].decoded) == (text or "").encode()


def test_long_words_are_merged_in_little_memory(ranks):
    pairs = BytePairs(ranks)
    coder = tiktoken.Encoding("test", pat_str=PATTERN.pattern, mergeable_ranks=pairs.ranks, special_tokens={})
    some = random.Random(2)
    words = ["".join(some.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)), "a" * 777, "ab" * 400 + "b", "漢字" * 300]
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    ids, lengths = pairs.encode_words([w.encode() for w in words])
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [coder.encode_ordinary(w) for w in words]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 100 << 10  # kilobytes
