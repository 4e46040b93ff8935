"""Personal data in texts: fixed formats, and terms that give protected entities away.

E-mail addresses, IP addresses, card and phone numbers are found by their formats. All words of the
documents that hold one of them are weighed by what the corpus says: how much of the entity's
information content a word carries (their pointwise mutual information over the entity's own
information). A word that occurs with an entity in several different contexts and hardly anywhere
else reveals it, so it is marked wherever it stands in a document with the entity, and can be
generalised together with it.

A context is told by the characters around the entity and around the word, so copies of a passage
are one context. The counts cover all documents. Words are counted first: one that is in too many
documents to reveal an entity, whatever they share, is never paired with it.

Odd input: a null text is read as empty and has no spans; an empty corpus gives an empty result;
repeated rows each get their own result; every other column is carried along untouched.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.llm.arrow_text import released, text_slices
from opskpi.llm.own_columns import keeps_columns

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")  # a number is tried from its first digit only
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# With combining marks, which many scripts write inside words and lower-casing can add to them.
WORD, NO_WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+"), r"[^\p{L}\p{M}\p{Nd}]+"

SPAN = "array<struct<kind: string, start: int, end: int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
HELD = "array<struct<entity: bigint, text: bigint, mentions: bigint>>"
PAIRS = 1 << 16  # rows of entities and terms that a task holds at a time
COMMON_WORDS = 50_000  # most frequent words whose counts every task knows
LONGEST_COMMON = 64    # characters; longer words are left out of these
Span = tuple[str, int, int]


@dataclass(frozen=True)
class Disclosure:
    """When a term counts as revealing: `share` of the entity's information, in `contexts`."""

    reach: int = 60          # a word so many characters from several mentions has a context for each
    context_reach: int = 15  # characters on each side that tell two contexts apart
    contexts: int = 3
    share: float = 0.8

    def most_documents(self, with_entity: int, total: int) -> float:
        """A term in more documents than this cannot reach `share`, even if all of the entity's hold it."""
        return 1.000001 * total ** (1 - self.share) * with_entity ** self.share


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        doubled = int(digit) * (1 + k % 2)
        total += doubled - 9 * (doubled > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_formats(text: str) -> list[Span]:
    """Spans (kind, start, end) by kind, then start; places are code points, the end exclusive."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 3 or (len(p) == 3 and p <= "255") for p in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _mentions(text: str, spans: list[Span]) -> dict[int, list[tuple[int, int]]]:
    """The places of every entity in a text, by the entity's hash."""
    found: dict[int, list[tuple[int, int]]] = {}
    for _, start, end in spans:
        found.setdefault(xxhash.xxh3_64_intdigest(text[start:end]) - 2**63, []).append((start, end))
    return found


def _words(text: str, spans: list[Span]) -> Iterator[tuple[str, int, int, bool]]:
    """(term, start, end, free) of every word in order; free words touch no span."""
    covered, k = sorted((a, b) for _, a, b in spans), 0
    for m in WORD.finditer(text):
        start, end = m.span()
        while k < len(covered) and covered[k][1] <= start:
            k += 1
        yield m[0].lower(), start, end, k == len(covered) or end <= covered[k][0]


def _together(text: str, spans: list[Span], wanted: dict[int, float], common: dict[str, int], rules: Disclosure,
              ) -> Iterator[tuple[int, str, int | None, int | None, int]]:
    """(entity, term, around_entity, around_term, documents) for the words of a text with each wanted entity.

    `wanted` has the most documents that a term of the entity may be in, `common` how many hold a word.
    A word next to several mentions has a context for each of them, any other word has one. Just one
    row of an entity and a term counts the document; words found only inside spans have no context.
    """
    def around(start: int, end: int) -> int:
        edge = text[max(0, start - rules.context_reach):start] + "\0" + text[end:end + rules.context_reach]
        return xxhash.xxh3_64_intdigest(edge) - 2**63

    most = max(wanted.values())
    words = [word for word in _words(text, spans) if common.get(word[0], 0) <= most]
    free = [(start, end, term) for term, start, end, outside in words if outside]
    first = {term: around(start, end) for start, end, term in reversed(free)}
    terms = sorted({term for term, *_ in words}, key=lambda term: common.get(term, 0))
    spread = [common.get(term, 0) for term in terms]
    mentions = _mentions(text, spans)
    for entity, limit in wanted.items():
        near = set()
        for start, end in mentions[entity]:
            edge, here = around(start, end), set()
            for a, b, term in free[bisect_left(free, (start - rules.reach,)):bisect_left(free, (end + rules.reach,))]:
                if b <= end + rules.reach and term not in here and common.get(term, 0) <= limit:
                    here.add(term)
                    yield entity, term, edge, around(a, b), int(term not in near)
            near |= here
        edge = around(*mentions[entity][0])
        for term in terms[:bisect_right(spread, limit)]:
            if term not in near:
                yield entity, term, edge if term in first else None, first.get(term), 1


def scan(docs: DataFrame, carried: list[str]) -> DataFrame:
    """The `carried` columns with `_spans` (fixed formats), `_held` (entities) and `_text` where there are any."""
    kept = docs.select(*carried).schema
    schema = T.StructType([*kept.fields, T.StructField("_spans", T.DataType.fromDDL(SPAN)),
                           T.StructField("_held", T.DataType.fromDDL(HELD)), T.StructField("_text", T.StringType())])
    held_type = pa.list_(pa.struct([("entity", pa.int64()), ("text", pa.int64()), ("mentions", pa.int64())]))

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            spans: list[list[dict]] = [[] for _ in range(len(texts))]
            held: list[list[dict]] = [[] for _ in range(len(texts))]
            kept_texts: list[str | None] = [None] * len(texts)
            possible = pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]")).to_pylist()
            for k, text in zip(possible, texts.take(pa.array(possible, pa.int32())).to_pylist(), strict=True):
                found = fixed_formats(text)
                if found:
                    spans[k] = [dict(zip(("kind", "start", "end"), s, strict=True)) for s in found]
                    same = xxhash.xxh3_64_intdigest(text) - 2**63
                    held[k] = [{"entity": e, "text": same, "mentions": len(at)} for e, at in _mentions(text, found).items()]
                    kept_texts[k] = text
            yield pa.record_batch([*(rows.column(c) for c in carried), pa.array(spans, SPAN_TYPE), pa.array(held, held_type),
                                   pa.array(kept_texts, pa.string())], [*carried, "_spans", "_held", "_text"])

    source = docs.select(*carried, *([] if "text" in carried else ["text"]))
    return source.mapInArrow(look, schema)


def _span_tuples(spans: list[dict]) -> list[Span]:
    return [(s["kind"], s["start"], s["end"]) for s in spans]


def count_together(texts: DataFrame, words: DataFrame, total: int, rules: Disclosure) -> DataFrame:
    """(entity, with_entity, term, both, contexts) over whole documents, from `_text`, `_spans` and `_wanted`.

    Left out are terms among the most frequent `words` that are in too many documents for the entity.
    """
    frequent = words.filter(F.length("word") <= LONGEST_COMMON).orderBy(F.desc("with_term"), "word").limit(COMMON_WORDS)
    common = texts.sparkSession.sparkContext.broadcast({row["word"]: row["with_term"] for row in frequent.collect()})
    names = ("entity", "with_entity", "term", "around_entity", "around_term", "documents")
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64())

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for rows, _ in text_slices(batches, column="_text"):
            for row in rows.to_pylist():
                spread = {w["entity"]: w["with_entity"] for w in row["_wanted"]}
                limits = {entity: rules.most_documents(n, total) for entity, n in spread.items()}
                for entity, *rest in _together(row["_text"], _span_tuples(row["_spans"]), limits, common.value, rules):
                    yield entity, spread[entity], *rest

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = pairs(batches)
        while some := list(islice(found, PAIRS)):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some, strict=True), types, strict=True)], names)

    rows = texts.select("_text", "_spans", "_wanted").mapInArrow(
        count, "entity long, with_entity long, term string, around_entity long, around_term long, documents long")
    return rows.groupBy(*names[:5]).agg(F.sum("documents").alias("documents")).groupBy(*names[:3]).agg(
        F.sum("documents").alias("both"), F.count("around_term").alias("contexts"))


def count_words(docs: DataFrame) -> DataFrame:
    """word and with_term: how many documents hold it."""
    words = docs.select(F.explode(F.array_distinct(F.split(F.lower("text"), NO_WORD))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("with_term"))


def revealing_terms(texts: DataFrame, words: DataFrame, total: int, rules: Disclosure) -> DataFrame:
    """(entity, term) where the term gives away at least `share` of the entity's information."""
    together = count_together(texts, words, total, rules).filter(F.col("contexts") >= rules.contexts)
    information = F.log2(F.lit(float(total)) / F.col("with_entity"))
    shared = F.log2(F.col("both") * F.lit(float(total)) / (F.col("with_term") * F.col("with_entity")))
    return together.join(words, (F.col("term") == F.col("word")) & (shared >= rules.share * information)).select(
        "entity", "term")


def mark_terms(texts: DataFrame) -> DataFrame:
    """`_row` with `_terms`, the places of all words of `_text` that are among its `_revealing` terms."""
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in text_slices(batches, column="_text"):
            marked = []
            for row in rows.to_pylist():
                terms = set(row["_revealing"])
                marked.append([{"kind": "term", "start": start, "end": end} for term, start, end, free in _words(
                    row["_text"], _span_tuples(row["_spans"])) if free and term in terms])
            yield pa.record_batch([rows.column("_row"), pa.array(marked, SPAN_TYPE)], ["_row", "_terms"])

    return texts.select("_row", "_text", "_spans", "_revealing").mapInArrow(mark, f"_row long, _terms {SPAN}")


def find_personal_data(docs: DataFrame, carried: list[str], folder: str, rules: Disclosure = Disclosure()) -> DataFrame:
    """The `carried` columns of every document with `_spans`: fixed formats first, then terms."""
    spark = docs.sparkSession
    scan(docs, carried).withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    total = found.count()
    texts = found.filter(F.col("_text").isNotNull()).select("_row", "_text", "_spans")
    held = found.select("_row", F.explode("_held").alias("x")).select("_row", "x.*")
    # Only an entity with enough mentions in different texts can have a term in enough contexts.
    wanted = held.groupBy("entity", "text").agg(F.count("*").alias("n"), F.first("mentions").alias("mentions")).groupBy(
        "entity").agg(F.sum("n").alias("with_entity"), F.sum("mentions").alias("mentions")).filter(
        (F.col("mentions") >= rules.contexts) & (F.col("with_entity") < total)).select("entity", "with_entity")
    held.select("_row", "entity").join(wanted, "entity").write.parquet(f"{folder}/wanted")
    held = spark.read.parquet(f"{folder}/wanted")
    by_row = held.groupBy("_row").agg(F.collect_list(F.struct("entity", "with_entity")).alias("_wanted"))
    count_words(docs).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    revealing_terms(texts.join(by_row, "_row"), words, total, rules).write.parquet(f"{folder}/revealing")
    revealing = held.join(spark.read.parquet(f"{folder}/revealing"), "entity").groupBy("_row").agg(
        F.collect_set("term").alias("_revealing"))
    mark_terms(texts.join(revealing, "_row")).write.parquet(f"{folder}/marked")
    spans = F.when(F.col("_terms").isNull(), F.col("_spans")).otherwise(F.concat("_spans", "_terms"))
    return found.join(spark.read.parquet(f"{folder}/marked"), "_row", "left").select(*carried, spans.alias("_spans"))


@keeps_columns
def sanitise(docs: DataFrame, folder: str, rules: Disclosure = Disclosure()) -> DataFrame:
    """The documents with every span generalised to its kind, as in `<email>`; columns as in `docs`."""
    carried = docs.columns

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            texts = batch.column("text")
            touched = pc.fill_null(pc.greater(pc.list_value_length(batch.column("_spans")), 0), False)
            changed = []
            for text, spans in zip(texts.filter(touched).to_pylist(), batch.column("_spans").filter(touched).to_pylist(),
                                   strict=True):
                parts, done = [], 0
                for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
                    if start >= done:
                        parts += [text[done:start], f"<{kind}>"]
                    done = max(done, end)
                changed.append("".join([*parts, text[done:]]))
            new = pc.replace_with_mask(texts, touched, pa.array(changed, texts.type))
            yield pa.record_batch([new if c == "text" else batch.column(c) for c in carried], carried)

    cleaned = find_personal_data(docs, carried, folder, rules).mapInArrow(replace, docs.schema)
    if "n_chars" in carried:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned
