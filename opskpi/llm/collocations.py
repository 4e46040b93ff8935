"""Phrases whose words occur together more often than by chance, for every language.

1. Runs of one to five words are counted by hash, one length after the other. A longer run can only
   be frequent if both runs inside it are, which a bitmap of fixed size remembers, so few rare runs
   are ever counted. A bitmap that fills up lets more of them through, but hides no frequent one.
2. Every task builds weighted automata of the frequent runs in its texts, by their own words and cut
   into ranges of their first words. Those of a range are united and their counts summed.
3. Each phrase is cut in two at every place. The parts are composed with the automata of their ranges,
   which gives their counts, and the phrase is scored by its weakest cut.

Odd input: a null text is read as empty; texts without a language count as `und`; repeated rows all
count; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opskpi.llm import count_automata
from opskpi.llm.arrow_text import text_slices

FILTER_BITS = 1 << 26
SPARK_BITMAP = 1 << 15    # bits of each bitmap that Spark makes
HELD = 1 << 18            # runs that a task counts before it passes an automaton on
SAMPLED, PLACES = 1000, 64  # texts, and places in each, that the ranges of first words are estimated from
WORD, GAP, BREAK = 0, 1, 2


@dataclass(frozen=True)
class PhraseRules:
    """Phrases of 2 to `longest` words with `least` occurrences; `percent` of them inside a longer phrase drop one."""

    longest: int = 5
    least: int = 100
    percent: int = 100
    top: int = 2000


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, WORD, np.uint8)
    kinds[list(b" \t")] = GAP
    kinds[list(b".,;:!?\n\v\f\r")] = BREAK
    return kinds


KINDS = _byte_kinds()
LOWER = bytes(range(256)).lower()  # A to Z only
KIND_OF = KINDS.tobytes()


@dataclass
class CutWords:
    """All words of some texts: `code` of each in `distinct`, the number of its text, and of its piece between breaks."""

    distinct: list[bytes]
    code: np.ndarray
    text: np.ndarray
    piece: np.ndarray


def cut_words(texts: pa.Array) -> CutWords:
    """Lower-cased words between blanks; punctuation and line breaks end a piece, and so does a text."""
    parts = texts.cast(pa.binary()).to_pylist()
    joined = b"\n".join(parts).translate(LOWER)
    kinds = np.frombuffer(joined.translate(KIND_OF), np.uint8)
    is_word = np.concatenate([[False], kinds == WORD, [False]])
    edges = np.flatnonzero(is_word[1:] != is_word[:-1])
    starts, ends = edges[::2], edges[1::2]
    letters = np.frombuffer(joined, np.uint8)[is_word[1:-1]]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    before = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts], dtype=np.int64))  # words up to each text's end
    return CutWords(words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy(), np.repeat(np.arange(len(parts)), np.diff(before, prepend=0)),
                    np.cumsum(kinds == BREAK, dtype=np.int32)[starts] if len(starts) else starts)


def _frequent(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def run_hashes(cut: CutWords, langs: list[str], bits: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2... `length` words, where they start and their hashes; both runs inside one must be frequent."""
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, cut.distinct), np.uint64, len(cut.distinct))[cut.code]
    # Another seed than for words: the word "es" in a text in "de" is not the word "de" in one in "es".
    lang = np.fromiter((xxhash.xxh3_64_intdigest(x, 1) for x in langs), np.uint64, len(langs))
    starts = np.arange(len(word))
    hashes = word ^ lang[cut.text]
    yield starts, hashes
    for n in range(2, length + 1):
        kept = _frequent(hashes, bits)
        starts, hashes = starts[kept], hashes[kept]
        followed = np.flatnonzero(starts[1:] == starts[:-1] + 1)
        starts, hashes = starts[followed], hashes[followed]
        whole = cut.piece[starts] == cut.piece[np.minimum(starts + n - 1, len(word) - 1)]
        starts, hashes = starts[whole], hashes[whole]
        mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word[starts + n - 1]
        hashes = mixed ^ (mixed >> np.uint64(32))
        yield starts, hashes


def _languages(rows: pa.RecordBatch) -> list[str]:
    return ["und" if lang is None else lang for lang in rows.column("lang").to_pylist()]


def count_runs(batches: Iterable[pa.RecordBatch], bits: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """(run, times): hashes of the runs of `length` words, counted for a slice of text at a time."""
    for rows, texts in text_slices(batches):
        *_, (_, hashes) = run_hashes(cut_words(texts), _languages(rows), bits, length)
        found, times = np.unique(hashes, return_counts=True)
        yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(times)], ["run", "times"])


def frequent_runs(docs: DataFrame, rules: PhraseRules) -> np.ndarray:
    """Bitmap of the hashes of all runs that occur often enough, and few others."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for length in range(1, rules.longest + 1):
        known = docs.sparkSession.sparkContext.broadcast(bits)

        def count(batches: Iterable[pa.RecordBatch], length: int = length, known=known) -> Iterator[pa.RecordBatch]:
            return count_runs(batches, known.value, length)

        bit = F.col("run").bitwiseAND(F.lit(FILTER_BITS - 1))
        often = docs.mapInArrow(count, "run long, times long").groupBy("run").agg(F.sum("times").alias("times")).filter(
            F.col("times") >= rules.least)
        found = often.groupBy(F.shiftright(bit, 15).alias("part")).agg(
            F.bitmap_construct_agg(bit.bitwiseAND(F.lit(SPARK_BITMAP - 1))).alias("bits")).collect()
        bits = bits.copy()
        for row in found:
            at = row["part"] * SPARK_BITMAP // 8
            bits[at:at + SPARK_BITMAP // 8] |= np.frombuffer(row["bits"], np.uint8)
        if not found:
            break
    return bits


def first_word_ranges(docs: DataFrame, ranges: int) -> list[tuple[str, ...]]:
    """Pairs of words that split all phrases into about equal ranges. They share out the work and change no result."""
    def some(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            cut = cut_words(texts)
            at = np.linspace(0, max(len(cut.code) - 2, 0), PLACES * len(texts)).astype(int) if len(cut.code) > 1 else np.zeros(0, int)
            pairs = [[cut.distinct[cut.code[k + j]].decode() for k in at] for j in (0, 1)]
            yield pa.record_batch([pa.array(p, pa.string()) for p in pairs], ["first", "second"])

    pairs = sorted({tuple(r) for r in docs.limit(SAMPLED).mapInArrow(some, "first string, second string").collect()})
    return sorted({pairs[len(pairs) * k // ranges] for k in range(1, ranges)}) if pairs else []


class HeldRuns:
    """Runs and their counts. Each run is found by its hash and written out only when it is new."""

    def __init__(self) -> None:
        self.runs: list[tuple[str, ...]] = []
        self.times = np.zeros(0, np.int64)
        self.hashes = np.zeros(0, np.uint64)  # in order, with the number of each one's run
        self.numbers = np.zeros(0, np.int64)

    def add(self, hashes: np.ndarray, starts: np.ndarray, columns: Callable[[np.ndarray], list[np.ndarray]]) -> None:
        """Count the runs at `starts`; `columns` gives their language and words."""
        found, first, times = np.unique(hashes, return_index=True, return_counts=True)
        at = np.searchsorted(self.hashes, found)
        new = np.append(self.hashes, np.uint64(0))[at] != found
        new |= at == len(self.hashes)
        self.times[self.numbers[at[~new]]] += times[~new]
        self.numbers = np.insert(self.numbers, at[new], np.arange(len(self.runs), len(self.runs) + new.sum()))
        self.hashes = np.insert(self.hashes, at[new], found[new])
        self.times = np.append(self.times, times[new])
        self.runs.extend(zip(*columns(starts[first[new]])))


def shard_automata(docs: DataFrame, bits: np.ndarray, bounds: list[tuple[str, ...]], rules: PhraseRules) -> DataFrame:
    """(lang, range, automaton, words): counts of the frequent runs in each task's texts; `words` counts all words."""
    known = docs.sparkSession.sparkContext.broadcast(bits)
    names = ["lang", "range", "automaton", "words"]

    def pack(held: HeldRuns, words: Counter) -> pa.RecordBatch:
        counts = dict(zip(held.runs, held.times.tolist()))
        rows = [(lang, 0, pickle.dumps(count_automata.build([])), n) for lang, n in words.items()]
        for (lang, at), runs in groupby(sorted(counts), lambda run: (run[0], bisect_right(bounds, run[1:]))):
            rows.append((lang, at, pickle.dumps(count_automata.build((run[1:], counts[run]) for run in runs)), 0))
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.binary(), pa.int64()))], names)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words = HeldRuns(), Counter()
        for rows, texts in text_slices(batches):
            cut, langs = cut_words(texts), np.array(_languages(rows), object)
            for text, times in zip(*np.unique(cut.text, return_counts=True)):
                words[langs[text]] += int(times)
            written = np.array([w.decode() for w in cut.distinct], object)
            for n, (starts, hashes) in enumerate(run_hashes(cut, langs, known.value, rules.longest), 1):
                kept = _frequent(hashes, known.value)
                held.add(hashes[kept], starts[kept], lambda at: [
                    langs[cut.text[at]], *(written[cut.code[at + k]] for k in range(n))])
            if len(held.runs) > HELD:
                yield pack(held, words)
                held, words = HeldRuns(), Counter()
        if words:
            yield pack(held, words)

    return docs.mapInArrow(count, "lang string, range int, automaton binary, words long")


def count_phrases(docs: DataFrame, folder: str, rules: PhraseRules) -> tuple[DataFrame, list[tuple[str, ...]]]:
    """One automaton of all frequent runs for each language and range, with the ranges' bounds."""
    spark = docs.sparkSession
    docs = docs.select("lang", "text")
    bounds = first_word_ranges(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shard_automata(docs, frequent_runs(docs, rules), bounds, rules).write.parquet(f"{folder}/shards")

    def unite(shards: pd.DataFrame) -> pd.DataFrame:
        united = count_automata.union(map(pickle.loads, shards["automaton"]), rules.least)
        return pd.DataFrame({"lang": shards["lang"].iloc[:1], "range": shards["range"].iloc[:1], "automaton": [pickle.dumps(united)],
                             "words": shards["words"].sum()})

    spark.read.parquet(f"{folder}/shards").groupBy("lang", "range").applyInPandas(
        unite, "lang string, range int, automaton binary, words long").write.parquet(f"{folder}/united")
    return spark.read.parquet(f"{folder}/united"), bounds


def phrase_cuts(united: DataFrame, bounds: list[tuple[str, ...]]) -> DataFrame:
    """(lang, phrase, a, k, first, rest) and the ranges of both parts, for every cut of every phrase."""
    names = ["lang", "phrase", "a", "k", "first", "rest", "first_range", "rest_range"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cuts = [(row["lang"], " ".join(words), a, k, " ".join(words[:k]), " ".join(words[k:]),
                         bisect_right(bounds, words[:k]), bisect_right(bounds, words[k:]))
                        for words, a in count_automata.entries(pickle.loads(row["automaton"])) for k in range(1, len(words))]
                if cuts:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*cuts), types)], names)

    types = [pa.string(), pa.string(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int32(), pa.int32()]
    return united.select("lang", "automaton").mapInArrow(
        cut, "lang string, phrase string, a long, k int, first string, rest string, first_range int, rest_range int")


def look_up(parts: DataFrame, united: DataFrame) -> DataFrame:
    """(lang, part, times) of phrase parts (lang, range, part), from the automata of their ranges."""
    def find(wanted: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        asked = count_automata.build((words, 0) for words in sorted(tuple(p.split(" ")) for p in wanted["part"]))
        found = [(" ".join(words), times) for automaton in counts["automaton"]
                 for words, times in count_automata.compose(asked, pickle.loads(automaton))]
        made = pd.DataFrame(found, columns=["part", "times"])
        made.insert(0, "lang", wanted["lang"].iloc[0] if len(wanted) else None)
        return made

    return parts.distinct().groupBy("lang", "range").cogroup(united.select("lang", "range", "automaton").groupBy("lang", "range")).applyInPandas(
        find, "lang string, part string, times long")


def collocations(docs: DataFrame, folder: str, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    a, l and r count the phrase and the two parts of its weakest cut, n all words of the language;
    the score is a * n / (l * r) in thousandths, rounded down.
    """
    spark = docs.sparkSession
    united, bounds = count_phrases(docs, folder, rules)
    phrase_cuts(united, bounds).write.parquet(f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts")
    parts = cuts.select("lang", F.inline(F.array(*[
        F.struct(F.col(f"{side}_range").alias("range"), F.col(side).alias("part")) for side in ("first", "rest")])))
    look_up(parts, united).write.parquet(f"{folder}/parts")
    times = spark.read.parquet(f"{folder}/parts")
    totals = united.groupBy("lang").agg(F.sum("words").alias("n"))
    counted = cuts.join(times.select("lang", F.col("part").alias("first"), F.col("times").alias("l")), ["lang", "first"]).join(
        times.select("lang", F.col("part").alias("rest"), F.col("times").alias("r")), ["lang", "rest"]).join(totals, "lang")
    # Products of counts need up to 38 digits; `div` rounds their exact quotient down.
    score = F.expr("cast(1000 * a as decimal(18)) * cast(n as decimal(19)) div (cast(l as decimal(18)) * cast(r as decimal(19)))")
    weakest = counted.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # Counts only fall as phrases grow, so of all longer phrases those with one more word decide.
    longer = cuts.select("lang", "a", F.explode(F.array_compact(F.array(
        F.when(F.col("k") == 1, F.col("rest")), F.when(~F.col("rest").contains(" "), F.col("first"))))).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("a").alias("inside"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").filter(
        F.col("inside").isNull() | (100 * F.col("inside") < rules.percent * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= rules.top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
