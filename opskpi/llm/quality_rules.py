"""Line-first cleaning: judge every line by rules, drop the failures, then judge what is left.

A line fails when it is navigation, symbol litter, shouting, boilerplate, one word over and over,
or a fragment without closing punctuation. A document is rejected when it is too short, repeats
its own passages, or loses more of its text to failed lines than it may.

Everything is an expression over one row, so no document ever meets another: there is no shuffle,
and a source or text that is repeated in a third of all rows costs no more than any other.

Odd input: a null text counts as empty; an empty text has zero counts and is rejected; other
columns are carried along untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.llm.own_columns import keeps_columns

GAP = r"[ \t-\r]+"
WINDOW = 8
STRETCH = 1000  # words of a line whose variety is measured together

# Phrases that mark a line as site furniture rather than prose when they make up most of it.
BOILERPLATE = (
    "all rights reserved", "cookie policy", "privacy policy", "terms of service", "terms of use",
    "subscribe to our newsletter", "accept cookies", "sign up", "log in", "click here", "lorem ipsum",
)
# Whole words only; a copyright notice belongs to the phrase that ends it.
PHRASE = (r"(?<![\p{L}\p{Nd}])(?:(?:^\s*(?:copyright|©|\(c\))[^.!?]*\.?\s*)?all rights reserved|"
          + "|".join(BOILERPLATE) + r")(?![\p{L}\p{Nd}])")


# A heading, list item or quotation starts with a mark of its own; a table row stands between bars.
STRUCTURE = r"^\s*(?:#{1,6}|[-*+>]|\d+[.)])\s+"
TABLE_ROW = r"^\s*\|.*\|\s*$"
CLOSED = r"[.!?:;…。！？：；؟۔।॥։\p{Pe}\p{Pf}\"']\s*$"


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's characters or words unless said otherwise."""

    min_words: int = 20                # words of a document
    max_repeat_percent: int = 30       # words inside repeated 8-word windows, of all words
    max_lost_share: float = 0.5        # characters on failed lines, of all characters on lines
    max_symbol_share: float = 0.08
    max_symbols: int = 2               # fewer symbols are no litter, whatever their share
    max_separator_share: float = 0.15  # words that are a lone "|"
    max_upper_share: float = 0.5
    min_distinct_share: float = 0.2    # distinct words of each stretch per word, on lines of 10 words or more
    fragment_words: int = 3            # shorter lines need closing punctuation, or to be a heading
    prose_words: int = 8               # a short line before one of so many words is its heading
    furniture_words: int = 40          # longer lines are prose even if they quote a boilerplate phrase
    min_phrase_share: float = 0.5      # characters in boilerplate phrases, on lines that fail for them


def _tail(array: Column, start: int) -> Column:
    """The array from its `start`-th element (1-based) on; empty when it is shorter."""
    return F.slice(array, F.lit(start), F.greatest(F.size(array) - (start - 1), F.lit(0)))


def _pair_hashes(hashes: Column, step: int) -> Column:
    """Hash of each element with the one `step` places on; the last `step` elements get none."""
    return F.slice(
        F.zip_with(hashes, _tail(hashes, 1 + step), lambda a, b: F.xxhash64(a, b)),
        F.lit(1), F.greatest(F.size(hashes) - step, F.lit(0)),
    )


def _let(value: Column, body) -> Column:
    """`body` applied to a value that is computed once, however often `body` mentions it."""
    return F.transform(F.array(value), body)[0]


def _repeated_starts(windows: Column) -> Column:
    """Sorted start positions of the windows whose hash occurs more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return _let(placed, lambda s: F.sort_array(F.array_distinct(F.flatten(F.filter(
        F.zip_with(s, _tail(s, 2), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
        lambda pair: pair.isNotNull(),
    )))))


def _covered(starts: Column) -> Column:
    """Words covered by windows at these sorted starts, each word once."""
    return _let(starts, lambda s: F.aggregate(
        F.zip_with(s, _tail(s, 2), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, step: total + step,
    ))


def _stripped(text: Column, keep: str) -> Column:
    """How many characters of the class `keep` the text has."""
    return F.length(F.regexp_replace(text, f"[^{keep}]+", ""))


def _distinct_words(words: Column) -> Column:
    """Distinct words of each stretch, summed: unlike those of the whole, they keep pace with its length."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(STRETCH))
    return F.aggregate(starts, F.lit(0), lambda total, start: total + F.size(
        F.array_distinct(F.slice(words, start, F.lit(STRETCH)))))


def line_fails(line: Column, words: Column, following: Column, rules: LineRules) -> Column:
    """Whether a line with at least one word breaks a rule.

    `words` are the line's words and `following` is how many the next line has. Marks that structure a
    text (of headings, lists, quotations and tables) are no symbol litter.
    """
    n = F.size(words)
    length = F.length(line)
    in_table = line.rlike(TABLE_ROW)
    inner = F.when(in_table, F.replace(line, F.lit("|"), F.lit(""))).otherwise(F.regexp_replace(line, STRUCTURE, ""))
    symbols = _stripped(inner, "#*$%&|<>")
    return (
        # The first test is the cheap one, and few lines pass it.
        ((_stripped(line, "#*$%&|<>") > rules.max_symbol_share * length) & (symbols > rules.max_symbols)
         & (symbols > rules.max_symbol_share * length))
        | ((length >= 15) & (_stripped(line, r"\p{Lu}") > rules.max_upper_share * length))
        | ((F.size(F.filter(words, lambda w: w == "|")) > rules.max_separator_share * n) & ~in_table)
        | ((n >= 10) & (_distinct_words(words) < rules.min_distinct_share * n))
        | ((n < rules.fragment_words) & (following < rules.prose_words) & ~line.rlike(CLOSED) & ~line.rlike(STRUCTURE))
        | ((n <= rules.furniture_words) & F.lower(line).rlike(PHRASE)
           & (length - F.length(F.regexp_replace(F.lower(line), PHRASE, "")) > rules.min_phrase_share * length))
    )


def apply_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add a struct column `_rules` with each document's counts, clean text and verdict.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, clean_text
    (the lines that pass, in order), lost_share (of characters on lines with a word) and kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Lines are cut into words once; a line break is a gap, so the lines' words are the text's words.
    cut = docs.withColumn("_cut", F.filter(
        F.transform(F.split(text, "\n"), lambda x: F.struct(
            x.alias("line"), F.array_remove(F.split(x, GAP), "").alias("words"))),
        lambda x: F.size(x["words"]) > 0,
    ))
    words = F.flatten("_cut.words")

    def following(i: Column) -> Column:
        return F.coalesce(F.size(F.try_element_at(F.col("_cut"), i + 2)["words"]), F.lit(0))

    good = F.filter("_cut", lambda x, i: ~line_fails(x["line"], x["words"], following(i), rules))["line"]
    counted = cut.select(
        *docs.columns,
        F.size(words).cast("long").alias("_n"),
        _let(words, lambda w: _pair_hashes(w, 1)).alias("_hashes"),
        F.array_join(good, "\n").alias("_clean"),
        F.struct(
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _stripped(text, "#*$%&|<>").cast("long").alias("n_symbols"),
            (F.size("_cut") - F.size(F.array_distinct("_cut.line"))).cast("long").alias("n_dup_lines"),
            F.length(F.array_join("_cut.line", "\n")).alias("on_lines"),
        ).alias("_counts"),
    )
    # An eight-word window is hashed as four pairs, two fours, then one eight.
    for step in (2, 4):
        counted = counted.withColumn("_hashes", _pair_hashes(F.col("_hashes"), step))
    windows = F.col("_hashes")
    counted = counted.withColumn("_repeats", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), _covered(_repeated_starts(windows))
    ).otherwise(F.lit(0).cast("long")))
    lost = F.when(F.col("_counts.on_lines") > 0, 1 - F.length("_clean") / F.col("_counts.on_lines")).otherwise(0.0)
    base_failed = (F.col("_n") < rules.min_words) | (100 * F.col("_repeats") > rules.max_repeat_percent * F.col("_n"))
    return counted.select(*docs.columns, F.struct(
        F.col("_n").alias("n_words"), "_counts.word_chars", "_counts.n_symbols", "_counts.n_dup_lines",
        F.col("_repeats").alias("n_repeat_words"), base_failed.alias("base_failed"),
        F.col("_clean").alias("clean_text"), lost.alias("lost_share"),
        (~base_failed & (lost <= rules.max_lost_share)).alias("kept"),
    ).alias("_rules"))


@keeps_columns
def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with their failed lines removed; columns as in `docs`."""
    # The filter reads a row number so that Spark cannot move it below the rules and work out all
    # of their nested expressions again.
    judged = apply_rules(docs, rules).withColumn("_row", F.monotonically_increasing_id()).filter("_rules.kept and _row >= 0")
    text = F.col("_rules.clean_text")
    judged = judged.withColumn("text", text)
    if "n_chars" in docs.columns:
        judged = judged.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return judged.select(*docs.columns)
