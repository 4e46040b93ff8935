"""One name per supplier for all its spellings on purchase orders, misspellings included.

Two names match if their words are equal, or if one long word differs by one slip of the keyboard: a
letter added, dropped or changed, or two neighbours swapped. Every name is filed under a key for
each slip that it may be one side of. Names under one key all match each other, so each is linked to
one of them and never to all, and what is linked by chains is one supplier.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from opskpi.functions.components import smallest_reachable

WORD = re.compile(r"[^\W_]+")


@F.pandas_udf(ArrayType(StringType()))
def name_words(names: pd.Series) -> pd.Series:
    """Lower-cased words of letters and digits, accents removed."""
    def words(name: str) -> list[str]:
        plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M"))
        return WORD.findall(plain.lower())

    return names.map(words)


def _slip_keys(word: Column) -> Column:
    """(kind, key) of every slip that can turn `word` into another word.

    A changed letter is left open at its place and swapped letters are put in order, so both words
    have the same key. For a dropped letter the key is the shorter word itself, which files itself
    under `whole`.
    """
    def at_each(last: Column, kind: str, key) -> Column:
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), last), lambda p: F.struct(
            F.lit(kind).alias("kind"), key(F.substr(word, F.lit(1), p - 1), p).alias("key")))).otherwise(F.array())

    def letter(p: Column) -> Column:
        return F.substr(word, p, F.lit(1))

    length = F.length(word)
    return F.concat(
        F.array(F.struct(F.lit("whole").alias("kind"), word.alias("key"))),
        at_each(length, "changed", lambda before, p: F.concat(before, F.lit("?"), F.substr(word, p + 1))),
        at_each(length, "shorter", lambda before, p: F.concat(before, F.substr(word, p + 1))),
        at_each(length - 1, "swapped", lambda before, p: F.concat(
            before, F.lit("<"), F.least(letter(p), letter(p + 1)), F.greatest(letter(p), letter(p + 1)), F.lit(">"),
            F.substr(word, p + 2))),
    )


def slip_links(names: DataFrame, least_letters: int = 6) -> DataFrame:
    """(a, b), a > b: links between names (`name`, `words`) that are one slip apart, enough to connect all of them."""
    places = names.select("name", "words", F.posexplode("words").alias("place", "word")).where(
        (F.length("word") >= least_letters) & ~F.col("word").rlike(r"\p{N}"))
    rest = F.concat_ws(" ", F.slice("words", F.lit(1), F.col("place")), F.lit("_"),
                       F.slice("words", F.col("place") + 2, F.size("words")))
    filed = places.select("name", rest.alias("rest"), "word", F.inline(_slip_keys(F.col("word"))))
    together = Window.partitionBy("kind", "rest", "key")
    alike = filed.where(F.col("kind").isin("changed", "swapped")).select("name", F.min("name").over(together).alias("other"))
    whole = filed.where(F.col("kind") == "whole").select("rest", "key", F.col("name").alias("other"))
    dropped = filed.where((F.col("kind") == "shorter") & (F.length("key") >= least_letters)).join(whole, ["rest", "key"]).select(
        "name", "other")
    return alike.union(dropped).where("name <> other").select(
        F.greatest("name", "other").alias("a"), F.least("name", "other").alias("b")).distinct()


def supplier_matches(po_lines: DataFrame, sku_prices: DataFrame, folder: str) -> DataFrame:
    """Every spelling of a supplier on order lines with the supplier's most frequent one.

    A site code at the end of a name is not part of it. Links are followed in written passes below
    `folder`. All but the first count work on distinct names.
    """
    spellings = po_lines.where(F.col("supplier").isNotNull()).groupBy(F.col("supplier").alias("supplier_raw")).agg(
        F.count("*").alias("order_lines"))
    codes = sku_prices.select(F.lower("site_code").alias("_last")).where("_last is not null").distinct().withColumn("_code", F.lit(True))
    words = F.col("_words")
    cut = F.when(F.col("_code") & (F.size(words) > 1), F.slice(words, F.lit(1), F.size(words) - 1)).otherwise(words)
    spellings = spellings.withColumn("_words", name_words("supplier_raw")).withColumn("_last", F.try_element_at(
        words, F.lit(-1))).join(codes, "_last", "left").select("supplier_raw", "order_lines", cut.alias("words"))
    # Written once: the passes below would otherwise work the names out again each time.
    spellings.withColumn("name", F.concat_ws(" ", "words")).write.parquet(f"{folder}/names")
    spellings = po_lines.sparkSession.read.parquet(f"{folder}/names")
    groups = smallest_reachable(slip_links(spellings.select("name", "words").distinct()), f"{folder}/links")
    grouped = spellings.join(groups, F.col("name") == F.col("a"), "left").select(
        "supplier_raw", "order_lines", F.coalesce("b", "name").alias("_group"))
    chosen = grouped.groupBy("_group").agg(F.min(F.struct(-F.col("order_lines"), "supplier_raw")).alias("_best"))
    return grouped.join(chosen, "_group").select(
        "supplier_raw", F.col("_best.supplier_raw").alias("supplier"), "order_lines")
