"""Corpus jobs over one data folder: each takes (spark, data_dir) and returns one row per result.

A job runs its operator with production settings over the whole table and digests the operator's
output (texts, spans, files) into small comparable columns.
"""

from __future__ import annotations

import dataclasses
import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.llm import (
    byte_pairs,
    collocations,
    kd_search,
    merkle,
    near_dedup,
    packing,
    passage_quality,
    personal_data,
    quality_rules,
    simhash,
    token_shards,
    toxicity,
    url_filter,
)
from opskpi.llm.shared_files import new_folder
from opskpi.llm.supervised import fit_on_sample, labelled_sample

# Host and path prefixes with a settled verdict.
URL_RULES = [
    url_filter.UrlRule("com", "/", "allow"),
    url_filter.UrlRule("example.com", "/en/", "block"),
    url_filter.UrlRule("www.example.com", "/en/", "allow"),
    url_filter.UrlRule("net", "/es/", "block"),
    url_filter.UrlRule("net", "/fr/", "block"),
]

SEQUENCE_LENGTH = 1024
MIN_TOXICITY = 0.7
MIN_QUALITY = 0.3


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def fold(doc_id: str | Column, folds: int) -> Column:
    """Number of the fold that a document's labels belong to, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def _decided(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document; the labels of fold 1 of 3 are held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    settings = toxicity.FtrlSettings()
    sample, shift = labelled_sample(docs, labels, "toxic", fold("doc_id", 3) != 1, settings.max_rows)
    model = fit_on_sample(sample, lambda texts, y: toxicity.fit_ftrl(texts, y, settings))
    model = dataclasses.replace(model, intercept=model.intercept + shift)
    return _decided(toxicity.toxicity_scores(docs, model), fold("doc_id", 3) == 1, MIN_TOXICITY)


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> passage_quality.MilModel:
    """Quality model learnt from all label folds but fold 0 of 5."""
    settings = passage_quality.MilSettings()
    labels = _table(spark, data_dir, "labels")
    sample, shift = labelled_sample(docs, labels, "quality", fold("doc_id", 5) != 0, settings.max_rows)
    model = fit_on_sample(sample, lambda texts, y: passage_quality.fit_mil(texts, y, settings))
    return dataclasses.replace(model, bo=model.bo + shift)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document; the labels of fold 0 of 5 are held out."""
    docs = _table(spark, data_dir, "documents")
    scores = passage_quality.quality_scores(docs, quality_model(spark, docs, data_dir))
    return _decided(scores, fold("doc_id", 5) == 0, MIN_QUALITY)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    judged = quality_rules.apply_rules(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *(f"_rules.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's address."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from indexed shards."""
    shards = token_shards.write_shards(
        _table(spark, data_dir, "documents"), new_folder(spark, "token-shards"), _vocabulary("byte_bpe_50k.json"), 0)
    return token_shards.read_shards(shards).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Place of every document piece in training sequences of `SEQUENCE_LENGTH` token ids."""
    folder = new_folder(spark, "pieces")
    packing.cut_pieces(docs, _vocabulary("byte_bpe_50k.json"), 2, SEQUENCE_LENGTH).write.option(
        "compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.assign_sequences(pieces, SEQUENCE_LENGTH).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of `documents` in packed training sequences."""
    return pack_documents(spark, _table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, and whether it is the one to keep."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), new_folder(spark, "near-dedup"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all other vectors."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return kd_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5, new_folder(spark, "kd-search"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text decoded from them."""
    documents = _table(spark, data_dir, "documents")
    return byte_pairs.round_trip(documents, _vocabulary("byte_bpe_multi_50k.tiktoken")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = _table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, ["doc_id"], new_folder(spark, "personal-data"))
    fixed = F.filter("_spans", lambda s: s["kind"] != "term")

    def count(kind: str) -> Column:
        return F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS),
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("_spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, compared with each other and the next document's."""
    folder = new_folder(spark, "fingerprints")
    edited = simhash.edit_documents(_table(spark, data_dir, "documents"), f"{folder}/order")
    keys = ["key", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias(
        "edited_sha256"), F.xxhash64("text").alias("same")]
    both = edited.select(*keys, F.inline(F.array(
        F.struct(F.lit(False).alias("is_edited"), "text"), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))))
    names = ["key", "next_id", "n_chars", "edited_sha256", "same"]
    simhash.fingerprints(both, [*names, "is_edited"]).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    of = {kind: [F.max(F.when(F.col("is_edited") == kind, F.col(half))).alias(("edited_" if kind else "") + half) for half in ("hi", "lo")]
          for kind in (False, True)}
    # A row for each row of the table: repeated documents were counted as one.
    docs = prints.groupBy(*names).agg(*of[False], *of[True], F.max("rows").alias("rows")).withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    following = prints.filter("not is_edited").groupBy(F.col("key.doc_id").alias("next_id")).agg(F.min(F.struct("hi", "lo")).alias("next")).select(
        "next_id", F.col("next.hi").alias("next_hi"), F.col("next.lo").alias("next_lo"))
    within = simhash.count_within(docs.select("hi", "lo"))
    own = ("hi", "lo")
    return docs.join(following, "next_id", "left").join(within, ["hi", "lo"]).select(
        "key.doc_id", "n_chars", "edited_sha256", simhash.as_text("hi", "lo").alias("fingerprint"),
        simhash.as_text("edited_hi", "edited_lo").alias("edited_fingerprint"),
        simhash.likeness(own, ("edited_hi", "edited_lo")).alias("near_edited"),
        simhash.likeness(own, ("next_hi", "next_lo")).alias("near_next"), F.col("near").alias("n_near"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document against the manifest's root; every third document comes back changed.

    The change lower-cases the letters A to Z, so only texts with capitals must fail.
    """
    docs = _table(spark, data_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(fold("doc_id", 3) == 0, merkle.leaf_digest(text=lowered))
    manifest = merkle.build_manifest(docs.select(*merkle.FIELDS, changed.alias("changed")), new_folder(spark, "manifest"), ("changed",))
    return merkle.prove(manifest, manifest.leaves, F.coalesce("own.changed", "leaf")).drop("changed")


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"), new_folder(spark, "collocations"))
