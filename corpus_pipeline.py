"""From raw documents to packed training sequences, one stage after the other.

`run` writes what each stage keeps as Parquet in the shared work folder and reads it back for the
next, so a stage that fails or loses executors starts from the last written table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from opskpi.llm import near_dedup, passage_quality, personal_data, quality_rules
from opskpi.llm.queries import MIN_QUALITY, pack_documents, quality_model
from opskpi.llm.shared_files import new_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return passage_quality.keep_good_documents(docs, quality_model(spark, docs, data_dir), MIN_QUALITY)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that break a rule, and documents that lose too much by it."""
    return quality_rules.clean_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_dedup.keep_one_of_each(docs, new_folder(spark, "near-dedup"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Generalise personal data, and terms that reveal it, to their kind."""
    return personal_data.sanitise(docs, new_folder(spark, "personal-data"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_documents(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", clean_lines),
    ("near_dedup", keep_one_of_each),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`; returns the packed pieces."""
    folder = new_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
