"""Writing report tables as versions: compute, write a new version, read the newest one back.

A published report lives at `<spark.checkpoint.dir>/opskpi/<report>-v<n>/<input digest>/table`
unless a path is given. Each run writes the whole result as a new `version=<k>` folder beside the
earlier ones and never touches them, so a run that fails half-way leaves the previous result
readable. A version counts once Spark's `_SUCCESS` marker is in its folder; `read_published`
returns the newest such version. Older versions stay until a retention job of the owner's
choosing removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.config import DEFAULT, KpiConfig
from opskpi.operators import metrics, recruiting
from opskpi.session import job_folder
from opskpi.sources import Tables
from opskpi.sources.files import child_dirs, exists


def _versions(spark: SparkSession, path: str) -> list[int]:
    names = [n for n in child_dirs(spark, path) if n.startswith("version=")]
    return [int(n.removeprefix("version=")) for n in names]


def newest_version(spark: SparkSession, path: str) -> int | None:
    """Newest complete version of the table at `path`, or None when none is complete."""
    done = [v for v in _versions(spark, path) if exists(spark, os.path.join(path, f"version={v}", "_SUCCESS"))]
    return max(done, default=None)


def write_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write `df` as the next version of the table at `path`; returns that version's folder.

    The number follows every version folder present, finished or not, and the write refuses an
    existing folder, so no run ever writes into another run's folder.
    """
    target = os.path.join(path, f"version={max(_versions(spark, path), default=0) + 1}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at `path`."""
    version = newest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of a table under {path}")
    return spark.read.parquet(os.path.join(path, f"version={version}"))


# Layout version of the published folders (2: one `version=<k>` folder per run).
LAYOUT_VERSION = 2


def _target(spark: SparkSession, report: str, data_dir: str, path: str | None) -> str:
    return path or os.path.join(job_folder(spark, report, data_dir, LAYOUT_VERSION), "table")


def publish_metric_trend(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT,
                         path: str | None = None) -> DataFrame:
    """Write the chart series as a new table version and return it, ordered for charts."""
    target = _target(spark, "metric_trend", data_dir, path)
    write_table(spark, metrics.metric_trend(Tables(spark, data_dir).metric_facts, cfg), target)
    return read_published(spark, target).orderBy("site", "metric", "week")


def publish_vacancy_report(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT,
                           path: str | None = None) -> DataFrame:
    """Write the vacancy table as a new version and return it, newest week first."""
    target = _target(spark, "vacancy_report", data_dir, path)
    write_table(spark, recruiting.vacancy_report(Tables(spark, data_dir).openings, cfg), target)
    return read_published(spark, target).orderBy(F.col("week").desc(), F.col("site"))
