"""File-system questions the jobs ask on the driver, answered by Hadoop's FileSystem.

Paths may be local, HDFS or object-store URIs; `os.path` only understands the first, so every
check goes through the same Hadoop file system Spark itself reads and writes with.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when `path` exists and is a directory."""
    fs, p = _resolve(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _resolve(spark, path)
    return fs.exists(p)


def qualified(spark: SparkSession, path: str) -> str:
    """`path` with its scheme and full folder, the same from every working directory."""
    fs, p = _resolve(spark, path)
    return fs.makeQualified(p).toString()


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the directories directly under `path`; empty when `path` does not exist."""
    fs, p = _resolve(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int, int] | None:
    """(bytes, files, folders, modification time) of everything under `path`, or None when it does
    not exist. Computed by Hadoop's content summary in the JVM, so it costs the same few calls from
    Python however many files the table holds; adding, removing or rewriting a file changes it."""
    fs, p = _resolve(spark, path)
    if not fs.exists(p):
        return None
    summary = fs.getContentSummary(p)
    return summary.getLength(), summary.getFileCount(), summary.getDirectoryCount(), fs.getFileStatus(p).getModificationTime()
