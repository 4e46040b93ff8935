"""Files that tasks write to the shared work folder, local path or URI."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from opskpi.session import work_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder for one run below the shared work folder; nothing else ever uses it."""
    return f"{work_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a local path or a URI such as hdfs://host/folder."""
    if ":/" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path
