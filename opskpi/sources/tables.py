"""Binding source tables: one Parquet dataset per table under a data folder.

`read_table` applies the declared schema and checks that the stored data carries every required
column with a type that casts safely, so a missing or renamed column fails at bind time rather
than producing a silent column of nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.sources.files import fingerprint
from opskpi.sources.schemas import REQUIRED, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a required column or stores it with an unusable type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a table: `<dir>/<name>.parquet` (a file or a folder of part files)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType) and isinstance(stored, integral):
        return True
    if isinstance(declared, T.IntegerType) and isinstance(stored, integral[:3]):
        return True
    if isinstance(declared, T.DoubleType) and isinstance(stored, (T.FloatType, *integral)):
        return True
    if isinstance(declared, (T.TimestampNTZType, T.TimestampType)) and isinstance(
        stored, (T.TimestampNTZType, T.TimestampType)
    ):
        return isinstance(stored, type(declared))
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _compatible(stored.elementType, declared.elementType)
    return False


def check_schema(name: str, stored: T.StructType) -> None:
    """Raise SchemaMismatch unless `stored` has every required column of table `name`."""
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    have = {f.name: f.dataType for f in stored.fields}
    missing = [c for c in REQUIRED[name] if c not in have]
    if missing:
        raise SchemaMismatch(f"table {name} lacks required columns {missing}")
    wrong = [
        f"{c}: {have[c].simpleString()} (want {declared[c].simpleString()})"
        for c in declared
        if c in have and not _compatible(have[c], declared[c])
    ]
    if wrong:
        raise SchemaMismatch(f"table {name} has columns of the wrong type: {wrong}")


# Stored schemas already checked, by table, path and fingerprint of its files: a table whose files
# are unchanged is not inferred and checked again, and an added, removed or rewritten file (a new
# fingerprint) checks it afresh.
_CHECKED: dict[tuple[str, str, tuple | None], T.StructType] = {}


def stored_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    """Schema stored in table `name`'s files, checked against the declared one."""
    path = table_path(data_dir, name)
    key = (name, path, fingerprint(spark, path))
    if key not in _CHECKED:
        stored = spark.read.parquet(path).schema
        check_schema(name, stored)
        _CHECKED[key] = stored
    return _CHECKED[key]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir` with its declared schema, after checking the stored one.

    The files are read with their stored schema (so Spark does not infer it again), then columns
    are cast to their declared types (a no-op where they already match) and absent optional ones
    added.
    """
    stored = stored_schema(spark, data_dir, name)
    have = {f.name: f.dataType for f in stored.fields}
    cols = []
    for f in SCHEMAS[name].fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return spark.read.schema(stored).parquet(table_path(data_dir, name)).select(*cols)


class Tables:
    """Lazy accessor for the source tables of one data folder: `Tables(spark, dir).stock_events`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
