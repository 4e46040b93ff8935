"""Result tables kept current by streaming jobs.

A streaming aggregation in update mode emits, per micro-batch, the new full value of every group
that changed. `UpdateLog` writes each micro-batch's rows under its own `batch_id=<n>` folder,
replacing that folder if the batch is replayed after a failure, so every batch lands exactly
once. The current table is the latest row per key across batches, read with a grouped `max`
over (batch_id, values), which aggregates partially before its shuffle.

A log that only grows would make every read slower, so every `snapshot_every` batches the
current table is written once more as a snapshot (`<log>_snapshots/upto=<n>`). Readers start
from the newest complete snapshot (one whose `_SUCCESS` marker exists) and read only the batch
folders after it; partition pruning on `batch_id` keeps the older folders out of the scan. A
snapshot that fails half-way has no marker and is ignored, and the batch folders it summarises
are still there, so a failure at any point leaves the table readable and correct.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.sources.files import child_dirs, exists

SNAPSHOT_EVERY = 20
FILES_PER_FOLDER = 4


class UpdateLog:
    """Append-only log of per-batch updates under `path`, readable as the latest row per key."""

    def __init__(self, path: str, keys: list[str], schema: T.StructType, partition_by: str | None = None,
                 snapshot_every: int | None = None):
        """`schema` is the table's (keys and values). `partition_by` (one of the keys) also splits
        each batch's folder and each snapshot by that column, so a reader that filters on it lists
        and reads only the matching folders. `snapshot_every` defaults to `SNAPSHOT_EVERY`; 0 turns
        snapshots off."""
        self.path = path
        self.keys = keys
        self.schema = schema
        self.partition_by = partition_by
        self.snapshot_every = SNAPSHOT_EVERY if snapshot_every is None else snapshot_every
        self.snapshot_root = path.rstrip("/") + "_snapshots"

    def _write(self, df: DataFrame, path: str) -> None:
        if self.partition_by:
            # Rows of a folder meet in a few tasks, so a folder gets a few files, not one per task.
            df = df.repartition(self.partition_by, F.pmod(F.xxhash64(*self.keys), F.lit(FILES_PER_FOLDER)))
        writer = df.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(path)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's updated groups; a replay of the same batch overwrites itself."""
        self._write(batch, os.path.join(self.path, f"batch_id={batch_id}"))
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            self.snapshot(batch.sparkSession, batch_id)

    def snapshot(self, spark: SparkSession, upto: int) -> None:
        """Write the current table as of batch `upto`, built from the previous snapshot onwards."""
        self._write(self._current(spark, upto=upto), os.path.join(self.snapshot_root, f"upto={upto}"))

    def newest_snapshot(self, spark: SparkSession, below: int | None = None) -> int | None:
        """Batch id of the newest complete snapshot (under `below`, when given), or None."""
        done = []
        for name in child_dirs(spark, self.snapshot_root):
            if not name.startswith("upto="):
                continue
            n = int(name.removeprefix("upto="))
            if (below is None or n < below) and exists(spark, os.path.join(self.snapshot_root, name, "_SUCCESS")):
                done.append(n)
        return max(done, default=None)

    def _current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        logged = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        if not exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        log = spark.read.schema(logged).parquet(self.path)
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        base = self.newest_snapshot(spark, below=upto)
        if base is not None:
            start = spark.read.schema(self.schema).parquet(os.path.join(self.snapshot_root, f"upto={base}"))
            start = start.withColumn("batch_id", F.lit(base).cast("long"))
            log = log.where(F.col("batch_id") > base).unionByName(start)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = F.max(F.struct(F.col("batch_id"), *[F.col(v) for v in values])).alias("_latest")
        current = log.groupBy(*self.keys).agg(latest).select(
            *self.keys, *[F.col(f"_latest.{v}").alias(v) for v in values]
        )
        return current.select(*self.schema.fieldNames())

    def read_latest(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Value of every key from the newest batch that updated it, of all batches or those up to `upto`."""
        return self._current(spark, upto)


class WeekTable:
    """Table whose weeks are replaced whole by numbered writes.

    Each write says which weeks it covers, and a week's rows are those of the highest number that
    covers it, so rows that a newer write no longer has vanish from the table as well. The covered
    weeks are written after the rows: until they land, readers keep the weeks' previous rows, and a
    write repeated under its number replaces itself. A note (of the inputs' state) goes with each week.
    """

    def __init__(self, path: str, schema: T.StructType):
        self.path = os.path.join(path, "rows")
        self.covered = os.path.join(path, "covered")
        self.schema = schema

    def write(self, rows: DataFrame, weeks: list[str], number: int, note: str) -> None:
        """Replace `weeks` by `rows`, which hold no other weeks."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(os.path.join(self.path, f"number={number}"))
        rows.sparkSession.createDataFrame([(w, note) for w in weeks], "week string, note string").write.mode(
            "overwrite").parquet(os.path.join(self.covered, f"number={number}"))

    def last_number(self, spark: SparkSession) -> int | None:
        """Highest number of a complete write, or None."""
        names = [n for n in child_dirs(spark, self.covered) if exists(spark, os.path.join(self.covered, n, "_SUCCESS"))]
        return max((int(n.removeprefix("number=")) for n in names), default=None)

    def weeks(self, spark: SparkSession) -> DataFrame:
        """(week, number, note) of the write that each week's rows come from."""
        done = spark.read.schema("week string, note string, number long").parquet(self.covered)
        return done.groupBy("week").agg(F.max(F.struct("number", "note")).alias("_last")).select("week", "_last.*")

    def read(self, spark: SparkSession) -> DataFrame:
        """Current rows of all weeks."""
        if self.last_number(spark) is None:
            return spark.createDataFrame([], self.schema)
        logged = T.StructType([*self.schema.fields, T.StructField("number", T.LongType())])
        rows = spark.read.schema(logged).parquet(self.path)
        return rows.join(self.weeks(spark).drop("note"), ["week", "number"]).select(*self.schema.fieldNames())
