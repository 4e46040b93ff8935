"""Gapless row numbers in a given order, without bringing all rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IN_PART = (1 << 33) - 1  # the lower bits of a monotonically increasing id count rows inside a partition


def number_rows(rows: DataFrame, order: list, folder: str) -> DataFrame:
    """`rows` with `position`, counted from 0 in ascending `order`; nulls come first.

    Rows are sorted in ranges and written below `folder`, so a lost executor cannot renumber them.
    Only one row for each range meets in a single task.
    """
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_at", F.monotonically_increasing_id()).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder).withColumn("_part", F.shiftright("_at", 33))
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    starts = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    return placed.join(starts, "_part").select(
        *rows.columns, (F.col("_at").bitwiseAND(F.lit(IN_PART)) + F.col("_start")).alias("position"))
