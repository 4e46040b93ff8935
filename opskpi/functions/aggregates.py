"""Aggregate building blocks shared by the operators.

The two ratio forms of the metric store differ once a group has two rows, so both are explicit:
`sum_of_ratios` divides each row and adds the results, `ratio_of_sums` adds first and divides
once. Division never raises: an undefined ratio (null part, zero divisor) is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when either is null or the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sum_of_ratios(picked: Column, numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """Sum over picked rows of scale * numerator / denominator; undefined ratios add nothing."""
    ratio = safe_ratio(numerator, denominator)
    if scale != 1.0:
        ratio = F.lit(scale) * ratio
    return F.sum(F.when(picked, ratio))


def ratio_of_sums(numerator_sum: Column, denominator_sum: Column) -> Column:
    """Divide two aggregated sums; null when either is null or the divisor is zero."""
    return safe_ratio(numerator_sum, denominator_sum)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], value: str) -> DataFrame:
    """Value of the greatest row per key under the ordering `order` (compared left to right).

    Written as a `max` over a struct instead of a ranked window, so it aggregates partially on
    every partition before the shuffle and a key holding a large share of the rows never lands
    whole in one task.
    """
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.col(value).alias("_v"))
    return df.groupBy(*keys).agg(F.max(ranked).alias("_best")).select(*keys, F.col("_best._v").alias(value))


def null_spread_join(left: DataFrame, right: DataFrame, key: str, spread: list[str], buckets: int = 1024) -> DataFrame:
    """Left join on one key whose null keys are scattered over many tasks instead of one.

    A null key never matches, yet a hash shuffle sends every null-keyed row to the same task.
    The join runs on (key, salt): matching rows carry salt 0 on both sides, and left rows with a
    null key get a salt from hashing `spread`, so they spread over `buckets` partitions. The
    input is read once; nothing is split into separate branches.
    """
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*spread), F.lit(buckets)) + 1).otherwise(F.lit(0))
    salted_left = left.withColumn("_salt", salt.cast("long"))
    salted_right = right.withColumn("_salt", F.lit(0).cast("long"))
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")
