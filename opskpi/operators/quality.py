"""Data-quality views of the raw feeds, and validation of stock events on load.

These size the known defects that shape the KPIs: retried deliveries repeating stock events,
events reaching the feed late, SKU codes carrying two ids or names, and so on. Each is one
aggregate over the feed, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.config import DEFAULT, KpiConfig
from opskpi.functions.weeks import business_week, utc_date_of_ms
from opskpi.operators.revenue import in_scope_lines
from opskpi.operators.waste import stock_waste_rows
from opskpi.sources.schemas import SCHEMAS

DAY_MS = 86_400_000

# Columns a stock event needs to be dated and attributed, checked in this order.
STOCK_VALID_COLUMNS = ("site_code", "sku_code", "event_class", "qty", "event_ms")


def late_stock_events(stock_events: DataFrame) -> DataFrame:
    """Events per stored site code and event week, those arriving over a day late, and the worst delay."""
    rows = stock_events.where(F.col("event_ms").isNotNull())
    delay = F.col("received_ms") - F.col("event_ms")
    return rows.groupBy("site_code", business_week(utc_date_of_ms("event_ms")).alias("week")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(delay > DAY_MS, 1)).alias("late_events"),
        F.max(delay).alias("max_delay_ms"),
    )


def repeated_stock_events(stock_events: DataFrame) -> DataFrame:
    """Per stored site code: distinct events, events repeated at least once, and extra copies."""
    cols = [f.name for f in SCHEMAS["stock_events"].fields]
    copies = stock_events.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_n") >= 2, 1)).alias("repeated_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("extra_copies"),
    )


def sku_code_conflicts(skus: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Home-market SKU codes with more than one id or more than one (exact) name."""
    return (
        skus.where(F.col("market") == cfg.market)
        .groupBy("sku_code")
        .agg(F.count_distinct("sku_id").alias("ids"), F.count_distinct("sku_name").alias("names"))
        .where((F.col("ids") > 1) | (F.col("names") > 1))
    )


def first_invalid_column(columns: tuple[str, ...] = STOCK_VALID_COLUMNS):
    """Name of the first null column among `columns`, or null when the row is valid."""
    chain = None
    for c in columns:
        chain = F.when(F.col(c).isNull(), F.lit(c)) if chain is None else chain.when(F.col(c).isNull(), F.lit(c))
    return chain


def validated_stock_events(stock_events: DataFrame) -> DataFrame:
    """Stock events with event day, business week and the failing column (null when valid)."""
    day = utc_date_of_ms("event_ms")
    return stock_events.select(
        *[f.name for f in SCHEMAS["stock_events"].fields],
        day.alias("event_date"),
        business_week(day).alias("week"),
        first_invalid_column().alias("invalid_column"),
    )


def approx_distinct(col: Column, lg_config_k: int) -> Column:
    """Estimated distinct non-null values of `col` from an HLL sketch with 2**lg_config_k slots.

    Small sets are counted almost exactly (the sketch keeps individual hashes until it fills),
    large ones within about 1.04 / sqrt(2**lg_config_k); sketches of different weeks can be
    merged later with `hll_union_agg` instead of re-reading the rows.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def approx_country_boxes(shipments: DataFrame, cfg: KpiConfig = DEFAULT, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct boxes and meal boxes per week and delivery country."""
    lines = in_scope_lines(shipments, cfg, countries=False)
    return lines.groupBy("week", "country").agg(
        approx_distinct(F.col("box_id"), lg_config_k).alias("boxes"),
        approx_distinct(F.when(F.col("is_mealbox"), F.col("box_id")), lg_config_k).alias("meal_boxes"),
    )


def approx_wasted_skus(stock_events: DataFrame, cfg: KpiConfig = DEFAULT, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct wasted SKU codes per site code and week of the stock waste.

    Sketched straight from the waste events: only one small sketch per task and group is shuffled.
    """
    rows = stock_waste_rows(stock_events, cfg)
    return rows.groupBy(F.upper("site_code").alias("site_code"), "week").agg(
        approx_distinct(F.col("sku_code"), lg_config_k).alias("skus"))
