"""Revenue of shipped boxes per packing site, and finance's pick-and-pack cost per box.

Shipment lines are matched to box sequencing records on the parent box; the records say which
site packed the box. Lines without a parent can never match; their null keys are salted so they
spread over many shuffle tasks instead of piling into one. Repeated sequencing rows multiply a
line's value, and a parent tracked under two codes yields a row at each, as the revenue figures
have always done.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.config import DEFAULT, KpiConfig
from opskpi.functions.aggregates import ratio_of_sums, null_spread_join
from opskpi.functions.rules import canonical_site_code, cost_site, cost_site_matched
from opskpi.functions.weeks import business_week_py


def revenue_weeks(cfg: KpiConfig = DEFAULT) -> tuple[str, str]:
    """First and last week of the revenue window: weeks of the lookback start and of as_of."""
    return business_week_py(cfg.lookback_start), business_week_py(cfg.as_of)


def in_scope_lines(shipments: DataFrame, cfg: KpiConfig = DEFAULT, countries: bool = True) -> DataFrame:
    """Shipment lines of the revenue window (and, by default, of the in-scope countries)."""
    first, last = revenue_weeks(cfg)
    cond = F.col("week").between(first, last)
    if countries:
        cond = cond & F.col("country").isin(*cfg.countries)
    return shipments.where(cond)


def _mealbox() -> Column:
    return F.when(F.col("is_mealbox"), 1).otherwise(0).alias("mealbox")


def _values() -> list[Column]:
    return [F.sum("retail_price").alias("retail_value"),
            F.sum(F.col("retail_price") + F.col("shipping_fee")).alias("retail_value_incl_shipping")]


def box_revenue(shipments: DataFrame, box_tracking: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Retail value with and without shipping per (week, box, meal-box flag, tracked site code)."""
    lines = in_scope_lines(shipments, cfg).select(
        "week", "box_id", "parent_box_id", _mealbox(), "retail_price", "shipping_fee")
    tracked = box_tracking.select("parent_box_id", "site_code")
    joined = null_spread_join(lines, tracked, "parent_box_id", ["box_id"])
    return joined.groupBy("week", "box_id", "mealbox", "site_code").agg(*_values())


def shipped_boxes(shipments: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Retail value per (week, box, meal-box flag, parent box), before any sequencing record is looked up."""
    return in_scope_lines(shipments, cfg).groupBy("week", "box_id", _mealbox(), "parent_box_id").agg(*_values())


def tracked_boxes(shipped: DataFrame, box_tracking: DataFrame) -> DataFrame:
    """As `box_revenue`, from the sums of `shipped_boxes`."""
    tracked = box_tracking.select("parent_box_id", "site_code")
    joined = null_spread_join(shipped, tracked, "parent_box_id", ["box_id"])
    return joined.groupBy("week", "box_id", "mealbox", "site_code").agg(
        *[F.sum(v).alias(v) for v in ("retail_value", "retail_value_incl_shipping")])


def site_revenue(boxes: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Meal boxes and revenue per week and packing site, aliases resolved, untracked to the default."""
    return boxes.groupBy("week", canonical_site_code("site_code", cfg).alias("site_code")).agg(
        F.sum("mealbox").cast("long").alias("boxes"),
        F.sum("retail_value").cast("decimal(38,2)").alias("revenue"),
        F.sum("retail_value_incl_shipping").cast("decimal(38,2)").alias("revenue_incl_shipping"),
    )


def revenue_by_country(shipments: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Distinct boxes, distinct meal boxes and retail revenue per week and delivery country.

    Lines are first gathered per box, so boxes are then counted as plain rows.
    """
    lines = in_scope_lines(shipments, cfg, countries=False)
    boxes = lines.groupBy("week", "country", "box_id").agg(
        F.max(F.coalesce("is_mealbox", F.lit(False))).alias("_meal"), F.sum("retail_price").alias("_revenue"))
    return boxes.groupBy("week", "country").agg(
        F.count("box_id").alias("boxes"),
        F.count(F.when(F.col("_meal"), F.col("box_id"))).alias("meal_boxes"),
        F.sum("_revenue").cast("decimal(28,2)").alias("revenue"),
    )


def untracked_boxes(shipments: DataFrame, box_tracking: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Boxes per week none of whose lines has a parent known to the sequencing records.

    One pass over the lines: each box gathers whether any line is tracked and its few distinct
    (week, meal-box) pairs, so the untracked boxes need no second read of the shipments.
    """
    lines = in_scope_lines(shipments, cfg).select("week", "box_id", "parent_box_id", "is_mealbox")
    parents = box_tracking.where(F.col("site_code").isNotNull()).select("parent_box_id").distinct().withColumn("_tracked", F.lit(1))
    flagged = null_spread_join(lines, parents, "parent_box_id", ["box_id"])
    pair = F.struct(F.col("week"), F.coalesce(F.col("is_mealbox"), F.lit(False)).alias("meal"))
    boxes = flagged.groupBy("box_id").agg(F.max("_tracked").alias("_tracked"), F.collect_set(pair).alias("_weeks"))
    untracked = boxes.where(F.col("_tracked").isNull()).select("box_id", F.explode("_weeks").alias("_w"))
    return untracked.groupBy(F.col("_w.week").alias("week")).agg(
        F.count_distinct("box_id").alias("boxes"),
        F.count_distinct(F.when(F.col("_w.meal"), F.col("box_id"))).alias("meal_boxes"),
    )


def multi_tracked_parents(box_tracking: DataFrame) -> DataFrame:
    """Parent boxes with two or more sequencing records, and their distinct stored site codes."""
    return (
        box_tracking.groupBy("parent_box_id")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("site_code").alias("site_codes"))
        .where(F.col("records") >= 2)
    )


def cost_sites(pack_costs: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Mapped site of every distinct (country_group, country, site_raw) of the cost rows."""
    keys = pack_costs.select("country_group", "country", "site_raw").distinct()
    return keys.withColumn("site", cost_site("country_group", "country", "site_raw", cfg))


def site_cost_rows(pack_costs: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Finance cost rows that count towards the cost per box: mapped site, week, cost and boxes.

    Exclusions test the raw site before mapping, so an excluded name can come back through a rule.
    """
    kept = pack_costs.where(
        (F.col("cluster") == cfg.cost_cluster)
        & (F.col("week") >= cfg.cost_floor_week)
        & ~F.col("site_raw").isin(*cfg.excluded_cost_sites)
    )
    return kept.select(cost_site("country_group", "country", "site_raw", cfg).alias("site"), "week", "cost", "boxes")


def cost_per_box(pack_costs: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Pick-and-pack cost per box (a ratio of sums) per mapped site and week."""
    return site_cost_rows(pack_costs, cfg).groupBy("site", "week").agg(
        ratio_of_sums(F.sum("cost"), F.sum("boxes")).alias("pack_cost_per_box")
    )


def unmapped_cost_sites(pack_costs: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Cost rows of the cluster that no rule recognises, so the raw site passes through."""
    rows = pack_costs.where(
        (F.col("cluster") == cfg.cost_cluster) & ~cost_site_matched("country_group", "country", "site_raw", cfg)
    )
    return rows.groupBy("country_group", "country", "site_raw").agg(
        F.count(F.lit(1)).alias("cost_rows"), F.sum("boxes").alias("boxes")
    )
