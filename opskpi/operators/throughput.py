"""Line throughput and product complexity.

Throughput: minute-level box counts per line area are summed per site, day and hour, then
averaged per week over the hours that have rows (so a figure called "per minute" in the old
dashboards is really mean boxes per producing hour, all line areas added up).

Complexity: the sequencing records list each parent box's meals (space-separated) and add-ons
(hyphen-separated). Tokens are exploded in place and counted per week in one pass over the
records, so no token row is ever paired with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opskpi.config import DEFAULT, KpiConfig


def _report_year_minutes(line_minutes: DataFrame, cfg: KpiConfig) -> DataFrame:
    # Wall-clock bounds as timestamp_ntz literals, so the range reaches the scan unchanged.
    start = F.lit(f"{cfg.report_year}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{cfg.report_year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    return line_minutes.where(
        (F.col("minute_at") >= start) & (F.col("minute_at") < end)
        & ~F.hour("minute_at").isin(*cfg.off_hours)
    )


def hourly_throughput(line_minutes: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Boxes per site, date, week and hour of the report year over all line areas, day hours only."""
    rows = _report_year_minutes(line_minutes, cfg)
    return rows.groupBy(
        "site", F.to_date("minute_at").alias("date"), "week", F.hour("minute_at").alias("hour")
    ).agg(F.sum("boxes").alias("boxes"))


def boxes_per_hour(hourly: DataFrame, cfg: KpiConfig = DEFAULT, site: str | None = None) -> DataFrame:
    """Mean hourly boxes per site and week from the report year's first week (one site or all)."""
    rows = hourly.where(F.col("week") >= cfg.report_first_week)
    if site is not None:
        rows = rows.where(F.col("site") == site)
    return rows.groupBy("site", "week").agg(F.avg("boxes").alias("boxes_per_hour"))


def weekly_throughput(hourly: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site A's mean boxes per producing hour for each week of the report year."""
    return boxes_per_hour(hourly, cfg, cfg.site_a.name)


def reported_throughput(summary: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site B's weekly throughput figure as its own system publishes it, each delivery a row."""
    return summary.where((F.col("site") == cfg.site_b.name) & (F.col("week") >= cfg.report_first_week)).select(
        "site", "week", F.col("throughput").alias("reported_throughput"))


def line_area_throughput(line_minutes: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Mean hourly boxes per site, week and line area in the report year."""
    rows = _report_year_minutes(line_minutes, cfg).where(F.col("line_area").isNotNull())
    hourly = rows.groupBy(
        "site", "line_area", "week", F.to_date("minute_at").alias("date"), F.hour("minute_at").alias("hour")
    ).agg(F.sum("boxes").alias("boxes"))
    return hourly.groupBy("site", "week", "line_area").agg(F.avg("boxes").alias("boxes_per_hour"))


def peak_throughput_hours(hourly: DataFrame, top: int = 3) -> DataFrame:
    """The `top` busiest hours per site and week; ties go to the earlier date, then hour."""
    order = Window.partitionBy("site", "week").orderBy(F.col("boxes").desc(), "date", "hour")
    return (
        hourly.where(F.col("boxes").isNotNull())
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("site", "week", "rank", "date", "hour", "boxes")
    )


def _site_a_records(box_tracking: DataFrame, cfg: KpiConfig) -> DataFrame:
    return box_tracking.where((F.col("site_code") == cfg.site_a.code) & (F.col("week") >= cfg.report_first_week))


def core_recipe_tokens(box_tracking: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site A's meals, one trimmed token per row (empty tokens kept), with week, bag size and lane."""
    rows = _site_a_records(box_tracking, cfg)
    return rows.select("week", "bag_size", F.explode(F.split("meals", " ")).alias("_t"), "lane").select(
        "week", "bag_size", F.trim("_t").alias("recipe"), "lane"
    )


def meal_pairs(box_tracking: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Pairs of different meals that share boxes of site A in a week, and their share of those boxes.

    The distinct meals of a box are gathered in one sorted list, and its pairs come from the list
    itself, so no table is joined with itself. A meal paired with itself counts the boxes that hold
    it. `share` is the boxes with both meals over those with either.
    """
    boxes = _site_a_records(box_tracking, cfg).groupBy("week", "parent_box_id").agg(F.collect_set("meals").alias("_texts"))
    tokens = F.flatten(F.transform("_texts", lambda text: F.transform(F.split(text, " "), lambda t: F.trim(t))))
    listed = boxes.select("week", F.sort_array(F.array_remove(F.array_distinct(tokens), "")).alias("_meals"))
    pairs = F.flatten(F.transform("_meals", lambda a, i: F.transform(
        F.slice("_meals", i + 1, F.size("_meals")), lambda b: F.struct(a.alias("meal_a"), b.alias("meal_b")))))
    counts = listed.select("week", F.inline(pairs)).groupBy("week", "meal_a", "meal_b").agg(F.count("*").alias("boxes"))
    single = counts.where(F.col("meal_a") == F.col("meal_b"))
    with_a = single.select("week", "meal_a", F.col("boxes").alias("_a"))
    with_b = single.select("week", "meal_b", F.col("boxes").alias("_b"))
    both = counts.where(F.col("meal_a") != F.col("meal_b")).join(with_a, ["week", "meal_a"]).join(with_b, ["week", "meal_b"])
    return both.select("week", "meal_a", "meal_b", "boxes", (
        F.col("boxes") / (F.col("_a") + F.col("_b") - F.col("boxes"))).alias("share"))


def addon_tokens(box_tracking: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site A's add-ons, one trimmed token per row (empty tokens kept), with week."""
    rows = _site_a_records(box_tracking, cfg)
    return rows.select("week", F.explode(F.split("addons", "-")).alias("_t")).select(
        "week", F.trim("_t").alias("addon")
    )


def addon_classes(tokens: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Each week's distinct add-ons, sorted by length into meal-kit add-ons and market items."""
    distinct = tokens.select("week", "addon").distinct()
    length = F.length("addon")
    return distinct.select(
        "week", "addon",
        F.when(length == cfg.mealkit_addon_length, F.col("addon")).alias("mealkit_addon"),
        F.when(length == cfg.market_addon_length, F.col("addon")).alias("market_addon"),
    )


def routes_and_complexity(box_tracking: DataFrame, cfg: KpiConfig = DEFAULT,
                          approximate: int | None = None) -> DataFrame:
    """Site A's weekly routes (distinct lanes) and complexity (recipe variants plus add-on classes).

    Counts the same tokens as `core_recipe_tokens` and `addon_classes`, in one scan of the
    sequencing records: each record is exploded once into tagged values (its lane, its recipe
    variants, its meal-kit and market add-ons), the (week, tag, value) triples are deduplicated
    with a map-side partial aggregate, and the survivors are counted per week and tag. A recipe
    variant is bag size and recipe joined without a separator. A record's lane counts only if it
    lists meals, and weeks whose records list add-ons but no meals get no row.

    With `approximate` (an HLL sketch size, log2 of its slots), every distinct count is a sketch
    estimate instead and the deduplicating shuffle is skipped, for cheap refreshes over long
    histories.
    """
    item = "struct<kind:string,value:string>"
    none = F.array().cast(f"array<{item}>")

    def tagged(kind, values):
        return F.coalesce(
            F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value"))), none)

    meals = F.split("meals", " ")
    # A one-argument lambda: given `F.trim` itself, `transform` would pass the element's index
    # as trim's optional second argument.
    addons = F.transform(F.split("addons", "-"), lambda a: F.trim(a))
    items = F.concat(
        # One marker per record with meals: the week has recipe tokens, and the lane is a route.
        F.when(meals.isNotNull(), F.array(
            F.struct(F.lit("meals").alias("kind"), F.lit("").alias("value")),
            F.struct(F.lit("route").alias("kind"), F.col("lane").alias("value")),
        )).otherwise(none),
        tagged("variant", F.transform(meals, lambda t: F.concat(F.col("bag_size"), F.trim(t)))),
        tagged("mealkit", F.filter(addons, lambda a: F.length(a) == cfg.mealkit_addon_length)),
        tagged("market", F.filter(addons, lambda a: F.length(a) == cfg.market_addon_length)),
    )
    values = (
        _site_a_records(box_tracking, cfg)
        .select("week", F.inline(items))
        .where(F.col("value").isNotNull())
    )

    def of(kind):
        return F.when(F.col("kind") == kind, F.col("value"))

    if approximate is None:
        distinct = values.distinct()
        counts = distinct.groupBy("week").agg(
            F.count(of("meals")).alias("_meals"), F.count(of("route")).alias("routes"),
            F.count(of("variant")).alias("_variants"), F.count(of("mealkit")).alias("_mealkit"),
            F.count(of("market")).alias("_market"),
        )
    else:
        def estimate(kind):
            return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(of(kind), approximate)), F.lit(0))

        counts = values.groupBy("week").agg(
            F.count(of("meals")).alias("_meals"), estimate("route").alias("routes"),
            estimate("variant").alias("_variants"), estimate("mealkit").alias("_mealkit"),
            estimate("market").alias("_market"),
        )
    complexity = F.col("_variants") + F.col("_mealkit") + F.col("_market")
    return counts.where(F.col("_meals") > 0).select(
        F.lit(cfg.site_a.name).alias("site"), "week", F.col("routes").cast("long").alias("routes"),
        complexity.cast("long").alias("product_complexity"),
    )


def line_stops(line_minutes: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Spans of at least `stop_minutes` without output between a line area's first and last of a day.

    Times are made distinct first, so a window holds at most the minutes of one day.
    """
    producing = _report_year_minutes(line_minutes, cfg).where(F.col("line_area").isNotNull() & (F.col("boxes") > 0))
    times = producing.select("site", "line_area", "minute_at").distinct()
    day = Window.partitionBy("site", "line_area", F.to_date("minute_at")).orderBy("minute_at")
    spans = times.withColumn("resumed_at", F.lead("minute_at").over(day))
    idle = F.expr("timestampdiff(MINUTE, minute_at, resumed_at)")
    return spans.where(idle >= cfg.stop_minutes).select(
        "site", "line_area", F.col("minute_at").alias("stopped_at"), "resumed_at", idle.alias("idle_minutes"))
