"""Watching the weekly figures: values out of range, lasting shifts, missing feeds, feeds that disagree.

All of it works on tables that are already aggregated to one row per site and week, so a window or
a group holds one value per week of history at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opskpi.config import DEFAULT, KPI_COLUMNS, KpiConfig
from opskpi.functions.rules import site_name_of_code
from opskpi.functions.weeks import business_week_py, week_index, weeks_between

MEASURES = [c for c in KPI_COLUMNS if not c.endswith("_target")]


def kpi_series(weekly: DataFrame) -> DataFrame:
    """(site, week, measure, value): every known value of the non-target KPIs in weeks with a label."""
    known = weekly.where(F.col("week").isNotNull())
    return known.unpivot(["site", "week"], MEASURES, "measure", "value").where(F.col("value").isNotNull())


def kpi_alerts(weekly: DataFrame, weeks: int = 8, least: int = 4, deviations: float = 3.0) -> DataFrame:
    """Each KPI value beside the mean and deviation of its site's preceding `weeks` calendar weeks.

    A value further from the mean than `deviations` standard deviations is an alert. Values with
    fewer than `least` baseline weeks are left out; the window is a range over week numbers, so a
    missing week is not replaced by an older one.
    """
    before = Window.partitionBy("site", "measure").orderBy("_i").rangeBetween(-weeks, -1)
    judged = kpi_series(weekly).withColumn("_i", week_index("week")).select(
        "site", "week", "measure", "value", F.count("value").over(before).cast("int").alias("baseline_weeks"),
        F.avg("value").over(before).alias("mean"), F.stddev_samp("value").over(before).alias("deviation"),
        F.min("value").over(before).alias("_low"), F.max("value").over(before).alias("_high"))
    reach = F.lit(deviations) * F.col("deviation")
    # A mean of equal values can differ from them in its last digit, so they are compared themselves.
    alert = (
        F.when((F.col("value") == F.col("_low")) & (F.col("value") == F.col("_high")), F.lit("none"))
        .when(F.col("value") > F.col("mean") + reach, F.lit("high"))
        .when(F.col("value") < F.col("mean") - reach, F.lit("low"))
        .otherwise(F.lit("none"))
    )
    return judged.where(F.col("baseline_weeks") >= least).withColumn("alert", alert).drop("_low", "_high")


def _best_cut(values: list[float], shortest: int) -> tuple[float, int]:
    """Greatest score of any cut of `values`, and the cut's place (the earliest of equals)."""
    best = (0.0, 0)
    for p in range(shortest, len(values) - shortest + 1):
        sides = [values[:p], values[p:]]
        means = [side[0] if min(side) == max(side) else sum(side) / len(side) for side in sides]
        spread = sum((v - mean) ** 2 for side, mean in zip(sides, means) for v in side)
        error = (spread / (len(values) - 2) * (1 / p + 1 / (len(values) - p))) ** 0.5
        gap = abs(means[1] - means[0])
        score = gap / error if error > 0 else (float("inf") if gap > 0 else 0.0)
        if score > best[0]:
            best = (score, p)
    return best


def level_parts(values: list[float], threshold: float, shortest: int) -> list[int]:
    """Starts of the stretches of `values` that keep to one level each, in order."""
    def cut(start: int, stop: int) -> Iterator[int]:
        part = values[start:stop]
        if len(part) >= 2 * shortest and min(part) < max(part):
            score, place = _best_cut(part, shortest)
            if score > threshold:
                yield from cut(start, start + place)
                yield start + place
                yield from cut(start + place, stop)

    return [0, *cut(0, len(values))]


def kpi_level_shifts(weekly: DataFrame, threshold: float = 5.0, shortest: int = 4) -> DataFrame:
    """Stretches of weeks in which a site's KPI kept to one level, and the shift from the stretch before.

    A series is cut where the means of both sides differ most for their noise (a two-sample t
    score), if the score passes `threshold`, and each side is then treated likewise. A group holds
    the weeks of one site and KPI.
    """
    def split(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week")
        values, weeks = series["value"].tolist(), series["week"].tolist()
        starts = level_parts(values, threshold, shortest)
        rows, before = [], None
        for start, stop in zip(starts, [*starts[1:], len(values)]):
            level = sum(values[start:stop]) / (stop - start)
            rows.append((series["site"].iloc[0], series["measure"].iloc[0], weeks[start], weeks[stop - 1], stop - start,
                         level, None if before is None else level - before))
            before = level
        return pd.DataFrame(rows, columns=["site", "measure", "from_week", "to_week", "weeks", "level", "shift"])

    return kpi_series(weekly).groupBy("site", "measure").applyInPandas(
        split, "site string, measure string, from_week string, to_week string, weeks int, level double, shift double")


def feed_completeness(feeds: dict[str, DataFrame], cfg: KpiConfig = DEFAULT, usual_weeks: int = 4) -> DataFrame:
    """Rows of every feed in each business week, beside the mean of the `usual_weeks` weeks before.

    `feeds` maps names to tables with a `week` column. A fixed grid of weeks goes into the same
    count with a weight of 0, so weeks without rows appear and every feed is read once.
    """
    labels = weeks_between(cfg.history_first_week, cfg.history_last_week)
    first, *rest = [rows.where(F.col("week").isin(labels)).select(F.lit(name).alias("feed"), "week", F.lit(1).alias("n"))
                    for name, rows in feeds.items()]
    every = first.sparkSession.createDataFrame([(name, week, 0) for name in feeds for week in labels],
                                               "feed string, week string, n int")
    for other in rest:
        every = every.union(other)
    counted = every.union(first).groupBy("feed", "week").agg(F.sum("n").alias("rows"))
    order = Window.partitionBy("feed").orderBy("week")
    usual = F.avg("rows").over(order.rowsBetween(-usual_weeks, -1))
    return counted.select(
        "feed", "week", "rows", F.when(F.row_number().over(order) > usual_weeks, usual).alias("usual_rows"),
        (F.col("rows") == 0).alias("missing"))


BOX_COUNTS = {"kpi_shipped": "double", "kpi_produced": "double", "revenue_boxes": "long", "line_boxes": "long",
              "cost_boxes": "long"}


def box_count_reconciliation(weekly_kpis: DataFrame, site_revenue: DataFrame, line_minutes: DataFrame,
                             cost_rows: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Boxes of the compared sites per week as five feeds count them, and how far the counts spread.

    Each feed is first summed per site and week; the sums are then stacked and gathered in one
    aggregate, which lines up all five whichever of them have a row.
    """
    in_report = (F.col("site").isin(*[s.name for s in cfg.compared_sites])
                 & F.col("week").between(cfg.report_first_week, business_week_py(cfg.as_of)))
    feeds = [
        weekly_kpis.select("site", "week", F.col("boxes_shipped").alias("kpi_shipped"),
                           F.col("boxes_produced").alias("kpi_produced")),
        site_revenue.select(site_name_of_code("site_code", cfg).alias("site"), "week", F.col("boxes").alias("revenue_boxes")),
        line_minutes.groupBy("site", "week").agg(F.sum("boxes").alias("line_boxes")),
        cost_rows.groupBy("site", "week").agg(F.sum("boxes").alias("cost_boxes")),
    ]
    stacked = None
    for feed in feeds:
        rows = feed.where(in_report).select("site", "week", *[
            (F.col(c) if c in feed.columns else F.lit(None)).cast(kind).alias(c) for c, kind in BOX_COUNTS.items()])
        stacked = rows if stacked is None else stacked.union(rows)
    aligned = stacked.groupBy("site", "week").agg(*[F.max(c).alias(c) for c in BOX_COUNTS])
    counts = [F.col(c).cast("double") for c in BOX_COUNTS]
    known = sum((c.isNotNull().cast("int") for c in counts), F.lit(0))
    most = F.greatest(*counts)
    return aligned.withColumn("spread", F.when(known >= 2, F.try_divide(most - F.least(*counts), most)))


def box_forecast(site_revenue: DataFrame, first_week: str, last_week: str, report_week: str,
                 spans: tuple[int, ...] = (1, 2, 4, 8, 16, 52)) -> DataFrame:
    """Boxes each packing site should expect per week, from `report_week` to the week after `last_week`.

    Every week is forecast by the mean of the last 1, 2, 4... weeks; of these means, each site uses
    the one that has missed its boxes by the least so far. A steady site so averages over a long
    time and a site whose level moved follows it soon. Weeks without boxes count as 0.
    """
    *past, ahead = weeks_between(first_week, last_week, further=1)
    per_site = site_revenue.where(F.col("week").isin(past)).groupBy("site_code").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "boxes"))).alias("_boxes"))
    weeks = per_site.select("site_code", "_boxes", F.explode(F.array(*map(F.lit, [*past, ahead]))).alias("week"))
    series = weeks.select("site_code", "week", F.when(F.col("week") != ahead, F.coalesce(
        F.try_element_at("_boxes", F.col("week")), F.lit(0))).alias("actual"))
    order = Window.partitionBy("site_code").orderBy("week")
    for span in spans:
        series = series.withColumn(f"_mean{span}", F.coalesce(
            F.avg("actual").over(order.rowsBetween(-span, -1)), F.lit(0.0)))
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    missed = [F.struct(F.coalesce(F.sum(F.abs(F.col(f"_mean{span}") - F.col("actual"))).over(so_far), F.lit(0.0)),
                       F.lit(-span), F.col(f"_mean{span}").alias("forecast")) for span in spans]
    return series.withColumn("_best", F.least(*missed)).where(F.col("week") >= report_week).select(
        "site_code", "week", F.col("_best.forecast").alias("forecast"), F.col("actual").cast("long").alias("actual"))
