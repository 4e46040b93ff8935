"""Labour, quality and volume KPIs from the long metric store.

The store holds one row per site, week and metric part (numerator, denominator, target), often
several per metric. All twenty weekly measures come from one conditional aggregate over the
admitted rows, so the whole scorecard block costs a single shuffle on (site, week) with partial
aggregation on every partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opskpi.config import (
    ABSENCE_FILLED_ID,
    ABSENCE_PLACED_ID,
    AGENCY_ATTRITION,
    AGENCY_FILLED,
    AGENCY_PLACED,
    DEFAULT,
    KPI_COLUMNS,
    STAFF_ATTRITION,
    TARGETED_KPIS,
    TREND_METRICS,
    KpiConfig,
    Measure,
)
from opskpi.functions.aggregates import ratio_of_sums, sum_of_ratios

KEYS = ["site", "week"]


def admitted_rows(metric_facts: DataFrame, cfg: KpiConfig = DEFAULT, all_sites: bool = False) -> DataFrame:
    """Rows the weekly KPIs read: report year onwards, compared sites, catalog metric names.

    Metric ids are not checked here; measures pick their rows by id or name afterwards.
    With `all_sites` the site test is dropped, for network-wide KPIs.
    """
    cond = (F.col("year") >= cfg.report_year) & F.col("metric").isin(*cfg.catalog_metrics)
    if not all_sites:
        cond = cond & F.col("site").isin(*[s.name for s in cfg.compared_sites])
    return metric_facts.where(cond)


def _picked(measure: Measure) -> Column:
    kind, value = measure.pick
    return (F.col("metric_id") == value) if kind == "id" else (F.col("metric") == value)


def _measure(measure: Measure) -> Column:
    picked = _picked(measure)
    if measure.form == "sum_ratio":
        expr = sum_of_ratios(picked, F.col("numerator"), F.col("denominator"), measure.scale)
    elif measure.form == "sum_numerator":
        expr = F.sum(F.when(picked, F.col("numerator")))
    elif measure.form == "sum_denominator":
        expr = F.sum(F.when(picked, F.col("denominator")))
    elif measure.form == "sum_target":
        expr = F.sum(F.when(picked, F.col("target")))
    else:
        raise ValueError(f"unknown measure form {measure.form}")
    return expr.alias(measure.column)


def _absence_rate() -> Column:
    filled = F.sum(F.when(F.col("metric_id") == ABSENCE_FILLED_ID, F.col("numerator")))
    placed = F.sum(F.when(F.col("metric_id") == ABSENCE_PLACED_ID, F.col("numerator")))
    return (F.lit(1.0) - ratio_of_sums(filled, placed)).alias("absence_rate")


def _agency_fill_rate() -> Column:
    filled = F.sum(F.when(F.col("metric") == AGENCY_FILLED, F.col("numerator")))
    placed = F.sum(F.when(F.col("metric") == AGENCY_PLACED, F.col("numerator")))
    return ratio_of_sums(filled, placed).alias("agency_fill_rate")


def _attrition(names: tuple[str, str, str], column: str) -> Column:
    """(voluntary + involuntary leavers) / headcount; missing parts count as 0, zero headcount is null."""

    def part(name: str) -> Column:
        return F.sum(F.when(F.col("metric") == name, F.coalesce(F.col("numerator"), F.lit(0.0))).otherwise(0.0))

    voluntary, involuntary, headcount = names
    return ratio_of_sums(part(voluntary) + part(involuntary), part(headcount)).alias(column)


def kpi_expressions(cfg: KpiConfig = DEFAULT) -> dict[str, Column]:
    """Aggregate expression of every weekly KPI column, by column name."""
    exprs = {m.column: _measure(m) for m in cfg.id_measures}
    exprs["absence_rate"] = _absence_rate()
    exprs["agency_fill_rate"] = _agency_fill_rate()
    exprs["staff_attrition_rate"] = _attrition(STAFF_ATTRITION, "staff_attrition_rate")
    exprs["agency_attrition_rate"] = _attrition(AGENCY_ATTRITION, "agency_attrition_rate")
    return exprs


def _weekly(admitted: DataFrame, columns: list[str], cfg: KpiConfig) -> DataFrame:
    exprs = kpi_expressions(cfg)
    return admitted.groupBy(*KEYS).agg(*[exprs[c] for c in columns])


def weekly_kpis(metric_facts: DataFrame, cfg: KpiConfig = DEFAULT, all_sites: bool = False) -> DataFrame:
    """All twenty KPI columns per site and week, in one aggregate. A null week is its own group."""
    return _weekly(admitted_rows(metric_facts, cfg, all_sites), list(KPI_COLUMNS), cfg)


def minutes_per_box(metric_facts: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Worked, support and production labour minutes per box (sums of per-row ratios x 60)."""
    return _weekly(admitted_rows(metric_facts, cfg), ["worked_mpb", "support_mpb", "production_mpb"], cfg)


def error_rates(metric_facts: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Production, assembly and kitting error rates (sums of per-row ratios, no week shift)."""
    cols = ["production_error_rate", "assembly_error_rate", "kitting_error_rate"]
    return _weekly(admitted_rows(metric_facts, cfg), cols, cfg)


def volume_kpis(metric_facts: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Rolled boxes, boxes shipped, boxes produced and the meal-kit overproduction rate."""
    cols = ["rolled_boxes", "boxes_shipped", "boxes_produced", "overproduction_rate"]
    return _weekly(admitted_rows(metric_facts, cfg), cols, cfg)


def absence_rate(metric_facts: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """1 - fulfilled / ordered own-staff labour; negative when more was fulfilled than ordered."""
    return _weekly(admitted_rows(metric_facts, cfg), ["absence_rate"], cfg)


def agency_fill_rate(metric_facts: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Agency labour fulfilled / ordered, picked by the agency metric names."""
    return _weekly(admitted_rows(metric_facts, cfg), ["agency_fill_rate"], cfg)


def attrition_rates(metric_facts: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Staff and agency attrition: leavers over active headcount."""
    return _weekly(admitted_rows(metric_facts, cfg), ["staff_attrition_rate", "agency_attrition_rate"], cfg)


def kpi_targets(metric_facts: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Summed (not averaged) targets of the minutes-per-box and error-rate metrics."""
    return _weekly(admitted_rows(metric_facts, cfg), [f"{c}_target" for c in TARGETED_KPIS], cfg)


def trend_rows(metric_facts: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Row-level values of the chart series: (site, week, metric, value) before summing.

    Hours metrics contribute 60 * numerator / denominator, error metrics numerator / denominator;
    an undefined ratio is null and adds nothing. Shared by the batch and the streaming trend.
    """
    names = [m for m, _ in TREND_METRICS]
    scale = None
    for name, factor in TREND_METRICS:
        scale = F.when(F.col("metric") == name, F.lit(factor)) if scale is None else scale.when(
            F.col("metric") == name, F.lit(factor))
    kept = metric_facts.where(
        (F.col("year") >= cfg.report_year)
        & F.col("site").isin(*[s.name for s in cfg.compared_sites])
        & F.col("metric").isin(*names)
    )
    value = scale * F.try_divide(F.col("numerator"), F.col("denominator"))
    return kept.select("site", "week", "metric", value.alias("value"))


def metric_trend(metric_facts: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Long-form weekly chart series per site, week and metric, ordered by site, metric, week."""
    return (
        trend_rows(metric_facts, cfg)
        .groupBy("site", "week", "metric")
        .agg(F.sum("value").alias("value"))
        .orderBy("site", "metric", "week")
    )


def kpi_coverage(metric_facts: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Catalog metrics each site reports each week (all sites), and how many rows carry them."""
    rows = metric_facts.where(
        (F.col("year") >= cfg.report_year) & F.col("week").isNotNull() & F.col("metric").isin(*cfg.catalog_metrics)
    )
    return rows.groupBy(*KEYS).agg(
        F.count_distinct("metric").alias("metrics"), F.count(F.lit(1)).alias("rows")
    )


def metric_name_mismatches(metric_facts: DataFrame) -> DataFrame:
    """(metric_id, metric) pairs of ids stored under two or more distinct names, with row counts."""
    pairs = metric_facts.groupBy("metric_id", "metric").agg(F.count(F.lit(1)).alias("rows"))
    names = (
        pairs.where(F.col("metric").isNotNull())
        .groupBy("metric_id")
        .agg(F.count(F.lit(1)).alias("_names"))
        .where(F.col("_names") >= 2)
        .select("metric_id")
    )
    return pairs.join(names, "metric_id", "left_semi")


def _stack(columns: list[tuple[str, ...]], value_names: list[str]) -> Column:
    """`stack` generator expression that turns wide columns into (measure, value...) rows."""
    width = len(value_names)
    parts = []
    for entry in columns:
        parts.append(f"'{entry[0]}'")
        parts.extend(f"`{c}`" for c in entry[1:])
    names = ", ".join(["measure", *value_names])
    return F.expr(f"stack({len(columns)}, {', '.join(parts)}) as ({names})") if width else None


def kpi_target_misses(weekly: DataFrame) -> DataFrame:
    """Per site, week and targeted KPI: value, target and whether the value exceeded its target."""
    stacked = weekly.select(*KEYS, _stack([(c, c, f"{c}_target") for c in TARGETED_KPIS], ["value", "target"]))
    return stacked.withColumn("missed", F.col("value") > F.col("target"))


def site_comparison_gaps(weekly: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site A minus site B on each of the fourteen non-target KPIs, for weeks both sites report."""
    a, b = cfg.site_a.name, cfg.site_b.name
    measures = [c for c in KPI_COLUMNS if not c.endswith("_target")]
    pair = weekly.where(F.col("week").isNotNull() & F.col("site").isin(a, b))
    aggs = [F.max(F.when(F.col("site") == a, 1)).alias("_has_a"), F.max(F.when(F.col("site") == b, 1)).alias("_has_b")]
    for c in measures:
        aggs.append(F.max(F.when(F.col("site") == a, F.col(c))).alias(f"a__{c}"))
        aggs.append(F.max(F.when(F.col("site") == b, F.col(c))).alias(f"b__{c}"))
    wide = pair.groupBy("week").agg(*aggs).where((F.col("_has_a") == 1) & (F.col("_has_b") == 1))
    stacked = wide.select("week", _stack([(c, f"a__{c}", f"b__{c}") for c in measures], ["value_a", "value_b"]))
    return stacked.withColumn("gap", F.col("value_a") - F.col("value_b"))
