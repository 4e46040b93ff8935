"""Vacancies from the recruiting feed of job openings and hires.

Two views of open positions are offered:

* `running_vacancies` / `vacancy_report` accumulate, week by week, openings minus closings by the
  week each opening is dated to. A closed opening counts as an opening and a closing in its
  closing week, netting to zero, so the series is *today's* open positions accumulated by
  opening week: it never falls, and openings with no week (null status or date) sort first and
  lift every total.
* `open_positions_history` is the historical backlog: how many openings were open at the end of
  each business week.

Text is compared ignoring case and trailing spaces. The running sum runs over weekly totals (one
row per site and week), never over raw rows, so its per-site window stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opskpi.config import DEFAULT, KpiConfig
from opskpi.functions.rules import fold_text, opening_site as opening_site_expr
from opskpi.functions.weeks import business_week, week_end, week_start_py


def opening_sites(openings: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site of every distinct (subdivision, office) pair, null when no rule maps it."""
    pairs = openings.select("subdivision", "office").distinct()
    return pairs.withColumn("site", opening_site_expr("subdivision", "office", cfg))


def _eligible(openings: DataFrame, cfg: KpiConfig) -> DataFrame:
    """Openings of jobs that are open or closed, with their mapped site."""
    return openings.where(fold_text("job_status").isin(*cfg.job_statuses)).withColumn(
        "site", opening_site_expr("subdivision", "office", cfg)
    )


def opening_weeks(openings: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site A's openings, each dated to its opening week if still open, else to its closing week."""
    status = fold_text("opening_status")
    week = F.when(status == "open", business_week("open_date")).when(
        status.isNotNull(), business_week("closed_date")
    )
    return (
        _eligible(openings, cfg)
        .where(F.col("site") == cfg.site_a.name)
        .select("site", "job_id", "opening_id", "opening_status", week.alias("week"))
    )


def weekly_openings(dated: DataFrame) -> DataFrame:
    """Distinct openings and distinct openings no longer open, per site and week."""
    status = fold_text("opening_status")
    closed = F.when(status.isNotNull() & (status != "open"), F.col("opening_id"))
    return dated.groupBy("site", "week").agg(
        F.count_distinct("opening_id").alias("openings"), F.count_distinct(closed).alias("closings")
    )


def running_vacancies(weekly: DataFrame) -> DataFrame:
    """Running sum of openings minus closings per site, weeks in text order, null week first."""
    window = (
        Window.partitionBy("site")
        .orderBy(F.col("week").asc_nulls_first())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return weekly.select(
        "site", "week", F.sum(F.col("openings") - F.col("closings")).over(window).cast("long").alias("vacancies")
    )


def vacancy_report(openings: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site A's vacancies for the report year, filtered after the running sum, newest week first."""
    running = running_vacancies(weekly_openings(opening_weeks(openings, cfg)))
    return running.where(F.col("week").startswith(str(cfg.report_year))).orderBy(
        F.col("week").desc(), F.col("site")
    )


def open_positions_history(openings: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Openings still open at the end of each business week of the history range, per site.

    Each opening row covers the weeks whose Friday falls on or after its open date and before its
    close date; those week numbers are generated per row (at most the length of the range) and
    distinct openings are counted per week. Weeks without open positions get 0.
    """
    first = week_start_py(cfg.history_first_week)
    last = week_start_py(cfg.history_last_week)
    n_weeks = (last - first).days // 7 + 1
    first_index = F.lit(cfg.history_first_week)
    base = _eligible(openings, cfg).where(F.col("site").isNotNull() & F.col("open_date").isNotNull())
    base = base.select("site", "opening_id", "open_date", "closed_date").distinct()
    # Week i (0-based) of the range ends on Friday first + 6 + 7i.
    first_friday = week_end(first_index)
    open_from = F.greatest(F.ceil(F.datediff("open_date", first_friday) / 7).cast("int"), F.lit(0))
    # Open at Friday f while closed_date > f, i.e. for weeks i < ceil((closed - first_friday) / 7).
    open_until = F.least(
        F.coalesce(F.ceil(F.datediff("closed_date", first_friday) / 7).cast("int") - 1, F.lit(n_weeks - 1)),
        F.lit(n_weeks - 1),
    )
    spans = base.select("site", "opening_id", open_from.alias("lo"), open_until.alias("hi")).where(
        F.col("lo") <= F.col("hi")
    )
    weekly = (
        spans.select("site", "opening_id", F.explode(F.sequence("lo", "hi")).alias("i"))
        .groupBy("site", "i")
        .agg(F.count_distinct("opening_id").alias("open_positions"))
    )
    calendar = (
        base.select("site").distinct()
        .select("site", F.explode(F.sequence(F.lit(0), F.lit(n_weeks - 1))).alias("i"))
    )
    label = business_week(F.date_add(F.lit(first), F.col("i") * 7))
    return (
        calendar.join(weekly, ["site", "i"], "left")
        .select("site", label.alias("week"), F.coalesce("open_positions", F.lit(0)).cast("long").alias("open_positions"))
    )


def unmapped_recruiting_pairs(openings: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """(subdivision, office) pairs no rule maps to a site, with their distinct openings."""
    return (
        openings.where(opening_site_expr("subdivision", "office", cfg).isNull())
        .groupBy("subdivision", "office")
        .agg(F.count_distinct("opening_id").alias("openings"))
    )


__all__ = [
    "open_positions_history", "opening_sites", "opening_weeks", "running_vacancies",
    "unmapped_recruiting_pairs", "vacancy_report", "weekly_openings",
]


def time_to_fill(openings: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Days that each site took to fill its openings, per quarter of closing: median and 90th percentile.

    Openings are counted per number of days, so the window runs over a few hundred counts at most.
    """
    status = fold_text("opening_status")
    filled = _eligible(openings, cfg).where(
        F.col("site").isNotNull() & (status != "open") & (F.col("closed_date") >= F.col("open_date"))
    ).select("site", "opening_id", "open_date", "closed_date").distinct()
    quarter = ["site", "year", "quarter"]
    counts = filled.groupBy(
        "site", F.year("closed_date").alias("year"), F.quarter("closed_date").alias("quarter"),
        F.datediff("closed_date", "open_date").alias("days")).agg(F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy(*quarter).orderBy("days"))
    total = F.sum("n").over(Window.partitionBy(*quarter))
    ranked = counts.select(*quarter, "days", "n", so_far.alias("_so_far"), total.alias("_total"))
    return ranked.groupBy(*quarter).agg(
        F.sum("n").alias("filled"),
        F.min(F.when(2 * F.col("_so_far") >= F.col("_total"), F.col("days"))).alias("median_days"),
        F.min(F.when(10 * F.col("_so_far") >= 9 * F.col("_total"), F.col("days"))).alias("p90_days"))
