"""Shared intermediate results of one data folder, built lazily and reused across reports.

A `Pipeline` holds one logical plan per intermediate (the waste ledger, the price tiers, box
revenue...). Reports that need the same intermediate reuse the same DataFrame, so within one
action Spark reuses the identical exchanges instead of recomputing them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opskpi.config import DEFAULT, KPI_COLUMNS, KpiConfig
from opskpi.operators import metrics, pricing, revenue, throughput, waste
from opskpi.sources import Tables

SCORECARD_COLUMNS = [
    "site", "week", *KPI_COLUMNS,
    "waste_revenue_share", "overproduction_cost_per_box", "stock_waste_cost_per_box", "waste_cost_per_box",
    "pack_cost_per_box", "boxes_per_hour", "reported_throughput", "routes", "product_complexity",
]


class Pipeline:
    """Lazily built intermediates of the weekly KPI jobs over the tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.t = Tables(spark, data_dir)

    # Labour and quality ---------------------------------------------------------------------
    @cached_property
    def weekly_kpis(self) -> DataFrame:
        return metrics.weekly_kpis(self.t.metric_facts, self.cfg)

    # Waste ----------------------------------------------------------------------------------
    @cached_property
    def inventory_waste(self) -> DataFrame:
        return waste.inventory_waste(self.t.stock_events, self.t.po_lines, self.cfg)

    @cached_property
    def overproduction_waste(self) -> DataFrame:
        return waste.overproduction_waste(self.t.overproduction, self.t.picklist, self.cfg)

    @cached_property
    def waste_ledger(self) -> DataFrame:
        return waste.waste_ledger(self.inventory_waste, self.overproduction_waste)

    @cached_property
    def sku_catalog(self) -> DataFrame:
        return waste.sku_catalog(self.t.skus, self.cfg)

    @cached_property
    def weighted_split_prices(self) -> DataFrame:
        return pricing.weighted_split_prices(self.t.sku_prices, self.t.skus, self.cfg)

    @cached_property
    def weekly_price(self) -> DataFrame:
        return pricing.weekly_price(self.weighted_split_prices)

    @cached_property
    def average_price(self) -> DataFrame:
        return pricing.average_price(self.weighted_split_prices, self.cfg)

    @cached_property
    def last_order_price(self) -> DataFrame:
        return pricing.last_order_price(self.t.po_lines, self.cfg)

    @cached_property
    def static_price(self) -> DataFrame:
        return pricing.static_price(self.t.sku_prices, self.t.skus, self.cfg)

    @property
    def tiers(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        return self.weekly_price, self.average_price, self.last_order_price, self.static_price

    @cached_property
    def priced_waste(self) -> DataFrame:
        return waste.priced_waste(self.waste_ledger, self.sku_catalog, *self.tiers)

    @cached_property
    def report_year_waste(self) -> DataFrame:
        """Priced waste of the report year only.

        The year of a week is the one in its label, so the filter is on the label itself: it
        reaches the scans of surplus kits and prices. The average price still reads every week.
        """
        def in_year(frame: DataFrame) -> DataFrame:
            return frame.where(F.col("week").between(self.cfg.report_first_week, self.cfg.report_last_week))

        weekly, average, last_order, static = self.tiers
        return waste.priced_waste(in_year(self.waste_ledger), self.sku_catalog, in_year(weekly), average, last_order,
                                  in_year(static))

    @cached_property
    def weekly_waste_cost(self) -> DataFrame:
        return waste.weekly_waste_cost(self.report_year_waste, self.cfg)

    # Revenue and cost -----------------------------------------------------------------------
    @cached_property
    def box_revenue(self) -> DataFrame:
        return revenue.box_revenue(self.t.shipments, self.t.box_tracking, self.cfg)

    @cached_property
    def site_revenue(self) -> DataFrame:
        return revenue.site_revenue(self.box_revenue, self.cfg)

    @cached_property
    def waste_ratios(self) -> DataFrame:
        return waste.waste_ratios(self.weekly_waste_cost, self.site_revenue, self.cfg)

    @cached_property
    def cost_per_box(self) -> DataFrame:
        return revenue.cost_per_box(self.t.pack_costs, self.cfg)

    # Throughput and complexity --------------------------------------------------------------
    @cached_property
    def hourly_throughput(self) -> DataFrame:
        return throughput.hourly_throughput(self.t.line_minutes, self.cfg)

    @cached_property
    def weekly_throughput(self) -> DataFrame:
        return throughput.weekly_throughput(self.hourly_throughput, self.cfg)

    @cached_property
    def reported_throughput(self) -> DataFrame:
        return throughput.reported_throughput(self.t.throughput_summary, self.cfg)

    @cached_property
    def core_recipe_tokens(self) -> DataFrame:
        return throughput.core_recipe_tokens(self.t.box_tracking, self.cfg)

    @cached_property
    def addon_classes(self) -> DataFrame:
        return throughput.addon_classes(throughput.addon_tokens(self.t.box_tracking, self.cfg), self.cfg)

    @cached_property
    def routes_and_complexity(self) -> DataFrame:
        return throughput.routes_and_complexity(self.t.box_tracking, self.cfg)

    # Scorecard ------------------------------------------------------------------------------
    @cached_property
    def own_measures(self) -> DataFrame:
        """Every scorecard column that the library works out itself, one row per site and week of the KPIs.

        Every block is aggregated to (site, week) before it is joined, so the left joins are joins
        of small weekly tables; only site-weeks of the labour KPIs appear.
        """
        keys = ["site", "week"]
        return (
            self.weekly_kpis.join(self.waste_ratios, keys, "left")
            .join(self.cost_per_box, keys, "left")
            .join(self.weekly_throughput, keys, "left")
            .join(self.routes_and_complexity, keys, "left")
        )

    def site_scorecard(self) -> DataFrame:
        """Weekly scorecard of the two compared sites.

        The published throughput of site B is not aggregated: a figure that was delivered twice
        repeats its row.
        """
        card = self.own_measures.join(self.reported_throughput, ["site", "week"], "left")
        return card.select(*SCORECARD_COLUMNS).orderBy("site", "week")

    def scorecard_year_on_year(self) -> DataFrame:
        """Every scorecard measure beside its value in the same business week a year earlier.

        The earlier side is the same report with all its windows moved back a year. Published
        throughput is left out, as it may hold several figures for a week.
        """
        measures = [c for c in SCORECARD_COLUMNS if c not in ("site", "week", "reported_throughput")]

        def listed(run: Pipeline, week: Column, value: str) -> DataFrame:
            card = run.own_measures.where(F.col("week").isNotNull()).select(
                "site", week.alias("week"), *[F.col(m).cast("double").alias(m) for m in measures])
            return card.unpivot(["site", "week"], measures, "measure", value)

        earlier = Pipeline(self.spark, self.data_dir, self.cfg.year_earlier())
        year_later = F.concat((F.substring("week", 1, 4).cast("int") + 1).cast("string"), F.substring("week", 5, 4))
        both = listed(self, F.col("week"), "value").join(
            listed(earlier, year_later, "value_last_year"), ["site", "week", "measure"], "left")
        return both.withColumn("change", F.col("value") - F.col("value_last_year"))


def scorecard_columns_all_null(card: DataFrame) -> list[str]:
    """Columns of a scorecard that hold no value at all (a sign of a broken input)."""
    counts = card.agg(*[F.count(c).alias(c) for c in card.columns]).first().asDict()
    return [c for c, n in counts.items() if n == 0]
