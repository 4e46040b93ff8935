"""Batch jobs: each reads the source tables of a data folder and returns one result DataFrame.

Every function takes `(spark, data_dir)` and an optional configuration, and returns a lazy
DataFrame for the caller to write or display; nothing is collected to the driver.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from opskpi.config import DEFAULT, KpiConfig
from opskpi.functions.weeks import business_week_of_ms, calendar_weeks
from opskpi.operators import metrics, monitoring, pricing, quality, recruiting, revenue, suppliers, throughput, waste
from opskpi.plans import publish
from opskpi.plans.pipeline import Pipeline
from opskpi.session import work_root
from opskpi.sources import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# Labour and quality ---------------------------------------------------------------------------

def kpi_admitted_rows(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Metric-store rows the weekly KPIs read."""
    return metrics.admitted_rows(_t(spark, data_dir).metric_facts, cfg)


def weekly_kpis(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """All twenty labour, quality and volume KPIs per compared site and week."""
    return metrics.weekly_kpis(_t(spark, data_dir).metric_facts, cfg)


def weekly_kpis_all_sites(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """The weekly KPIs for every site of the network."""
    return metrics.weekly_kpis(_t(spark, data_dir).metric_facts, cfg, all_sites=True)


def minutes_per_box(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Labour minutes per box."""
    return metrics.minutes_per_box(_t(spark, data_dir).metric_facts, cfg)


def error_rates(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Production, assembly and kitting error rates."""
    return metrics.error_rates(_t(spark, data_dir).metric_facts, cfg)


def volume_kpis(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Rolled, shipped and produced boxes and the overproduction rate."""
    return metrics.volume_kpis(_t(spark, data_dir).metric_facts, cfg)


def absence_rate(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Share of ordered own-staff labour not fulfilled."""
    return metrics.absence_rate(_t(spark, data_dir).metric_facts, cfg)


def agency_fill_rate(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Share of ordered agency labour fulfilled."""
    return metrics.agency_fill_rate(_t(spark, data_dir).metric_facts, cfg)


def attrition_rates(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Staff and agency attrition."""
    return metrics.attrition_rates(_t(spark, data_dir).metric_facts, cfg)


def kpi_targets(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Summed targets of the minutes-per-box and error-rate metrics."""
    return metrics.kpi_targets(_t(spark, data_dir).metric_facts, cfg)


def metric_trend(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Long-form chart series of minutes per box and error rates, written as the trend table."""
    return publish.publish_metric_trend(spark, data_dir, cfg)


def kpi_coverage(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Catalog metrics reported per site and week."""
    return metrics.kpi_coverage(_t(spark, data_dir).metric_facts, cfg)


def metric_name_mismatches(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Metric ids stored under several names."""
    return metrics.metric_name_mismatches(_t(spark, data_dir).metric_facts)


def kpi_target_misses(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Targeted KPIs against their targets."""
    return metrics.kpi_target_misses(metrics.weekly_kpis(_t(spark, data_dir).metric_facts, cfg))


def site_comparison_gaps(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site A minus site B on each weekly KPI."""
    return metrics.site_comparison_gaps(metrics.weekly_kpis(_t(spark, data_dir).metric_facts, cfg), cfg)


# Recruiting -----------------------------------------------------------------------------------

def opening_site(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site of every recruiting (subdivision, office) pair."""
    return recruiting.opening_sites(_t(spark, data_dir).openings, cfg)


def opening_weeks(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site A's openings dated to their opening or closing week."""
    return recruiting.opening_weeks(_t(spark, data_dir).openings, cfg)


def weekly_openings(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Distinct openings and closings per site and week."""
    return recruiting.weekly_openings(recruiting.opening_weeks(_t(spark, data_dir).openings, cfg))


def running_vacancies(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Running openings minus closings over all weeks."""
    dated = recruiting.opening_weeks(_t(spark, data_dir).openings, cfg)
    return recruiting.running_vacancies(recruiting.weekly_openings(dated))


def vacancy_report(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site A's vacancies for the report year, written as the vacancy table."""
    return publish.publish_vacancy_report(spark, data_dir, cfg)


def open_positions_history(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Openings open at the end of each business week."""
    return recruiting.open_positions_history(_t(spark, data_dir).openings, cfg)


def unmapped_recruiting_pairs(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Recruiting pairs that map to no site."""
    return recruiting.unmapped_recruiting_pairs(_t(spark, data_dir).openings, cfg)


# Purchasing, stock and waste ------------------------------------------------------------------

def po_supplier(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Supplier of each purchase order in the lookback."""
    return waste.po_supplier(_t(spark, data_dir).po_lines, cfg)


def clean_supplier(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Cleaned name of every raw supplier value."""
    return waste.supplier_names(_t(spark, data_dir).po_lines, cfg)


def supplier_name_variants(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """POs with several supplier spellings."""
    return waste.supplier_name_variants(_t(spark, data_dir).po_lines)


def supplier_matches(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """One supplier name for all its spellings on purchase orders, misspellings included."""
    t = _t(spark, data_dir)
    return suppliers.supplier_matches(t.po_lines, t.sku_prices, os.path.join(work_root(spark), "supplier-matches", uuid.uuid4().hex))


def inventory_waste(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Stock waste units of the compared sites per ledger key."""
    return Pipeline(spark, data_dir, cfg).inventory_waste


def capped_stock_events(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Waste events removed only by the outlier caps."""
    return waste.capped_stock_events(_t(spark, data_dir).stock_events, cfg)


def stock_waste_all_sites(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Weekly stock waste per site code across the network."""
    return waste.stock_waste_all_sites(_t(spark, data_dir).stock_events, cfg)


def sku_catalog(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Home-market SKU catalog with the meal-kit flag."""
    return waste.sku_catalog(_t(spark, data_dir).skus, cfg)


def weekly_price(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Price tier 1."""
    return Pipeline(spark, data_dir, cfg).weekly_price


def average_price(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Price tier 2."""
    return Pipeline(spark, data_dir, cfg).average_price


def last_order_price(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Price tier 3."""
    return Pipeline(spark, data_dir, cfg).last_order_price


def static_price(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Price tier 4."""
    return Pipeline(spark, data_dir, cfg).static_price


def recipe_picklist(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Distinct home-region pick list without test meals."""
    return waste.recipe_picklist(_t(spark, data_dir).picklist, cfg)


def overproduction_kits(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Surplus kits per site and week by size."""
    return waste.overproduction_kits(_t(spark, data_dir).overproduction)


def overproduction_waste(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Ingredient units wasted by surplus kits."""
    return Pipeline(spark, data_dir, cfg).overproduction_waste


def waste_ledger(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Stock and surplus-kit waste in one ledger."""
    return Pipeline(spark, data_dir, cfg).waste_ledger


def priced_waste(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Ledger rows with SKU details, calendar and fallback price."""
    return Pipeline(spark, data_dir, cfg).priced_waste


def weekly_waste_cost(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Waste cost per site, week and source in the report year."""
    return Pipeline(spark, data_dir, cfg).weekly_waste_cost


def top_waste_skus(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Ten costliest wasted SKUs per site and week."""
    return waste.top_waste_skus(Pipeline(spark, data_dir, cfg).report_year_waste, cfg)


def rolling_waste_cost(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Four-week rolling waste cost per site."""
    return waste.rolling_waste_cost(Pipeline(spark, data_dir, cfg).weekly_waste_cost)


def waste_by_supplier(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Stock waste per site and supplier."""
    return waste.waste_by_supplier(Pipeline(spark, data_dir, cfg).report_year_waste, cfg)


def waste_by_category(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Waste per site, week, source and SKU category."""
    return waste.waste_by_category(Pipeline(spark, data_dir, cfg).report_year_waste, cfg)


def unpriced_waste(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Waste no price tier values."""
    return waste.unpriced_waste(Pipeline(spark, data_dir, cfg).priced_waste)


def price_tier_coverage(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Wasted SKUs per price tier."""
    p = Pipeline(spark, data_dir, cfg)
    return waste.price_tier_coverage(p.waste_ledger, *p.tiers)


def waste_ratios(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Waste relative to revenue and per box."""
    return Pipeline(spark, data_dir, cfg).waste_ratios


# Revenue and cost -----------------------------------------------------------------------------

def box_revenue(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Revenue per shipped box and tracked site."""
    return Pipeline(spark, data_dir, cfg).box_revenue


def site_revenue(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Meal boxes and revenue per packing site and week."""
    return Pipeline(spark, data_dir, cfg).site_revenue


def revenue_by_country(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Boxes and revenue per delivery country and week."""
    return revenue.revenue_by_country(_t(spark, data_dir).shipments, cfg)


def untracked_boxes(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Boxes without a sequencing record."""
    t = _t(spark, data_dir)
    return revenue.untracked_boxes(t.shipments, t.box_tracking, cfg)


def multi_tracked_parents(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Parent boxes with several sequencing records."""
    return revenue.multi_tracked_parents(_t(spark, data_dir).box_tracking)


def cost_site(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Mapped site of every finance cost key."""
    return revenue.cost_sites(_t(spark, data_dir).pack_costs, cfg)


def cost_per_box(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Pick-and-pack cost per box."""
    return revenue.cost_per_box(_t(spark, data_dir).pack_costs, cfg)


def unmapped_cost_sites(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Cost rows no mapping rule recognises."""
    return revenue.unmapped_cost_sites(_t(spark, data_dir).pack_costs, cfg)


# Throughput and complexity --------------------------------------------------------------------

def hourly_throughput(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Boxes per site, day and producing hour."""
    return Pipeline(spark, data_dir, cfg).hourly_throughput


def weekly_throughput(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site A's mean boxes per producing hour."""
    return Pipeline(spark, data_dir, cfg).weekly_throughput


def reported_throughput(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site B's weekly throughput figure."""
    return Pipeline(spark, data_dir, cfg).reported_throughput


def business_week_calendar(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Month, quarter and year of every business week since 2022."""
    return calendar_weeks(_t(spark, data_dir).date_dim)


def network_boxes_per_hour(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Mean boxes per producing hour for every site."""
    return throughput.boxes_per_hour(Pipeline(spark, data_dir, cfg).hourly_throughput, cfg)


def line_area_throughput(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Mean boxes per producing hour per line area."""
    return throughput.line_area_throughput(_t(spark, data_dir).line_minutes, cfg)


def peak_throughput_hours(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Three busiest hours per site and week."""
    return throughput.peak_throughput_hours(Pipeline(spark, data_dir, cfg).hourly_throughput)


def core_recipe_tokens(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site A's recipe tokens."""
    return throughput.core_recipe_tokens(_t(spark, data_dir).box_tracking, cfg)


def addon_tokens(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site A's add-on tokens."""
    return throughput.addon_tokens(_t(spark, data_dir).box_tracking, cfg)


def addon_classes(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Weekly distinct add-ons by class."""
    return Pipeline(spark, data_dir, cfg).addon_classes


def routes_and_complexity(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Site A's weekly routes and product complexity."""
    return Pipeline(spark, data_dir, cfg).routes_and_complexity


def approx_product_complexity(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Estimated weekly routes and product complexity."""
    p = Pipeline(spark, data_dir, cfg)
    return throughput.routes_and_complexity(p.t.box_tracking, cfg, approximate=14)


# Feed quality ---------------------------------------------------------------------------------

def late_stock_events(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Stock events reaching the feed late."""
    return quality.late_stock_events(_t(spark, data_dir).stock_events)


def repeated_stock_events(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Exact repeats in the stock feed."""
    return quality.repeated_stock_events(_t(spark, data_dir).stock_events)


def sku_code_conflicts(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """SKU codes with several ids or names."""
    return quality.sku_code_conflicts(_t(spark, data_dir).skus, cfg)


def approx_country_boxes(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Estimated distinct boxes per country and week."""
    return quality.approx_country_boxes(_t(spark, data_dir).shipments, cfg)


def approx_wasted_skus(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Estimated distinct wasted SKUs per site and week."""
    return quality.approx_wasted_skus(_t(spark, data_dir).stock_events, cfg)


# Follow-up of single figures -------------------------------------------------------------------

def line_stops(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Stops of each production line area during the working day."""
    return throughput.line_stops(_t(spark, data_dir).line_minutes, cfg)


def waste_restatement(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """How much late events still change each week's stock waste."""
    return waste.waste_restatement(_t(spark, data_dir).stock_events, cfg)


def waste_cost_change(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Why each site's waste cost moved since the week before."""
    return waste.waste_cost_change(Pipeline(spark, data_dir, cfg).report_year_waste, cfg)


def purchase_price_variance(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """What the two sites paid each supplier above or below the average agreed price."""
    return pricing.purchase_price_variance(_t(spark, data_dir).po_lines, Pipeline(spark, data_dir, cfg).average_price, cfg)


def time_to_fill(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Days that each site took to fill its job openings, per quarter of closing."""
    return recruiting.time_to_fill(_t(spark, data_dir).openings, cfg)


def waste_price_as_of(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Waste of each SKU at the price last paid by the end of its week."""
    p = Pipeline(spark, data_dir, cfg)
    return waste.waste_price_as_of(p.waste_ledger, p.sku_catalog, p.t.po_lines, cfg)


def quantity_limits(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Weekly limit for plausible waste quantities per SKU category, learned from recent weeks."""
    return waste.quantity_limits(_t(spark, data_dir).stock_events, cfg)


def meal_pairs(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Meals packed together in site A's boxes each week."""
    return throughput.meal_pairs(_t(spark, data_dir).box_tracking, cfg)


def box_forecast(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Meal boxes each packing site should expect next week, forecast week by week."""
    first, last = revenue.revenue_weeks(cfg)
    return monitoring.box_forecast(Pipeline(spark, data_dir, cfg).site_revenue, first, last, cfg.report_first_week)


# Watching the figures --------------------------------------------------------------------------

def kpi_alerts(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Weekly KPI values of every site checked against the site's own recent range."""
    return monitoring.kpi_alerts(weekly_kpis_all_sites(spark, data_dir, cfg))


def kpi_level_shifts(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Weeks in which a site's KPI moved to a lasting new level."""
    return monitoring.kpi_level_shifts(weekly_kpis_all_sites(spark, data_dir, cfg))


def feed_completeness(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Rows each weekly feed delivered per business week beside its usual volume."""
    t = _t(spark, data_dir)
    feeds = {name: getattr(t, name) for name in (
        "metric_facts", "po_lines", "sku_prices", "picklist", "overproduction", "shipments", "box_tracking", "line_minutes",
        "pack_costs", "throughput_summary")}
    feeds["stock_events"] = t.stock_events.select(business_week_of_ms("event_ms").alias("week"))
    return monitoring.feed_completeness(feeds, cfg)


def box_count_reconciliation(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Boxes per site and week as five feeds count them."""
    p = Pipeline(spark, data_dir, cfg)
    return monitoring.box_count_reconciliation(
        p.weekly_kpis, p.site_revenue, p.t.line_minutes, revenue.site_cost_rows(p.t.pack_costs, cfg), cfg)


# Reports --------------------------------------------------------------------------------------

def site_scorecard(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Weekly scorecard of the two compared sites."""
    return Pipeline(spark, data_dir, cfg).site_scorecard()


def scorecard_year_on_year(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Every scorecard measure beside its value a year earlier."""
    return Pipeline(spark, data_dir, cfg).scorecard_year_on_year()
