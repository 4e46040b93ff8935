"""Laws that tie jobs to each other and to their inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import rows_of_spark
from opskpi.config import DEFAULT
from opskpi.functions import business_week, business_week_py, week_calendar, week_start
from opskpi.operators import metrics, recruiting, throughput, waste
from opskpi.plans import queries as batch_jobs
from opskpi.plans.pipeline import Pipeline
from opskpi.sources import Tables

A, B = DEFAULT.site_a.name, DEFAULT.site_b.name


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def test_trend_hours_equal_weekly_mpb(spark, mid):
    mf = Tables(spark, mid).metric_facts
    trend = metrics.metric_trend(mf).where(F.col("metric") == "Labour | Worked | Production | Hours")
    kpis = metrics.weekly_kpis(mf).select("site", "week", "production_mpb")
    joined = trend.join(kpis, ["site", "week"], "inner").collect()
    assert joined and all(
        (r.value is None and r.production_mpb is None) or abs(r.value - r.production_mpb) < 1e-9 for r in joined
    )


def test_all_sites_kpis_contain_compared_sites(spark, mid):
    mf = Tables(spark, mid).metric_facts
    wide = metrics.weekly_kpis(mf, all_sites=True).where(F.col("site").isin(A, B))
    assert rows_of_spark(wide) == rows_of_spark(metrics.weekly_kpis(mf))


def test_network_throughput_contains_site_a(spark, mid):
    hourly = throughput.hourly_throughput(Tables(spark, mid).line_minutes)
    network = throughput.boxes_per_hour(hourly).where(F.col("site") == A)
    assert rows_of_spark(network) == rows_of_spark(throughput.weekly_throughput(hourly))


def test_all_sites_waste_contains_compared_sites(spark, mid):
    t = Tables(spark, mid)
    network = waste.stock_waste_all_sites(t.stock_events).where(F.col("site_code").isin("AV", "BR")).drop("events")
    summed = waste.inventory_waste(t.stock_events, t.po_lines).groupBy("site_code", "week").agg(
        F.sum("waste_units").alias("waste_units"))
    assert rows_of_spark(network) == rows_of_spark(summed)


def test_category_costs_add_up_to_weekly_cost(spark, mid):
    p = Pipeline(spark, mid)
    by_cat = waste.waste_by_category(p.priced_waste).groupBy("site_code", "week", "source").agg(
        F.sum("waste_cost").alias("total_cost"))
    got = {(r.site_code, r.week, r.source): r.total_cost for r in by_cat.collect()}
    want = {(r.site_code, r.week, r.source): r.total_cost for r in p.weekly_waste_cost.collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (v is None and got[k] is None) or abs(v - got[k]) <= 1e-6 * max(1.0, abs(v)), k


def test_vacancies_never_fall(spark, mid):
    running = recruiting.running_vacancies(recruiting.weekly_openings(recruiting.opening_weeks(Tables(spark, mid).openings)))
    values = [r.vacancies for r in running.orderBy(F.col("week").asc_nulls_first()).collect()]
    assert values == sorted(values)


def test_total_cost_per_box_is_sum_of_parts(spark, mid):
    for r in Pipeline(spark, mid).waste_ratios.where(F.col("site").isNotNull()).collect():
        parts = [x for x in (r.overproduction_cost_per_box, r.stock_waste_cost_per_box) if x is not None]
        if parts:
            assert abs(r.waste_cost_per_box - sum(parts)) < 1e-9


def test_results_ignore_input_order_and_partitioning(spark, mid):
    t = Tables(spark, mid)
    shuffled = t.stock_events.repartition(13, F.rand(7))
    assert rows_of_spark(waste.inventory_waste(shuffled, t.po_lines.repartition(5))) == rows_of_spark(
        waste.inventory_waste(t.stock_events, t.po_lines))


def test_complexity_equals_join_then_count(spark, mid):
    p = Pipeline(spark, mid)
    recipes, classes = p.core_recipe_tokens, p.addon_classes
    joined = recipes.join(classes, "week", "left").groupBy("week").agg(
        F.count_distinct("lane").alias("routes"),
        (F.count_distinct(F.concat("bag_size", "recipe")) + F.count_distinct("mealkit_addon")
         + F.count_distinct("market_addon")).alias("product_complexity"),
    )
    ours = p.routes_and_complexity.select("week", "routes", "product_complexity")
    assert rows_of_spark(ours) == rows_of_spark(joined)


def test_scorecard_keys_are_weekly_kpi_keys(spark, mid):
    card = batch_jobs.site_scorecard(spark, mid).select("site", "week")
    assert rows_of_spark(card) == rows_of_spark(batch_jobs.weekly_kpis(spark, mid).select("site", "week"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 12, 31)), min_size=1, max_size=40))
def test_business_week_matches_python_and_round_trips(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    label = business_week("d")
    cal = week_calendar(label)
    rows = df.select("d", label.alias("w"), week_start(label).alias("s"), cal["year"].alias("y")).collect()
    for r in rows:
        assert r.w == business_week_py(r.d)
        assert r.s <= r.d <= r.s + dt.timedelta(days=6) and r.s.weekday() == 5
        assert r.y == int(r.w[:4])
