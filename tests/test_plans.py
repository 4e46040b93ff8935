"""Physical plans: filters reach the scan, the KPI block shuffles once, no Python UDFs run."""

from __future__ import annotations

import inspect

import pytest

from opskpi.operators import metrics
from opskpi.plans import queries as batch_jobs
from opskpi.sources import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = sorted(n for n, f in inspect.getmembers(batch_jobs, inspect.isfunction)
              if f.__module__ == batch_jobs.__name__ and not n.startswith("_"))


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian_product(spark, small, name):
    text = plan(getattr(batch_jobs, name)(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text, f"{name} plans {marker}"


def test_weekly_kpis_single_shuffle(spark, small):
    text = plan(batch_jobs.weekly_kpis(spark, small))
    assert text.count("Exchange hashpartitioning") == 1


def test_lookback_filter_reaches_stock_scan(spark, small):
    text = plan(batch_jobs.inventory_waste(spark, small))
    assert "GreaterThanOrEqual(event_ms,1698969600000)" in text


def test_metric_filters_reach_scan(spark, small):
    text = plan(metrics.metric_trend(Tables(spark, small).metric_facts))
    assert "GreaterThanOrEqual(year,2024)" in text and "In(site" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(batch_jobs.multi_tracked_parents(spark, small))
    assert "ReadSchema: struct<parent_box_id:bigint,site_code:string>" in text


def test_report_year_reaches_the_scans_of_kits_and_prices(spark, small):
    length = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(length)
    spark.conf.set(length, "5000")
    text = plan(batch_jobs.weekly_waste_cost(spark, small))
    spark.conf.set(length, before)
    scans = [line for line in text.splitlines() if "FileScan" in line]
    bounds = "GreaterThanOrEqual(week,2024-W01), LessThanOrEqual(week,2024-W53)"
    assert any(bounds in line and "kits_2" in line for line in scans)
    assert sum(bounds in line and "price" in line for line in scans) >= 2


def test_country_revenue_counts_boxes_without_expanding_lines(spark, small):
    assert "Expand" not in plan(batch_jobs.revenue_by_country(spark, small))


def test_approximate_skus_shuffle_once(spark, small):
    assert plan(batch_jobs.approx_wasted_skus(spark, small)).count("Exchange hashpartitioning") == 1
