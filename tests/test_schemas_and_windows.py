"""Missing columns, column types of results, and report windows that follow the report day."""

from __future__ import annotations

import datetime as dt

import pytest

from opskpi.config import DEFAULT, KpiConfig
from opskpi.operators import revenue, waste
from opskpi.plans import queries as batch_jobs
from opskpi.sources.schemas import OPTIONAL, SCHEMAS
from opskpi.sources.tables import SchemaMismatch, check_schema


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_every_column_that_a_job_reads_must_be_there(name):
    schema = SCHEMAS[name]
    for column in schema.fieldNames():
        left = type(schema)([f for f in schema.fields if f.name != column])
        if column in OPTIONAL.get(name, ()):
            check_schema(name, left)
        else:
            with pytest.raises(SchemaMismatch):
                check_schema(name, left)


TYPES = {
    "top_waste_skus": "site_code string, week string, rank int, sku_code string, waste_cost double",
    "revenue_by_country": "week string, country string, boxes bigint, meal_boxes bigint, revenue decimal(28,2)",
    "untracked_boxes": "week string, boxes bigint, meal_boxes bigint",
    "approx_wasted_skus": "site_code string, week string, skus bigint",
    "business_week_calendar": "week string, month int, quarter int, year int",
    "weekly_waste_cost": "site_code string, week string, source string, total_cost double",
    "rolling_waste_cost": "site_code string, week string, weekly_cost double, cost_4w double",
    "reported_throughput": "site string, week string, reported_throughput double",
    "line_stops": "site string, line_area string, stopped_at timestamp_ntz, resumed_at timestamp_ntz, idle_minutes bigint",
    "waste_restatement": "site_code string, week string, units_at_close bigint, units_after_1w bigint, "
                         "units_after_2w bigint, units_final bigint, restated_share double",
    "time_to_fill": "site string, year int, quarter int, filled bigint, median_days int, p90_days int",
    "purchase_price_variance": "site string, supplier string, order_lines bigint, paid double, at_agreed_price double, "
                               "variance double",
    "overproduction_waste": "site_code string, week string, sku_code string, waste_units bigint",
}


@pytest.mark.parametrize("name", sorted(TYPES))
def test_result_types(spark, small, name):
    got = getattr(batch_jobs, name)(spark, small).dtypes
    assert ", ".join(f"{c} {t}" for c, t in got) == TYPES[name]


def test_one_day_moves_every_window():
    assert KpiConfig.for_day(DEFAULT.as_of) == DEFAULT
    later = KpiConfig.for_day(dt.date(2025, 7, 4))
    assert (later.report_year, later.report_first_week, later.history_last_week) == (2025, "2025-W01", "2025-W27")
    assert later.history_first_week == "2023-W49"
    assert later.lookback_start == dt.date(2024, 5, 10)


def test_untracked_boxes_by_hand(spark):
    # Box 1 is placed in one of its weeks, box 2 only by a record without a site, box 3 by none.
    lines = spark.createDataFrame(
        [(1, "2024-W01", "KX", 10, True), (1, "2024-W02", "KX", None, True), (2, "2024-W01", "KY", 20, True),
         (2, "2024-W01", "KY", 20, True), (3, "2024-W01", "KX", None, None), (4, "2024-W01", "ZZ", None, True)],
        "box_id long, week string, country string, parent_box_id long, is_mealbox boolean")
    tracking = spark.createDataFrame([(10, "AV"), (10, "AV"), (20, None)], "parent_box_id long, site_code string")
    assert [tuple(r) for r in revenue.untracked_boxes(lines, tracking).collect()] == [("2024-W01", 2, 1)]


def test_rolling_and_top_waste_by_hand(spark):
    weekly = spark.createDataFrame(
        [("AV", "2024-W01", "Inventory", 5.0), ("AV", "2024-W02", "Inventory", None), ("AV", "2024-W05", "Inventory", 2.0),
         ("AV", "2024-W05", "overkitting", 1.0)], "site_code string, week string, source string, total_cost double")
    got = {r.week: (r.weekly_cost, r.cost_4w) for r in waste.rolling_waste_cost(weekly).collect()}
    assert got == {"2024-W01": (5.0, 5.0), "2024-W02": (None, 5.0), "2024-W05": (3.0, 3.0)}
    priced = spark.createDataFrame(
        [("AV", "2024-W01", sku, units, price, 2024) for sku, units, price in
         [("A", 2, 3.0), ("B", 6, 1.0), ("C", 1, 9.0), ("C", 1, 1.0), ("D", 50, None)]],
        "site_code string, week string, sku_code string, waste_units long, price double, year int")
    top = waste.top_waste_skus(priced, top=2).orderBy("rank").collect()
    assert [(r.rank, r.sku_code, r.waste_cost) for r in top] == [(1, "C", 10.0), (2, "A", 6.0)]


def test_waste_cost_change_by_hand(spark, small):
    rows = [("AV", "2024-W01", "A", 10, 2.0), ("AV", "2024-W01", "B", 1, 5.0), ("AV", "2024-W02", "A", 12, 3.0),
            ("AV", "2024-W02", None, 1, 4.0), ("AV", "2024-W04", "A", 1, 1.0), ("AV", "2024-W02", "C", 9, None)]
    priced = spark.createDataFrame([(*r, 2024) for r in rows],
                                   "site_code string, week string, sku_code string, waste_units long, price double, year int")
    assert [tuple(r) for r in waste.waste_cost_change(priced).collect()] == [
        ("AV", "2024-W02", 25.0, 4.0, 12.0, 4.0, -5.0, 40.0)]
    for r in batch_jobs.waste_cost_change(spark, small).collect():
        assert abs(r.cost_before + r.volume_effect + r.price_effect + r.new_skus + r.gone_skus - r.cost) < 0.01
