"""Watching the weekly figures: hand-worked series, and searches without shortcuts over the test tables.

All hand-worked rows are made up for the tests.
"""

from __future__ import annotations

import os
import statistics
from collections import defaultdict

import pytest

from opskpi.config import DEFAULT, KPI_COLUMNS
from opskpi.functions.weeks import business_week_py, week_start_py, weeks_between
from opskpi.operators import monitoring, waste
from opskpi.plans import queries
from opskpi.plans.pipeline import Pipeline

from test_cases import frame


def kpi_rows(spark, values, site="Ashby Vale", measure="worked_mpb"):
    """Weekly KPI rows with one measure set, from {week: value}."""
    schema = "site string, week string, " + ", ".join(f"{c} double" for c in KPI_COLUMNS)
    return spark.createDataFrame(
        [(site, week, *[value if c == measure else None for c in KPI_COLUMNS]) for week, value in values.items()], schema)


def test_alerts_of_one_series(spark):
    weeks = weeks_between("2024-W01", "2024-W20")
    values = dict(zip(weeks, [10.0, 12.0, 10.0, 12.0, 11.0, 30.0, 11.0]))
    values[weeks[12]] = 1.0   # of the eight weeks before it, W05 to W07 alone have values
    got = {r.week: r for r in monitoring.kpi_alerts(kpi_rows(spark, values)).collect()}
    assert sorted(got) == weeks[4:7]
    assert (got[weeks[4]].baseline_weeks, got[weeks[4]].mean, got[weeks[4]].alert) == (4, 11.0, "none")
    assert got[weeks[4]].deviation == pytest.approx(statistics.stdev([10, 12, 10, 12]))
    assert (got[weeks[5]].alert, got[weeks[6]].alert) == ("high", "none")


def test_a_steady_series_raises_no_alert_until_it_moves(spark):
    weeks = weeks_between("2024-W01", "2024-W09")
    values = dict(zip(weeks, [0.1] * 8 + [0.0999]))
    got = {r.week: r.alert for r in monitoring.kpi_alerts(kpi_rows(spark, values)).collect()}
    assert [got[w] for w in weeks[4:]] == ["none"] * 4 + ["low"]


def test_alerts_equal_a_search_over_all_weeks(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    series = defaultdict(dict)
    for r in queries.weekly_kpis_all_sites(spark, folder).where("week is not null").collect():
        for measure in monitoring.MEASURES:
            if r[measure] is not None:
                series[r.site, measure][week_start_py(r.week)] = r[measure]
    expected = {}
    for (site, measure), values in series.items():
        for day, value in values.items():
            base = [v for d, v in values.items() if 0 < (day - d).days <= 56]
            if len(base) >= 4:
                expected[site, business_week_py(day), measure] = (value, len(base), statistics.mean(base), statistics.stdev(base))
    got = {(r.site, r.week, r.measure): r for r in queries.kpi_alerts(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, (value, n, mean, deviation) in expected.items():
        row = got[key]
        assert (row.value, row.baseline_weeks) == (value, n)
        assert (row.mean, row.deviation) == (pytest.approx(mean), pytest.approx(deviation, abs=1e-9))
        assert row.alert == ("high" if value > mean + 3 * deviation + 1e-9 else "low" if value < mean - 3 * deviation - 1e-9 else "none")


def test_level_shifts_are_found_and_noise_is_left(spark):
    weeks = weeks_between("2024-W01", "2024-W30")
    noise = [0.1, -0.1, 0.05, -0.05, 0.0]
    moved = {w: (5.0 if k < 12 else 9.0) + noise[k % 5] for k, w in enumerate(weeks)}
    rows = kpi_rows(spark, moved).union(kpi_rows(spark, {w: 5 + noise[k % 5] for k, w in enumerate(weeks)}, "Quiet")).union(
        kpi_rows(spark, dict.fromkeys(weeks, 3.0), "Constant")).union(
        kpi_rows(spark, dict(zip(weeks, [1.0] * 4 + [2.0] * 4)), "Exact"))
    got = defaultdict(list)
    for r in monitoring.kpi_level_shifts(rows).orderBy("from_week").collect():
        got[r.site].append((r.from_week, r.to_week, r.weeks, r.shift))
    assert [p[:3] for p in got["Ashby Vale"]] == [(weeks[0], weeks[11], 12), (weeks[12], weeks[29], 18)]
    assert got["Ashby Vale"][0][3] is None and got["Ashby Vale"][1][3] == pytest.approx(4.0, abs=0.05)
    assert [len(got[site]) for site in ("Quiet", "Constant", "Exact")] == [1, 1, 2]


def test_meals_of_three_boxes(spark):
    def box(parent, meals, site="AV"):
        return dict(parent_box_id=parent, site_code=site, week="2024-W05", bag_size="2", lane="L", meals=meals, addons=None)

    boxes = [box(1, "1 2"), box(2, "2 1  1"), box(3, "1 3"), box(3, "1 3"), box(4, "1 2", "BR"), box(5, None)]
    got = monitoring_pairs(spark, boxes)
    assert got == {("1", "2"): (2, pytest.approx(2 / 3)), ("1", "3"): (1, pytest.approx(1 / 3))}


def monitoring_pairs(spark, boxes):
    from opskpi.operators.throughput import meal_pairs

    return {(r.meal_a, r.meal_b): (r.boxes, r.share) for r in meal_pairs(frame(spark, "box_tracking", boxes)).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_last_week(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    boxes = {(r.site_code, r.week): r.boxes for r in queries.site_revenue(spark, path).collect()}
    rows = queries.box_forecast(spark, path).collect()
    weeks = weeks_between("2023-W52", "2025-W01")
    assert {(r.site_code, r.week) for r in rows} == {(s, w) for s, _ in boxes for w in weeks[1:]}
    before = dict(zip(weeks[1:], weeks))
    known = [r for r in rows if r.week != "2025-W01"]
    assert all(r.actual == boxes.get((r.site_code, r.week), 0) for r in known)
    assert all(r.actual is None for r in rows if r.week == "2025-W01") and all(r.forecast >= 0 for r in rows)
    missed = sum(abs(r.forecast - r.actual) for r in known)
    assert missed <= 0.9 * sum(abs(boxes.get((r.site_code, before[r.week]), 0) - r.actual) for r in known)


def test_forecast_does_not_look_ahead(spark):
    weeks = weeks_between("2024-W01", "2024-W12")
    schema = "site_code string, week string, boxes long"

    def forecast(last):
        rows = [("AV", w, 100 + k % 3) for k, w in enumerate(weeks[:-1])] + [("AV", weeks[-1], last)]
        got = monitoring.box_forecast(spark.createDataFrame(rows, schema), weeks[0], weeks[-1], weeks[4]).collect()
        return {r.week: r.forecast for r in got}

    low, high = forecast(1), forecast(9000)
    assert {w for w in low if low[w] != high[w]} == {"2024-W13"}


def test_price_as_of_the_week(spark):
    ledger = spark.createDataFrame(
        [("AV", "2024-W01", "", "SKU-1", "Inventory", "SKU", "", "", 10), ("AV", "2024-W02", "", "SKU-1", "Inventory", "SKU", "a", "", 4),
         ("AV", "2024-W02", "", "SKU-1", "Inventory", "SKU", "b", "", 6), ("BR", "2023-W50", "", "SKU-1", "Inventory", "SKU", "", "", 1),
         ("BR", "2024-W02", "", "SKU-1", "overkitting", "SKU", "", "", 5), ("BR", "2024-W02", "", "SKU-2", "overkitting", "SKU", "", "", 3)],
        "site_code string, week string, supplier string, sku_code string, source string, sku_category string, unit_id string, "
        "po_id string, waste_units long")
    catalog = spark.createDataFrame([("SKU-1", "NO"), ("SKU-2", "NO"), ("SKU-2", "YES")], "sku_code string, in_meal_kit string")
    second, ninth = 1_704_153_600_000, 1_704_758_400_000  # 2 and 9 January 2024
    lines = [dict(po_id="P", event_ms=ms, sku_code="SKU-1", site_label="Brenmoor", week="2024-W01", unit_price=price, quantity=1,
                  total_price=1.0) for ms, price in ((second, 2.0), (ninth, None), (ninth, 3.0))]
    got = waste.waste_price_as_of(ledger, catalog, frame(spark, "po_lines", lines)).collect()
    assert {(r.site_code, r.week, r.source, r.sku_code): (r.waste_units, r.priced_ms, r.price, r.cost) for r in got} == {
        ("AV", "2024-W01", "Inventory", "SKU-1"): (10, second, 2.0, 20.0),
        ("AV", "2024-W02", "Inventory", "SKU-1"): (10, ninth, 3.0, 30.0),
        ("BR", "2023-W50", "Inventory", "SKU-1"): (1, None, None, None),
        ("BR", "2024-W02", "overkitting", "SKU-2"): (3, None, None, None),
    }


def test_prices_as_of_equal_a_search_over_all_lines(spark, data_root):
    p = Pipeline(spark, os.path.join(data_root, "sf0.01"))
    lines = defaultdict(list)
    for r in waste.valid_order_lines(p.t.po_lines).select("sku_code", "event_ms", "unit_price").collect():
        lines[r.sku_code].append((r.event_ms, r.unit_price is not None, r.unit_price or 0.0))
    got = queries.waste_price_as_of(spark, p.data_dir).collect()
    assert got
    for r in got:
        end = ((week_start_py(r.week) - week_start_py("1970-W02")).days + 9) * 86_400_000  # 1970-W02 opens on 3 January
        best = max((x for x in lines[r.sku_code] if x[0] < end), default=None)
        assert (r.priced_ms, r.price) == ((None, None) if best is None else (best[0], best[2] if best[1] else None))


def test_quantity_limits_follow_the_weeks_before(spark):
    def event(week, qty, **other):
        ms = (week_start_py(week) - week_start_py("1970-W02")).days * 86_400_000 + 3 * 86_400_000
        return dict(dict(site_code="av", sku_code="BAK-1", qty=qty, event_class="STOCK_DELETE", reason="dis", event_ms=ms,
                         received_ms=ms), **other)

    rows = [event("2024-W01", q) for q in range(1, 301)] + [event("2024-W02", 20), event("2024-W02", 5000), event("2024-W02", 5000),
            event("2024-W02", -4), event("2024-W14", 7), event("2024-W30", 7), event("2024-W02", 9, site_code="zz")]
    got = {r.week: r for r in waste.quantity_limits(frame(spark, "stock_events", rows)).collect()}
    assert sorted(got) == ["2024-W02", "2024-W14"]
    assert 296 <= got["2024-W02"].usual_high <= 299 and got["2024-W02"].quantity_limit == 10 * got["2024-W02"].usual_high
    assert (got["2024-W02"].events, got["2024-W02"].over_limit, got["2024-W14"].events) == (3, 2, 1)


def test_year_on_year_holds_both_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = {(r.site, r.week, r.measure): r for r in queries.scorecard_year_on_year(spark, folder).collect()}
    now = queries.site_scorecard(spark, folder).where("week is not null").collect()
    then = {(r.site, r.week): r for r in queries.site_scorecard(spark, folder, DEFAULT.year_earlier()).collect()}
    assert len(rows) == 28 * len({(r.site, r.week) for r in now})
    for (site, week, measure), row in rows.items():
        earlier = then.get((site, f"{int(week[:4]) - 1}{week[4:]}"))
        assert row.value_last_year == (None if earlier is None or earlier[measure] is None else pytest.approx(earlier[measure]))
    for r in now:
        for measure in ("worked_mpb", "waste_cost_per_box", "routes"):
            assert rows[r.site, r.week, measure].value == (None if r[measure] is None else pytest.approx(r[measure]))
    assert any(r.change is not None for r in rows.values())
