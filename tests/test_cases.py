"""Hand-worked cases: small inputs whose expected results were worked out by hand.

All rows here are made up for the tests; names, codes and amounts are invented.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from opskpi.config import DEFAULT
from opskpi.functions import business_week, clean_supplier
from opskpi.operators import metrics, pricing, recruiting, revenue, throughput, waste
from opskpi.plans.pipeline import Pipeline, scorecard_columns_all_null
from opskpi.sources import SCHEMAS

A, B = DEFAULT.site_a.name, DEFAULT.site_b.name
IN_LOOKBACK = 1_720_000_000_000  # 2024-07-03, inside the lookback


def frame(spark, table, rows):
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def metric(site=A, week="2024-W10", year=2024, metric_id=129, name="Labour | Worked | Hours", n=None, d=None, t=None):
    return dict(site=site, week=week, year=year, metric_id=metric_id, metric=name, numerator=n, denominator=d, target=t)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_minutes_per_box_sums_per_row_ratios_and_targets(spark):
    mf = frame(spark, "metric_facts", [metric(n=10.0, d=100.0, t=5.0), metric(n=30.0, d=100.0, t=5.0)])
    row = one(metrics.weekly_kpis(mf))
    assert row.worked_mpb == pytest.approx(24.0)
    assert row.worked_mpb_target == pytest.approx(10.0)


def test_undefined_ratios_add_nothing(spark):
    mf = frame(spark, "metric_facts", [metric(n=10.0, d=0.0), metric(n=None, d=4.0), metric(n=1.0, d=None)])
    assert one(metrics.minutes_per_box(mf)).worked_mpb is None


def test_attrition_counts_missing_parts_as_zero(spark):
    rows = [metric(name="Leavers Voluntary | Staff", metric_id=203, n=2.0),
            metric(name="Headcount Active | Staff", metric_id=205, n=50.0)]
    assert one(metrics.attrition_rates(frame(spark, "metric_facts", rows))).staff_attrition_rate == pytest.approx(0.04)
    no_headcount = frame(spark, "metric_facts", rows[:1])
    assert one(metrics.attrition_rates(no_headcount)).staff_attrition_rate is None


def test_absence_rate(spark):
    rows = [metric(metric_id=114, name="Labour Order Filled | Staff", n=75.0),
            metric(metric_id=111, name="Labour Order Placed | Staff", n=100.0)]
    assert one(metrics.absence_rate(frame(spark, "metric_facts", rows))).absence_rate == pytest.approx(0.25)
    assert one(metrics.absence_rate(frame(spark, "metric_facts", rows[1:]))).absence_rate is None


def test_names_are_matched_exactly(spark):
    rows = [
        metric(name="Labour | Worked | Hours (legacy)", n=10.0, d=1.0),
        metric(name="Labour Order Filled | Agency", metric_id=201, n=5.0),
        metric(name="Labour Order Placed  | Agency", metric_id=202, n=10.0),
        metric(name="Labour | Worked | Support | Hours", metric_id=130, n=1.0, d=2.0),
    ]
    row = one(metrics.weekly_kpis(frame(spark, "metric_facts", rows)))
    assert row.worked_mpb is None
    assert row.agency_fill_rate is None
    assert row.support_mpb == pytest.approx(30.0)


def test_metric_trend_order_and_values(spark):
    rows = [
        metric(site=B, week="2024-W02", metric_id=9, name="Quality | Assembly | Error Rate [W-1]", n=1.0, d=4.0),
        metric(site=A, week="2024-W03", metric_id=131, name="Labour | Worked | Production | Hours", n=1.0, d=2.0),
        metric(site=A, week="2024-W01", metric_id=131, name="Labour | Worked | Production | Hours", n=1.0, d=4.0),
        metric(site=A, week="2023-W52", year=2023, metric_id=131, name="Labour | Worked | Production | Hours", n=1.0, d=1.0),
    ]
    out = [(r.site, r.week, r.value) for r in metrics.metric_trend(frame(spark, "metric_facts", rows)).collect()]
    assert out == [(A, "2024-W01", 15.0), (A, "2024-W03", 30.0), (B, "2024-W02", 0.25)]


@pytest.mark.parametrize("day,label", [
    (dt.date(2023, 12, 29), "2023-W52"), (dt.date(2023, 12, 30), "2024-W01"),
    (dt.date(2021, 1, 1), "2020-W53"), (dt.date(2024, 12, 28), "2025-W01"), (None, None),
])
def test_business_week(spark, day, label):
    df = spark.createDataFrame([(day,)], "d date")
    assert df.select(business_week("d").alias("w")).first().w == label


def test_clean_supplier(spark):
    values = ["Amber Foods av", "Amber Foods ", " BR", "Amber Foods HC03", "Amber Foods Av", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    out = [r.c for r in df.select(clean_supplier("s").alias("c")).collect()]
    assert out == ["Amber Foods", "Amber Foods ", "", "Amber Foods HC03", "Amber Foods", "Unmapped"]


def stock(qty, sku="PRO-1", po="P1", ms=IN_LOOKBACK, site="av", reason="DIS", cls="STOCK_DELETE", unit="U1"):
    return dict(site_code=site, sku_code=sku, unit_id=unit, po_id=po, qty=qty, event_class=cls, reason=reason,
                event_ms=ms, received_ms=ms)


def test_caps_apply_per_event_and_negatives_net(spark):
    ev = frame(spark, "stock_events", [stock(9_999_999), stock(10_000_000), stock(-9)])
    po = frame(spark, "po_lines", [])
    assert one(waste.inventory_waste(ev, po)).waste_units == 9_999_990


def test_sku_week_cap_only_in_its_week(spark):
    w13 = int(dt.datetime(2024, 3, 27, tzinfo=dt.timezone.utc).timestamp() * 1000)
    w14 = w13 + 7 * 86_400_000
    ev = frame(spark, "stock_events", [stock(3_000_000, sku="BAK-12-104471-1", ms=w13),
                                       stock(3_000_000, sku="BAK-12-104471-1", ms=w14)])
    rows = waste.inventory_waste(ev, frame(spark, "po_lines", [])).collect()
    assert [(r.week, r.waste_units) for r in rows] == [("2024-W14", 3_000_000)]
    capped = waste.capped_stock_events(ev).collect()
    assert [(r.week, r.cap) for r in capped] == [("2024-W13", "sku_week")]


def test_lookback_cut_at_midnight_utc(spark):
    cut = DEFAULT.lookback_start_ms
    ev = frame(spark, "stock_events", [stock(1, ms=cut - 1), stock(2, ms=cut)])
    assert one(waste.inventory_waste(ev, frame(spark, "po_lines", []))).waste_units == 2


def test_po_supplier_is_greatest_name(spark):
    po = frame(spark, "po_lines", [
        dict(po_id="P1", supplier="Zed av", event_ms=IN_LOOKBACK), dict(po_id="P1", supplier="Acme", event_ms=IN_LOOKBACK + 5),
        dict(po_id="P2", supplier="Old Co", event_ms=DEFAULT.lookback_start_ms - 1),
    ])
    ev = frame(spark, "stock_events", [stock(4, po="P1"), stock(6, po="P2")])
    out = {r.po_id: r.supplier for r in waste.inventory_waste(ev, po).collect()}
    assert out == {"P1": "Zed", "P2": "Unmapped"}


def test_supplier_listings_weight_prices(spark):
    skus = frame(spark, "skus", [dict(sku_id=1, sku_code="PRO-1", market="cen", supplier_ids=[7, 7, 7])])
    prices = frame(spark, "sku_prices", [
        dict(sku_id=1, sku_code="PRO-1", supplier_id=7, site_code="AV", week="2024-W10", price=10.0, market="cen", price_type="split"),
        dict(sku_id=1, sku_code="PRO-1", supplier_id=8, site_code="AV", week="2024-W10", price=20.0, market="cen", price_type="split"),
    ])
    weighted = pricing.weighted_split_prices(prices, skus)
    assert one(pricing.weekly_price(weighted)).price == pytest.approx(12.5)
    assert one(pricing.average_price(weighted)).price == pytest.approx(12.5)


def test_last_order_price_ties_and_zero_quantity(spark):
    line = dict(po_id="P", sku_code="PRO-1", site_label=A, week="2024-W10", total_price=10.0, quantity=2)
    po = frame(spark, "po_lines", [
        {**line, "event_ms": 100, "unit_price": 5.0}, {**line, "event_ms": 100, "unit_price": 6.0},
        {**line, "event_ms": 200, "unit_price": 9.0, "quantity": 0},
    ])
    assert one(pricing.last_order_price(po)).price == 6.0


def test_overproduction_units_by_kit_size(spark):
    op = frame(spark, "overproduction", [dict(site_code="AV", week="2024-W10", slot=1, kits_2=10, kits_3=5, kits_4=2)])
    pick = dict(week="2024-W10", region="cen", slot=1, recipe_code="R-1", sku_code="PRO-1", sku_name="x")
    pl = frame(spark, "picklist", [{**pick, "size": 2, "picks": 1}, {**pick, "size": 3, "picks": 2},
                                   {**pick, "size": 4, "picks": 3}, {**pick, "size": 5, "picks": 9}])
    assert one(waste.overproduction_waste(op, pl)).waste_units == 26


def test_priced_waste_collapses_rows_differing_by_po(spark):
    ledger_rows = [("AV", "2024-W10", "S", "PRO-1", "Inventory", "PRO", "U", po, 5) for po in ("P1", "P2")]
    ledger = spark.createDataFrame(ledger_rows, ", ".join(f"{c} {'bigint' if c == 'waste_units' else 'string'}"
                                                          for c in waste.LEDGER_COLUMNS))
    catalog = spark.createDataFrame([("PRO-1", "Beans", "Loose", "NO")], "sku_code string, sku_name string, packaging string, in_meal_kit string")
    t1 = spark.createDataFrame([("PRO-1", 1, "AV", "2024-W10", 2.0)], "sku_code string, sku_id bigint, site_code string, week string, price double")
    empty_code = spark.createDataFrame([], "sku_code string, price double")
    empty_week = spark.createDataFrame([], "week string, sku_code string, price double")
    priced = waste.priced_waste(ledger, catalog, t1, empty_code, empty_code, empty_week)
    assert one(waste.weekly_waste_cost(priced)).total_cost == pytest.approx(10.0)


def test_site_revenue_alias_default_and_fanout(spark):
    ship = frame(spark, "shipments", [
        dict(box_id=1, week="2024-W10", product_id=1, country="KX", retail_price=Decimal("50.00"),
             shipping_fee=Decimal("0.00"), parent_box_id=10, is_mealbox=True),
        dict(box_id=2, week="2024-W10", product_id=1, country="KY", retail_price=Decimal("30.00"),
             shipping_fee=Decimal("0.00"), parent_box_id=None, is_mealbox=True),
    ])
    track = frame(spark, "box_tracking", [dict(parent_box_id=10, site_code="AX", week="2024-W10", bag_size="2", lane="L")] * 2)
    out = {r.site_code: (r.boxes, float(r.revenue)) for r in revenue.site_revenue(revenue.box_revenue(ship, track)).collect()}
    assert out == {"AV": (1, 100.0), "BR": (1, 30.0)}


def test_waste_ratios(spark):
    cost = spark.createDataFrame([("AV", "2024-W10", "Inventory", 30.0), ("AV", "2024-W10", "overkitting", 10.0),
                                  ("AV", "2024-W11", "Inventory", 5.0)],
                                 "site_code string, week string, source string, total_cost double")
    rev = spark.createDataFrame([("2024-W10", "AV", 20, Decimal("1000.00"), Decimal("1000.00"))],
                                "week string, site_code string, boxes bigint, revenue decimal(38,2), revenue_incl_shipping decimal(38,2)")
    row = one(waste.waste_ratios(cost, rev))
    assert (row.site, row.week) == (A, "2024-W10")
    assert row.waste_revenue_share == pytest.approx(0.04)
    assert row.overproduction_cost_per_box == pytest.approx(0.5)
    assert row.stock_waste_cost_per_box == pytest.approx(1.5)
    assert row.waste_cost_per_box == pytest.approx(2.0)


def test_cost_per_box_ratio_of_sums_and_raw_exclusion(spark):
    base = dict(cluster="GLOBAL", country_group="G1", country="KZ", week="2024-W10")
    pc = frame(spark, "pack_costs", [
        {**base, "site_raw": A, "cost": Decimal("100.00"), "boxes": 10},
        {**base, "site_raw": A, "cost": Decimal("100.00"), "boxes": 40},
        {**base, "site_raw": "Derrow", "cost": Decimal("1.00"), "boxes": 1},
        {**base, "site_raw": None, "cost": Decimal("1.00"), "boxes": 1},
        {**base, "site_raw": "GRV", "country": "UQ", "cost": Decimal("9.00"), "boxes": 3},
    ])
    out = {r.site: r.pack_cost_per_box for r in revenue.cost_per_box(pc).collect()}
    assert out == {A: pytest.approx(4.0), "Greyfield": pytest.approx(3.0)}


def test_weekly_throughput_mean_of_producing_hours(spark):
    def minute(h, boxes, m=0):
        at = dt.datetime(2024, 3, 5, h, m)
        return dict(site=A, line_area="L1", minute_at=at, week="2024-W10", boxes=boxes, received_at=at)
    lm = frame(spark, "line_minutes", [minute(8, 10), minute(8, 20, 1), minute(9, 50), minute(22, 99)])
    row = one(throughput.weekly_throughput(throughput.hourly_throughput(lm)))
    assert row.boxes_per_hour == pytest.approx(40.0)


def routes(spark, rows):
    bt = frame(spark, "box_tracking", [dict(parent_box_id=i, site_code="AV", week="2024-W10", bag_size=b, lane=l,
                                             meals=m, addons=a) for i, (b, l, m, a) in enumerate(rows)])
    return one(throughput.routes_and_complexity(bt))


def test_routes_and_complexity(spark):
    row = routes(spark, [("2", "L1", "1 2", "101-2001"), ("3", "L2", "1", "101-55"), ("2", "L3", None, "102")])
    assert (row.routes, row.product_complexity) == (2, 6)


def test_recipe_variants_can_collide(spark):
    row = routes(spark, [("2", "L1", "11", None), ("21", "L1", "1", None)])
    assert row.product_complexity == 1


def opening(oid, status, opened, closed=None, sub="CEN AVA", office="Central", job_status="open"):
    return dict(subdivision=sub, office=office, job_id=1, job_status=job_status, opening_id=oid,
                opening_status=status, open_date=opened, closed_date=closed)


VACANCY_CASE = [
    opening(1, "open", dt.date(2023, 12, 12)),            # 2023-W50
    opening(2, "open", dt.date(2024, 1, 9)),              # 2024-W02
    opening(3, "closed", dt.date(2024, 1, 2), dt.date(2024, 1, 16)),  # opened W01, closed W03
]


def test_vacancy_report_accumulates_by_dated_week(spark):
    out = [(r.week, r.vacancies) for r in recruiting.vacancy_report(frame(spark, "openings", VACANCY_CASE)).collect()]
    assert out == [("2024-W03", 2), ("2024-W02", 2)]


def test_null_status_lifts_every_week(spark):
    rows = VACANCY_CASE + [opening(4, None, dt.date(2024, 1, 2), job_status="Open ")]
    out = [(r.week, r.vacancies) for r in recruiting.vacancy_report(frame(spark, "openings", rows)).collect()]
    assert out == [("2024-W03", 3), ("2024-W02", 3)]


def test_open_positions_history_counts_open_at_friday(spark):
    rows = [opening(3, "closed", dt.date(2024, 1, 2), dt.date(2024, 1, 16)), opening(3, "closed", dt.date(2024, 1, 2), dt.date(2024, 1, 16))]
    hist = {r.week: r.open_positions for r in recruiting.open_positions_history(frame(spark, "openings", rows)).collect()}
    assert len(hist) == 83
    assert (hist["2023-W52"], hist["2024-W01"], hist["2024-W02"], hist["2024-W03"]) == (0, 1, 1, 0)


def test_opening_site_ignores_case_and_trailing_spaces(spark):
    df = frame(spark, "openings", [opening(1, "open", None, sub="cen ops ", office="BRENMOOR, CENTRAL"),
                                   opening(2, "open", None, sub="CEN XYZ", office="Central")])
    out = {r.subdivision: r.site for r in recruiting.opening_sites(df).collect()}
    assert out == {"cen ops ": B, "CEN XYZ": None}


def test_scorecard_joins_weekly_blocks(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    card = Pipeline(spark, folder).site_scorecard()
    assert card.columns[:2] == ["site", "week"] and len(card.columns) == 31
    assert card.count() == Pipeline(spark, folder).weekly_kpis.count()
    keys = [(r.site, r.week or "") for r in card.select("site", "week").collect()]
    assert keys == sorted(keys)
    assert scorecard_columns_all_null(card) == []
