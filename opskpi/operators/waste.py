"""Waste of the compared sites: stock deletions and surplus meal kits, valued by fallback prices.

Pipeline: stock events pass the waste and data-quality rules and are summed per ledger key
(`inventory_waste`); surplus kits are exploded through the menu pick list into ingredient units
(`overproduction_waste`); both are appended into one ledger (`waste_ledger`); the ledger gets SKU
details, calendar columns and the first available of four prices (`priced_waste`); and costs are
summed per site, week and source (`weekly_waste_cost`).

Every step aggregates before it joins where the result allows, and joins only on keys; the
lookback filter compares raw epoch milliseconds so it reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opskpi.config import DEFAULT, KpiConfig
from opskpi.functions.aggregates import null_spread_join
from opskpi.functions.rules import clean_supplier, site_name_of_code
from opskpi.functions.weeks import MS_PER_DAY, business_week_of_ms, week_calendar, week_index, week_start
from opskpi.operators.pricing import valid_order_lines

LEDGER_COLUMNS = [
    "site_code", "week", "supplier", "sku_code", "source", "sku_category", "unit_id", "po_id", "waste_units",
]
PRICED_COLUMNS = [
    "site_code", "week", "supplier", "sku_code", "waste_units", "source", "sku_category", "unit_id",
    "sku_name", "packaging", "price", "month", "quarter", "year",
]
INVENTORY, OVERKITTING = "Inventory", "overkitting"


# ---------------------------------------------------------------------------------------------
# Purchase orders and suppliers


def po_supplier(po_lines: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Supplier of each PO with an event in the lookback: the greatest name seen (code-point order)."""
    recent = po_lines.where(F.col("event_ms") >= F.lit(cfg.lookback_start_ms))
    return recent.groupBy("po_id").agg(F.max("supplier").alias("supplier"))


def supplier_names(po_lines: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Every distinct raw supplier value with its cleaned name."""
    raw = po_lines.select(F.col("supplier").alias("supplier_raw")).distinct()
    return raw.withColumn("supplier_clean", clean_supplier("supplier_raw", cfg))


def supplier_name_variants(po_lines: DataFrame) -> DataFrame:
    """POs whose lines spell the supplier in two or more ways, with the name the max rule picks."""
    return (
        po_lines.where(F.col("supplier").isNotNull())
        .groupBy("po_id")
        .agg(F.count_distinct("supplier").alias("variants"), F.max("supplier").alias("chosen"))
        .where(F.col("variants") >= 2)
    )


# ---------------------------------------------------------------------------------------------
# Stock waste


def _stock_rule_conditions(cfg: KpiConfig, site_codes: tuple[str, ...] | None) -> Column:
    """Row rules shared by every stock-waste view, except the two quantity caps."""
    prefixes = None
    for p in cfg.excluded_sku_prefixes:
        test = F.col("sku_code").startswith(p)
        prefixes = test if prefixes is None else prefixes | test
    cond = (
        (F.col("event_class") == cfg.waste_event_class)
        & F.upper(F.col("reason")).isin(*cfg.waste_reasons)
        & (F.col("event_ms") >= F.lit(cfg.lookback_start_ms))
        & ~prefixes
    )
    if site_codes is None:
        return cond & F.col("site_code").isNotNull()
    return cond & F.col("site_code").isin(*site_codes)


def _sku_week_capped(cfg: KpiConfig) -> Column:
    week, sku, cap = cfg.sku_week_cap
    return (F.col("week") == week) & (F.col("sku_code") == sku) & (F.col("qty") >= cap)


def stock_waste_rows(stock_events: DataFrame, cfg: KpiConfig = DEFAULT, all_sites: bool = False) -> DataFrame:
    """Stock events that count as waste, with their business week.

    Without `all_sites` only the compared sites' lower-case codes pass. Both quantity caps apply
    per event: the general cap, and the tighter cap of one SKU in one week.
    """
    codes = None if all_sites else tuple(s.code.lower() for s in cfg.compared_sites)
    kept = stock_events.where(_stock_rule_conditions(cfg, codes) & (F.col("qty") < cfg.qty_cap))
    kept = kept.withColumn("week", business_week_of_ms("event_ms"))
    return kept.where(~F.coalesce(_sku_week_capped(cfg), F.lit(False)))


def capped_stock_events(stock_events: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Waste events that only the outlier caps remove, tagged with the cap that removed them."""
    codes = tuple(s.code.lower() for s in cfg.compared_sites)
    rows = stock_events.where(_stock_rule_conditions(cfg, codes) & F.col("qty").isNotNull())
    rows = rows.withColumn("week", business_week_of_ms("event_ms"))
    cap = F.when(F.col("qty") >= cfg.qty_cap, F.lit("general")).when(_sku_week_capped(cfg), F.lit("sku_week"))
    return rows.select("site_code", "sku_code", "po_id", "qty", "event_ms", "week", cap.alias("cap")).where(
        F.col("cap").isNotNull()
    )


def inventory_waste(stock_events: DataFrame, po_lines: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Stock waste units per upper-cased site, week, supplier, SKU, handling unit and PO.

    Negative quantities net off inside a group. The supplier comes from the PO (greatest name in
    the lookback, cleaned); events without a known PO are 'Unmapped'. Events are summed per
    (site, week, sku, unit, po) before the supplier lookup, so the join sees one row per group.
    """
    return stock_ledger(ledger_groups(stock_waste_rows(stock_events, cfg)), po_lines, cfg)


LEDGER_GROUP_KEYS = ["site_code", "week", "sku_code", "unit_id", "po_id"]


def ledger_groups(rows: DataFrame) -> DataFrame:
    """Waste units of stock-waste rows summed per upper-cased site, week, SKU, handling unit and PO."""
    return rows.groupBy(F.upper("site_code").alias("site_code"), "week", "sku_code", "unit_id", "po_id").agg(
        F.sum("qty").alias("waste_units")
    )


def stock_ledger(pre: DataFrame, po_lines: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Ledger rows of summed stock waste groups, with each PO's cleaned supplier attached."""
    return supplied_ledger(pre, po_supplier(po_lines, cfg), cfg)


def supplied_ledger(pre: DataFrame, suppliers: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """As `stock_ledger`, with the suppliers of `po_supplier` at hand."""
    joined = null_spread_join(pre, suppliers, "po_id", ["unit_id", "sku_code"])
    # A PO has one supplier, so adding it to the group key changes no group.
    supplier = F.coalesce(clean_supplier("supplier", cfg), F.lit("Unmapped"))
    return joined.select(
        "site_code", "week", supplier.alias("supplier"), "sku_code", F.lit(INVENTORY).alias("source"),
        F.substring("sku_code", 1, 3).alias("sku_category"), "unit_id", "po_id", "waste_units",
    )


def stock_waste_all_sites(stock_events: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Weekly stock waste units and events per upper-cased site code, across the whole network."""
    rows = stock_waste_rows(stock_events, cfg, all_sites=True)
    return rows.groupBy(F.upper("site_code").alias("site_code"), "week").agg(
        F.sum("qty").alias("waste_units"), F.count(F.lit(1)).alias("events")
    )


# ---------------------------------------------------------------------------------------------
# Catalog, pick list and surplus kits


def sku_catalog(skus: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Distinct (code, name, packaging) of the home market, flagging SKUs packed into meal kits."""
    distinct = skus.where(F.col("market") == cfg.market).select("sku_code", "sku_name", "packaging").distinct()
    flag = F.when(F.col("packaging").startswith("Meal Kit"), F.lit("YES")).otherwise(F.lit("NO"))
    return distinct.withColumn("in_meal_kit", flag)


def recipe_picklist(picklist: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Distinct menu pick list of the home region without test meals (recipe code not kept)."""
    kept = picklist.where(
        (F.col("week") >= cfg.picklist_floor_week)
        & (F.col("region") == cfg.menu_region)
        & ~F.col("recipe_code").contains(cfg.test_meal_marker)
    )
    return kept.select(
        "week", F.upper("region").alias("region"), "slot", "sku_code", "size", "picks", "sku_name"
    ).distinct()


def overproduction_kits(overproduction: DataFrame) -> DataFrame:
    """Surplus kits per upper-cased site code and week, by kit size, with distinct slots."""
    return overproduction.groupBy(F.upper("site_code").alias("site_code"), "week").agg(
        F.sum("kits_2").cast("long").alias("kits_2"),
        F.sum("kits_3").cast("long").alias("kits_3"),
        F.sum("kits_4").cast("long").alias("kits_4"),
        F.count_distinct("slot").alias("slots"),
    )


def overproduction_waste(overproduction: DataFrame, picklist: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Ingredient units wasted by surplus kits, per site code (as stored), week and SKU.

    Units = picks x surplus kits of the pick's size. Surplus kits are first summed per (site,
    week, slot), which leaves every sum unchanged and shrinks the join input to one row per slot.
    """
    kit_cols = [c for _, c in cfg.kit_columns]
    kits = overproduction.groupBy("site_code", "week", "slot").agg(*[F.sum(c).alias(c) for c in kit_cols])
    picks = recipe_picklist(picklist, cfg).select("week", "slot", "sku_code", "size", "picks")
    joined = kits.join(picks, ["week", "slot"], "left")
    kit = None
    for size, column in cfg.kit_columns:
        kit = F.when(F.col("size") == size, F.col(column)) if kit is None else kit.when(F.col("size") == size, F.col(column))
    term = F.col("picks").cast("long") * kit.cast("long")
    return joined.groupBy("site_code", "week", "sku_code").agg(F.sum(term).alias("waste_units"))


def waste_ledger(inventory: DataFrame, overproduced: DataFrame) -> DataFrame:
    """Stock and surplus-kit waste appended into one nine-column ledger, tagged by source."""
    kits = overproduced.select(
        "site_code", "week", F.lit("").alias("supplier"), "sku_code", F.lit(OVERKITTING).alias("source"),
        F.substring("sku_code", 1, 3).alias("sku_category"), F.lit("").alias("unit_id"),
        F.lit("").alias("po_id"), "waste_units",
    )
    return inventory.select(*LEDGER_COLUMNS).unionByName(kits)


# ---------------------------------------------------------------------------------------------
# Valuing the waste


def priced_waste(ledger: DataFrame, catalog: DataFrame, tier1: DataFrame, tier2: DataFrame, tier3: DataFrame,
                 tier4: DataFrame) -> DataFrame:
    """Ledger rows with SKU details, calendar columns and the first non-null of four prices.

    Keeps positive units, and surplus-kit rows only for SKUs packed into meal kits. Each match of
    a lookup gives its own row; the PO is dropped before the final distinct, so rows differing
    only by PO collapse.
    """
    # All that depends on the SKU alone is one lookup, so the ledger is shuffled for it once.
    p2 = tier2.select("sku_code", F.col("price").alias("p2"))
    p3 = tier3.select("sku_code", F.col("price").alias("p3"))
    by_sku = catalog.join(p2, "sku_code", "full").join(p3, "sku_code", "full")
    rows = ledger.where(F.col("waste_units") > 0).join(by_sku, "sku_code", "left")
    rows = rows.where((F.col("source") != OVERKITTING) | (F.col("in_meal_kit") == "YES"))
    p1 = tier1.select("sku_code", "site_code", "week", F.col("price").alias("p1"))
    p4 = tier4.select("sku_code", "week", F.col("price").alias("p4"))
    rows = rows.join(p1, ["sku_code", "site_code", "week"], "left").join(p4, ["sku_code", "week"], "left")
    cal = week_calendar("week")
    return rows.select(
        "site_code", "week", "supplier", "sku_code", "waste_units", "source", "sku_category", "unit_id",
        "sku_name", "packaging", F.coalesce("p1", "p2", "p3", "p4").alias("price"),
        cal["month"].alias("month"), cal["quarter"].alias("quarter"), cal["year"].alias("year"),
    ).distinct()


def _cost() -> Column:
    return F.col("waste_units") * F.col("price")


def weekly_waste_cost(priced: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Waste cost of the report year per site, week and source; unpriced rows add nothing."""
    return priced.where(F.col("year") == cfg.report_year).groupBy("site_code", "week", "source").agg(
        F.sum(_cost()).alias("total_cost")
    )


def top_waste_skus(priced: DataFrame, cfg: KpiConfig = DEFAULT, top: int = 10) -> DataFrame:
    """The `top` SKUs with the highest waste cost per site and week of the report year."""
    costs = (
        priced.where((F.col("year") == cfg.report_year) & F.col("sku_code").isNotNull() & F.col("price").isNotNull())
        .groupBy("site_code", "week", "sku_code")
        .agg(F.sum(_cost()).alias("waste_cost"))
    )
    order = Window.partitionBy("site_code", "week").orderBy(F.col("waste_cost").desc(), F.col("sku_code").asc())
    return (
        costs.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("site_code", "week", "rank", "sku_code", "waste_cost")
    )


def rolling_waste_cost(weekly_cost: DataFrame, weeks: int = 4) -> DataFrame:
    """Weekly waste cost per site and its sum over the current and previous `weeks - 1` weeks."""
    weekly = weekly_cost.groupBy("site_code", "week").agg(F.sum("total_cost").alias("weekly_cost"))
    window = Window.partitionBy("site_code").orderBy("_i").rangeBetween(-(weeks - 1), 0)
    return weekly.withColumn("_i", week_index("week")).select(
        "site_code", "week", "weekly_cost", F.sum("weekly_cost").over(window).alias("cost_4w")
    )


def waste_by_supplier(priced: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Stock waste units and cost per site and cleaned supplier in the report year."""
    rows = priced.where((F.col("source") == INVENTORY) & (F.col("year") == cfg.report_year))
    return rows.groupBy("site_code", "supplier").agg(
        F.sum("waste_units").alias("waste_units"), F.sum(_cost()).alias("waste_cost")
    )


def waste_by_category(priced: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Waste units and cost per site, week, source and SKU category in the report year."""
    rows = priced.where(F.col("year") == cfg.report_year)
    return rows.groupBy("site_code", "week", "source", "sku_category").agg(
        F.sum("waste_units").alias("waste_units"), F.sum(_cost()).alias("waste_cost")
    )


def unpriced_waste(priced: DataFrame) -> DataFrame:
    """Waste no price tier values, per site, week and source (all years)."""
    return priced.where(F.col("price").isNull()).groupBy("site_code", "week", "source").agg(
        F.count_distinct("sku_code").alias("skus"), F.sum("waste_units").alias("waste_units")
    )


def price_tier_coverage(ledger: DataFrame, tier1: DataFrame, tier2: DataFrame, tier3: DataFrame,
                        tier4: DataFrame) -> DataFrame:
    """How many wasted SKUs per site, week and source take their price from each tier (0: none)."""
    wasted = (
        ledger.where((F.col("waste_units") > 0) & F.col("sku_code").isNotNull())
        .select("site_code", "week", "source", "sku_code")
        .distinct()
    )

    def has(tier: DataFrame, keys: list[str], flag: str) -> DataFrame:
        return tier.where(F.col("price").isNotNull()).select(*keys).distinct().withColumn(flag, F.lit(True))

    flagged = (
        wasted.join(has(tier1, ["sku_code", "site_code", "week"], "t1"), ["sku_code", "site_code", "week"], "left")
        .join(has(tier2, ["sku_code"], "t2"), "sku_code", "left")
        .join(has(tier3, ["sku_code"], "t3"), "sku_code", "left")
        .join(has(tier4, ["sku_code", "week"], "t4"), ["sku_code", "week"], "left")
    )
    tier = (
        F.when(F.col("t1"), 1).when(F.col("t2"), 2).when(F.col("t3"), 3).when(F.col("t4"), 4).otherwise(0)
    )
    return flagged.groupBy("site_code", "week", "source", tier.alias("tier")).agg(F.count(F.lit(1)).alias("skus"))


def waste_ratios(weekly_cost: DataFrame, site_revenue: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Waste as a fraction of revenue and waste cost per box, by source and in total.

    Waste in a site-week without revenue disappears (inner join). Site codes other than the
    compared sites' merge under a null site name.
    """
    revenue = site_revenue.select(
        "site_code", "week", F.col("revenue").cast("double").alias("_rev"), F.col("boxes").cast("double").alias("_boxes")
    )
    pairs = weekly_cost.join(revenue, ["site_code", "week"], "inner").where(F.col("week") >= cfg.ratio_floor_week)
    share = F.try_divide(F.col("total_cost"), F.col("_rev"))
    per_box = F.try_divide(F.col("total_cost"), F.col("_boxes"))
    return pairs.groupBy(site_name_of_code("site_code", cfg).alias("site"), "week").agg(
        F.sum(share).alias("waste_revenue_share"),
        F.max(F.when(F.col("source") == OVERKITTING, per_box)).alias("overproduction_cost_per_box"),
        F.max(F.when(F.col("source") == INVENTORY, per_box)).alias("stock_waste_cost_per_box"),
        F.sum(per_box).alias("waste_cost_per_box"),
    )


def waste_restatement(stock_events: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Stock waste units of each site and week as known at its close, one and two weeks later, and now."""
    rows = stock_waste_rows(stock_events, cfg)
    close_ms = (F.unix_date(week_start("week")) + 7).cast("long") * MS_PER_DAY

    def known(days: int) -> Column:
        in_time = F.col("received_ms") < close_ms + days * MS_PER_DAY
        return F.coalesce(F.sum(F.when(in_time, F.col("qty"))), F.lit(0))

    sums = rows.groupBy(F.upper("site_code").alias("site_code"), "week").agg(
        known(0).alias("units_at_close"), known(7).alias("units_after_1w"), known(14).alias("units_after_2w"),
        F.coalesce(F.sum("qty"), F.lit(0)).alias("units_final"))
    changed = (F.col("units_final") - F.col("units_at_close")).cast("double")
    return sums.withColumn("restated_share", F.try_divide(changed, F.col("units_final").cast("double")))


def waste_cost_change(priced: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Why each site's waste cost moved since the week before: volume, price, new and gone SKUs.

    Every SKU's week stands once as this week and once as the week before of the next, so one
    aggregate pairs the two without a join.
    """
    skus = priced.where((F.col("year") == cfg.report_year) & F.col("price").isNotNull()).groupBy(
        "site_code", "week", "sku_code").agg(F.sum("waste_units").cast("double").alias("u"), F.sum(_cost()).alias("c"))
    numbered = skus.withColumn("_i", week_index("week"))
    as_now = numbered.select("site_code", "_i", "sku_code", "week", F.col("u").alias("u1"), F.col("c").alias("c1"),
                             F.lit(None).cast("double").alias("u0"), F.lit(None).cast("double").alias("c0"))
    as_before = numbered.select("site_code", (F.col("_i") + 1).alias("_i"), "sku_code", F.lit(None).cast("string").alias(
        "week"), F.lit(None).cast("double").alias("u1"), F.lit(None).cast("double").alias("c1"),
        F.col("u").alias("u0"), F.col("c").alias("c0"))
    pairs = as_now.unionByName(as_before).groupBy("site_code", "_i", "sku_code").agg(
        *[F.max(c).alias(c) for c in ("week", "u1", "c1", "u0", "c0")])
    both = F.col("u1").isNotNull() & F.col("u0").isNotNull()
    old_price, new_price = F.col("c0") / F.col("u0"), F.col("c1") / F.col("u1")

    def effect(of: Column, when: Column, name: str) -> Column:
        total = F.coalesce(F.sum(F.when(when, of)), F.lit(0.0))
        return F.when(F.abs(total) < 0.001, F.lit(0.0)).otherwise(total).alias(name)

    return pairs.groupBy("site_code", "_i").agg(
        F.max("week").alias("week"), F.sum("c0").alias("cost_before"),
        effect((F.col("u1") - F.col("u0")) * old_price, both, "volume_effect"),
        effect(F.col("u1") * (new_price - old_price), both, "price_effect"),
        effect(F.col("c1"), F.col("u0").isNull(), "new_skus"), effect(-F.col("c0"), F.col("u1").isNull(), "gone_skus"),
        F.sum("c1").alias("cost"),
    ).where(F.col("cost").isNotNull() & F.col("cost_before").isNotNull()).select(
        "site_code", "week", "cost_before", "volume_effect", "price_effect", "new_skus", "gone_skus", "cost")


def waste_price_as_of(ledger: DataFrame, catalog: DataFrame, po_lines: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Waste per site, week, source and SKU at the price last paid by the end of that week.

    Order lines are first reduced to the newest of each SKU and week. Those and the waste are laid
    out together per SKU in order of weeks, and each waste row takes the newest line up to its week
    from a running maximum: one shuffle, and no row is paired with lines it does not use.
    """
    in_kits = catalog.where(F.col("in_meal_kit") == "YES").select("sku_code").distinct().withColumn("_kit", F.lit(True))
    keys = ["site_code", "week", "source", "sku_code"]
    wasted = ledger.where(F.col("waste_units") > 0).groupBy(*keys).agg(F.sum("waste_units").alias("waste_units"))
    wasted = wasted.join(in_kits, "sku_code", "left").where((F.col("source") != OVERKITTING) | F.col("_kit"))
    # A greater struct is a newer line, then a dearer one; a null price sorts below any other.
    line = F.struct(F.col("event_ms").alias("priced_ms"), F.col("unit_price").alias("price"))
    newest = valid_order_lines(po_lines, cfg).groupBy("sku_code", week_index(business_week_of_ms("event_ms")).alias("_i")).agg(
        F.max(line).alias("_line"))
    timeline = wasted.select("sku_code", week_index("week").alias("_i"), F.struct(*keys, "waste_units").alias("_waste")).unionByName(
        newest, allowMissingColumns=True)
    by_then = Window.partitionBy("sku_code").orderBy("_i").rangeBetween(Window.unboundedPreceding, 0)
    priced = timeline.withColumn("_line", F.max("_line").over(by_then)).where(F.col("_waste").isNotNull())
    return priced.select("_waste.*", "_line.*").withColumn("cost", _cost())


def quantity_limits(stock_events: DataFrame, cfg: KpiConfig = DEFAULT, weeks: int = 13, factor: float = 10.0,
                    sketch_size: int = 2048) -> DataFrame:
    """Highest plausible waste quantity per SKU category and week, learned from the `weeks` weeks before.

    The limit is `factor` times the 99th percentile of the preceding weeks' quantities. Each
    category and week is read once into a quantile sketch, and the sketches of the preceding weeks
    are merged, so no quantity is sorted or held again for later weeks. At this sketch size the
    percentile's rank is off by less than 0.2 percent of the quantities, and exact for small ones.
    """
    codes = tuple(s.code.lower() for s in cfg.compared_sites)
    rows = stock_events.where(_stock_rule_conditions(cfg, codes) & (F.col("qty") > 0)).select(
        F.substring("sku_code", 1, 3).alias("sku_category"), business_week_of_ms("event_ms").alias("week"), "qty")
    sketches = rows.groupBy("sku_category", "week").agg(F.kll_sketch_agg_bigint("qty", sketch_size).alias("_sketch"))
    later = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_later")
    baselines = sketches.select("sku_category", week_index("week").alias("_i"), "_sketch", later).groupBy(
        "sku_category", (F.col("_i") + F.col("_later")).alias("_i")).agg(
        F.kll_merge_agg_bigint("_sketch", sketch_size).alias("_sketch"))
    limits = baselines.select(
        "sku_category", "_i", F.kll_sketch_get_quantile_bigint("_sketch", F.lit(0.99)).cast("double").alias("usual_high"))
    # Equal quantities are counted before they meet their limit.
    own = rows.groupBy("sku_category", "week", "qty").agg(F.count("*").alias("_n")).withColumn("_i", week_index("week"))
    judged = own.join(limits, ["sku_category", "_i"]).withColumn("quantity_limit", factor * F.col("usual_high"))
    over = F.when(F.col("qty") > F.col("quantity_limit"), F.col("_n")).otherwise(0)
    return judged.groupBy("sku_category", "week", "usual_high", "quantity_limit").agg(
        F.sum("_n").alias("events"), F.sum(over).alias("over_limit")).select(
        "sku_category", "week", "events", "usual_high", "quantity_limit", "over_limit")
