"""The four fallback price tiers that value wasted ingredient units.

1. `weekly_price`: mean supplier split price per SKU code, SKU id, site and week.
2. `average_price`: mean supplier split price per SKU code since a floor week.
3. `last_order_price`: unit price on each SKU's newest valid purchase-order line.
4. `static_price`: mean static list price per week and SKU code.

Supplier split prices are weighted by how often the SKU's catalog entry lists the supplier (at
least 1), which is what joining prices to a supplier-listing table does; the listing counts are
built once and feed both supplier tiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.config import DEFAULT, KpiConfig
from opskpi.functions.aggregates import latest_per_key
from opskpi.functions.rules import clean_supplier


def supplier_listings(skus: DataFrame) -> DataFrame:
    """(sku_id, supplier_id, listings): how often each SKU's catalog entry lists a supplier."""
    return (
        skus.select("sku_id", F.explode("supplier_ids").alias("supplier_id"))
        .groupBy("sku_id", "supplier_id")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def weighted_split_prices(sku_prices: DataFrame, skus: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Split prices of the market, each with its supplier-listing weight."""
    split = sku_prices.where((F.col("price_type") == "split") & (F.col("market") == cfg.market))
    weighted = split.join(supplier_listings(skus), ["sku_id", "supplier_id"], "left")
    weight = F.when(F.coalesce(F.col("listings"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("listings"))
    return weighted.withColumn("weight", weight.cast("double"))


def _weighted_mean():
    priced = F.col("price").isNotNull()
    total = F.sum(F.when(priced, F.col("weight") * F.col("price")))
    weights = F.sum(F.when(priced, F.col("weight")))
    return F.try_divide(total, weights).alias("price")


def weekly_price(weighted: DataFrame) -> DataFrame:
    """Tier 1: weighted mean split price per (sku_code, sku_id, site_code, week)."""
    return weighted.groupBy("sku_code", "sku_id", "site_code", "week").agg(_weighted_mean())


def average_price(weighted: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Tier 2: weighted mean split price per SKU code over weeks since the floor week."""
    return weighted.where(F.col("week") >= cfg.average_price_floor_week).groupBy("sku_code").agg(_weighted_mean())


def valid_order_lines(po_lines: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Order lines of the compared sites with a quantity and a total."""
    return po_lines.where(
        (F.col("week") >= cfg.order_floor_week)
        & F.col("site_label").isin(*[s.name for s in cfg.compared_sites])
        & (F.col("quantity") != 0)
        & (F.col("total_price") > 0.0001)
    )


def last_order_price(po_lines: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Tier 3: unit price of each SKU's newest valid order line at the compared sites.

    Newest means greatest event time; ties go to the highest unit price, nulls last. The line is
    the newest overall, not the newest before any particular waste week.
    """
    valid = valid_order_lines(po_lines, cfg)
    order = [F.col("event_ms"), F.col("unit_price").isNotNull(), F.col("unit_price")]
    return latest_per_key(valid, ["sku_code"], order, "unit_price").withColumnRenamed("unit_price", "price")


def static_price(sku_prices: DataFrame, skus: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """Tier 4: mean list price per (week, sku_code) for SKUs whose catalog market is the home market."""
    listed = sku_prices.where(F.col("price_type") == "list").select("sku_id", "week", "price")
    catalog = skus.where(F.col("market") == cfg.market).select("sku_id", "sku_code")
    return listed.join(catalog, "sku_id", "inner").groupBy("week", "sku_code").agg(F.avg("price").alias("price"))


def purchase_price_variance(po_lines: DataFrame, average: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """What each site paid each supplier beside the ingredients' average agreed price.

    Lines are summed per site, supplier text and SKU before prices are looked up.
    """
    bought = valid_order_lines(po_lines, cfg).where(F.col("sku_code").isNotNull()).groupBy(
        F.col("site_label").alias("site"), "supplier", "sku_code").agg(
        F.count("*").alias("lines"), F.sum("total_price").alias("paid"), F.sum("quantity").alias("quantity"))
    priced = bought.join(average.where(F.col("price").isNotNull()), "sku_code")
    sums = priced.groupBy("site", clean_supplier("supplier", cfg).alias("supplier")).agg(
        F.sum("lines").alias("order_lines"), F.sum("paid").alias("paid"),
        F.sum(F.col("quantity") * F.col("price")).alias("at_agreed_price"))
    return sums.withColumn("variance", F.col("paid") - F.col("at_agreed_price"))
