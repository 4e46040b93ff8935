"""Estimated counts stay within their error bounds; sources reject files missing columns."""

from __future__ import annotations

import os

import pytest

from opskpi.plans import queries as batch_jobs
from opskpi.sources import SchemaMismatch, read_table


def by_key(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approx_country_boxes_within_two_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = by_key(batch_jobs.revenue_by_country(spark, path), ["week", "country"])
    approx = by_key(batch_jobs.approx_country_boxes(spark, path), ["week", "country"])
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        for col in ("boxes", "meal_boxes"):
            assert abs(approx[k][col] - e[col]) <= 0.02 * e[col], (k, col)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approx_complexity_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = by_key(batch_jobs.routes_and_complexity(spark, path), ["site", "week"])
    approx = by_key(batch_jobs.approx_product_complexity(spark, path), ["site", "week"])
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        for col in ("routes", "product_complexity"):
            assert abs(approx[k][col] - e[col]) <= 0.05 * e[col], (k, col)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approx_wasted_skus_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exact = batch_jobs.inventory_waste(spark, path).groupBy("site_code", "week").agg({"sku_code": "count"})
    exact = {(r.site_code, r.week): r for r in batch_jobs.inventory_waste(spark, path)
             .selectExpr("site_code", "week", "sku_code").distinct()
             .groupBy("site_code", "week").count().collect()}
    approx = by_key(batch_jobs.approx_wasted_skus(spark, path), ["site_code", "week"])
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        assert abs(approx[k]["skus"] - e["count"]) <= 0.05 * e["count"], k


def test_missing_required_column_fails_at_bind(spark, scratch, small):
    df = spark.read.parquet(os.path.join(small, "metric_facts.parquet")).drop("numerator")
    df.write.parquet(os.path.join(scratch, "metric_facts.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "metric_facts")


def test_changed_files_are_checked_again(spark, scratch, small):
    table = os.path.join(scratch, "metric_facts.parquet")
    full = spark.read.parquet(os.path.join(small, "metric_facts.parquet"))
    full.write.parquet(table)
    assert read_table(spark, scratch, "metric_facts").count() == full.count()
    # The table is rewritten without a required column: the next bind checks the new files.
    spark.createDataFrame(full.drop("numerator").limit(5).collect(), full.drop("numerator").schema) \
        .write.mode("overwrite").parquet(table)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "metric_facts")
