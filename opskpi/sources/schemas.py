"""Declared schemas of the raw source tables.

Sources are read with these schemas rather than inferred ones, so a drifting file fails loudly
instead of silently changing types. A file that lacks a column which any job reads is rejected
when the table is bound.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "metric_facts": _schema(
        ("site", S), ("week", S), ("year", I), ("metric_id", I), ("metric", S),
        ("numerator", D), ("denominator", D), ("target", D),
    ),
    "po_lines": _schema(
        ("po_id", S), ("supplier", S), ("event_ms", L), ("sku_code", S), ("site_label", S),
        ("week", S), ("unit_price", D), ("quantity", L), ("total_price", D),
    ),
    "stock_events": _schema(
        ("site_code", S), ("sku_code", S), ("unit_id", S), ("po_id", S), ("qty", L),
        ("event_class", S), ("reason", S), ("event_ms", L), ("received_ms", L),
    ),
    "skus": _schema(
        ("sku_id", L), ("sku_code", S), ("sku_name", S), ("packaging", S), ("market", S),
        ("supplier_ids", T.ArrayType(L)),
    ),
    "sku_prices": _schema(
        ("sku_id", L), ("sku_code", S), ("supplier_id", L), ("site_code", S), ("week", S),
        ("price", D), ("market", S), ("price_type", S),
    ),
    "picklist": _schema(
        ("week", S), ("region", S), ("slot", I), ("recipe_code", S), ("sku_code", S),
        ("sku_name", S), ("size", I), ("picks", I),
    ),
    "overproduction": _schema(
        ("site_code", S), ("week", S), ("slot", I), ("kits_2", I), ("kits_3", I), ("kits_4", I),
    ),
    "shipments": _schema(
        ("box_id", L), ("week", S), ("product_id", L), ("country", S), ("retail_price", MONEY),
        ("shipping_fee", MONEY), ("parent_box_id", L), ("is_mealbox", B),
    ),
    "box_tracking": _schema(
        ("parent_box_id", L), ("site_code", S), ("week", S), ("bag_size", S), ("lane", S),
        ("meals", S), ("addons", S),
    ),
    "line_minutes": _schema(
        ("site", S), ("line_area", S), ("minute_at", TS), ("week", S), ("boxes", L),
        ("received_at", TS),
    ),
    "pack_costs": _schema(
        ("cluster", S), ("country_group", S), ("country", S), ("site_raw", S), ("week", S),
        ("cost", MONEY), ("boxes", L),
    ),
    "throughput_summary": _schema(("site", S), ("week", S), ("throughput", D)),
    "date_dim": _schema(("date", T.DateType()), ("week", S), ("month", I), ("quarter", I), ("year", I)),
    "openings": _schema(
        ("subdivision", S), ("office", S), ("job_id", L), ("job_status", S), ("opening_id", L),
        ("opening_status", S), ("open_date", T.DateType()), ("closed_date", T.DateType()),
        ("start_date", T.DateType()),
    ),
}

# Declared columns that no job reads: a file may lack them, and they then read as null.
OPTIONAL: dict[str, tuple[str, ...]] = {"openings": ("start_date",), "shipments": ("product_id",)}

# Columns a job cannot run without: all that any job reads.
REQUIRED: dict[str, tuple[str, ...]] = {
    name: tuple(f.name for f in schema.fields if f.name not in OPTIONAL.get(name, ()))
    for name, schema in SCHEMAS.items()
}
