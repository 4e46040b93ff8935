"""Comparison of Spark results with independent DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = (
    "metric_facts", "po_lines", "stock_events", "skus", "sku_prices", "picklist", "overproduction",
    "shipments", "box_tracking", "line_minutes", "pack_costs", "openings",
    "throughput_summary", "date_dim",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per source table of `data_dir`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def compare(df, con, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB statement (empty when they agree)."""
    problems = []
    cols, expected = rows_of_duck(con, sql)
    if list(df.columns) != list(cols):
        problems.append(f"columns {df.columns} != {cols}")
    got = rows_of_spark(df)
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    bad = 0
    for g, e in zip(got, expected):
        if len(g) != len(e) or not all(close(x, y) for x, y in zip(g, e)):
            bad += 1
            if bad <= 3:
                problems.append(f"row {g} != {e}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
