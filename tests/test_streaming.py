"""Streaming jobs over a feed that arrives in several files, stopped and resumed part-way."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from helpers import duck, rows_of_spark
from opskpi.operators import metrics, waste
from opskpi.plans import queries as batch_jobs
from opskpi.reference_sql import load
from opskpi.session import job_folder
from opskpi.streaming import jobs as streaming_jobs
from opskpi.streaming import sinks
from opskpi.streaming.sinks import UpdateLog

ARRIVAL = {"box_tracking": None, "stock_events": "received_ms", "line_minutes": "received_at", "metric_facts": None, "shipments": None}


def split_feed(src_dir, table, dest_dir, parts=4):
    """Write `table` as `parts` files under `dest_dir/<table>.parquet/`, in arrival order."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    if ARRIVAL[table]:
        data = data.sort_by(ARRIVAL[table])
    folder = os.path.join(dest_dir, f"{table}.parquet")
    os.makedirs(folder)
    step = -(-data.num_rows // parts)
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def link_tables(src_dir, dest_dir, tables):
    for t in tables:
        os.symlink(os.path.join(src_dir, f"{t}.parquet"), os.path.join(dest_dir, f"{t}.parquet"))


def loaded_folder(work, *inner):
    """The one folder of a job that loaded a table kept as a single file."""
    name, = [n for n in os.listdir(work) if n.startswith("file-")]
    return os.path.join(work, name, "loaded", *inner)


def test_stream_inventory_waste_equals_batch_summed(spark, small, scratch):
    streamed = streaming_jobs.stream_inventory_waste(spark, small, work_dir=scratch)
    batch = batch_jobs.inventory_waste(spark, small).groupBy("site_code", "week", "sku_code").sum("waste_units")
    assert rows_of_spark(streamed) == rows_of_spark(batch.withColumnRenamed("sum(waste_units)", "waste_units"))


def test_stream_metric_trend_equals_batch(spark, small, scratch):
    streamed = streaming_jobs.stream_metric_trend(spark, small, work_dir=scratch)
    assert rows_of_spark(streamed) == rows_of_spark(batch_jobs.metric_trend(spark, small))


def test_load_stock_events_quarantines_and_reruns_once(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    valid = streaming_jobs.load_stock_events(spark, folder, work_dir=scratch)
    again = streaming_jobs.load_stock_events(spark, folder, work_dir=scratch)
    quarantine = streaming_jobs.stock_event_quarantine(spark, folder, work_dir=scratch)
    total = spark.read.parquet(os.path.join(folder, "stock_events.parquet")).count()
    assert valid.count() == again.count()
    assert valid.count() + quarantine.count() == total
    bad = quarantine.where("invalid_column IS NULL").count()
    assert bad == 0
    first_missing = quarantine.where("invalid_column = 'site_code'").where("site_code IS NOT NULL").count()
    assert first_missing == 0
    weeks = set(os.listdir(loaded_folder(scratch, "valid=true")))
    assert any(w.startswith("week=") for w in weeks)


def test_shared_row_rules(spark, small):
    """The streaming trend and waste jobs use the batch operators' row rules unchanged."""
    tables = {t: spark.read.parquet(os.path.join(small, f"{t}.parquet")) for t in ("metric_facts", "stock_events")}
    assert metrics.trend_rows(tables["metric_facts"]).columns == ["site", "week", "metric", "value"]
    assert "week" in waste.stock_waste_rows(tables["stock_events"]).columns


LOG_SCHEMA = T.StructType([
    T.StructField("week", T.StringType()), T.StructField("site", T.StringType()),
    T.StructField("value", T.LongType()),
])
# Made-up updates: repeated keys across batches, a null key part, a null value, an empty batch.
LOG_BATCHES = [
    [("2024-W01", "A", 1), ("2024-W01", "B", 2), ("2024-W02", None, 3)],
    [("2024-W01", "A", 5), ("2024-W03", "A", None)],
    [],
    [("2024-W02", None, 7), ("2024-W03", "A", 4), ("2024-W01", "B", 2)],
    [("2024-W04", "C", 9)],
    [("2024-W01", "A", 6), ("2024-W04", "C", None)],
    [("2024-W05", "A", 1)],
]


def _brute_latest(batches):
    latest = {}
    for rows in batches:
        for week, site, value in rows:
            latest[(week, site)] = value
    return sorted((k[0], k[1], v) for k, v in latest.items())


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("partition_by,every", [(None, 2), ("week", 3), (None, 0)])
def test_update_log_reads_latest_row_per_key(spark, scratch, partition_by, every):
    log = UpdateLog(os.path.join(scratch, "log"), ["week", "site"], LOG_SCHEMA, partition_by, every)
    for i, rows in enumerate(LOG_BATCHES):
        log.write(spark.createDataFrame(rows, LOG_SCHEMA), i)
        assert _rows(log.read_latest(spark)) == _brute_latest(LOG_BATCHES[: i + 1])
    if every:
        assert log.newest_snapshot(spark) == (len(LOG_BATCHES) - 1) // every * every


def test_update_log_replay_and_half_written_snapshot(spark, scratch):
    log = UpdateLog(os.path.join(scratch, "log"), ["week", "site"], LOG_SCHEMA, None, 2)
    for i, rows in enumerate(LOG_BATCHES[:5]):
        log.write(spark.createDataFrame(rows, LOG_SCHEMA), i)
    # A replayed batch replaces its first attempt, and the snapshot taken at it is rebuilt.
    replay = [("2024-W01", "A", 11)]
    log.write(spark.createDataFrame(replay, LOG_SCHEMA), 4)
    expected = _brute_latest([*LOG_BATCHES[:4], replay])
    assert _rows(log.read_latest(spark)) == expected
    # A snapshot folder without its success marker (as left by a crash mid-write) is ignored.
    broken = os.path.join(log.snapshot_root, "upto=9")
    os.makedirs(broken)
    pq.write_table(pa.table({"week": ["2024-W01"], "site": ["A"], "value": [999]}), os.path.join(broken, "part-0.parquet"))
    assert log.newest_snapshot(spark) == 4
    assert _rows(log.read_latest(spark)) == expected


def test_update_log_read_skips_folders_before_the_snapshot(spark, scratch):
    log = UpdateLog(os.path.join(scratch, "log"), ["week", "site"], LOG_SCHEMA, None, 3)
    for i, rows in enumerate(LOG_BATCHES):
        log.write(spark.createDataFrame(rows, LOG_SCHEMA), i)
    plan = log.read_latest(spark)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan and "> 6)]" in plan
    assert "upto=6" in plan


def test_stream_weekly_waste_cost_drops_a_week_that_nets_to_zero(spark, small, scratch):
    feed = os.path.join(scratch, "feed")
    os.makedirs(os.path.join(feed, "stock_events.parquet"))
    link_tables(small, feed, ["po_lines", "skus", "sku_prices", "picklist", "overproduction"])
    con = duck(small)
    sku = con.execute(
        "SELECT min(s.sku_code) FROM sku_prices p JOIN skus s USING (sku_id) WHERE p.price_type = 'split' "
        "AND p.market = 'cen' AND s.market = 'cen' AND p.price > 0 AND p.week >= '2021-W01' "
        "AND s.sku_code NOT LIKE 'CNS%' AND s.sku_code NOT LIKE 'OPM%' AND s.sku_code NOT LIKE 'XYZ%'"
    ).fetchone()[0]
    # Made-up deletions of one group: five units, then a correction of minus five.
    at = 1709726400000  # 2024-03-06 12:00 UTC

    def event(qty, i):
        return pa.table({
            "site_code": ["av"], "sku_code": [sku], "unit_id": ["U-1"], "po_id": [None], "qty": [qty],
            "event_class": ["STOCK_DELETE"], "reason": ["DIS"], "event_ms": [at], "received_ms": [at + i],
        }, schema=pa.schema([("site_code", pa.string()), ("sku_code", pa.string()), ("unit_id", pa.string()),
                             ("po_id", pa.string()), ("qty", pa.int64()), ("event_class", pa.string()),
                             ("reason", pa.string()), ("event_ms", pa.int64()), ("received_ms", pa.int64())]))

    folder = os.path.join(feed, "stock_events.parquet")
    work = os.path.join(scratch, "work")
    pq.write_table(event(5, 1), os.path.join(folder, "part-000.parquet"))
    first = streaming_jobs.stream_weekly_waste_cost(spark, feed, work_dir=work)
    stock = first.where("source = 'Inventory'").collect()
    assert len(stock) == 1 and stock[0].site_code == "AV" and stock[0].total_cost > 0
    pq.write_table(event(-5, 2), os.path.join(folder, "part-001.parquet"))
    second = streaming_jobs.stream_weekly_waste_cost(spark, feed, work_dir=work)
    assert second.where("source = 'Inventory'").count() == 0
    assert second.where("source = 'overkitting'").count() == first.where("source = 'overkitting'").count()


LOOKUPS = ["po_lines", "skus", "sku_prices", "picklist", "overproduction"]


def test_hourly_stream_counts_rows_after_one_dated_ahead(spark, scratch):
    # Made-up minutes: one row is dated half a year after its arrival, then a normal one comes.
    folder = os.path.join(scratch, "line_minutes.parquet")
    os.makedirs(folder)
    june, december = dt.datetime(2024, 6, 3, 10), dt.datetime(2024, 12, 3, 10)
    for k, at in enumerate((june, december, june)):
        pq.write_table(pa.table({
            "site": ["Ashby Vale"], "line_area": ["A"], "minute_at": [at], "week": ["2024-W23"], "boxes": [k + 1],
            "received_at": [june]}), os.path.join(folder, f"part-{k}.parquet"))
    result = streaming_jobs.stream_hourly_throughput(
        spark, scratch, work_dir=os.path.join(scratch, "work"), max_files_per_trigger=1)
    assert sorted((r.date.month, r.boxes) for r in result.collect()) == [(6, 4), (12, 2)]


def test_a_retried_event_is_kept_once_whenever_it_comes(spark, scratch):
    # Made-up deliveries of one event without a time and of one with, each file a batch of its own.
    folder = os.path.join(scratch, "feed", "stock_events.parquet")
    os.makedirs(folder)
    work = os.path.join(scratch, "work")
    for k, received in enumerate((1000, 1000, 900, 1200)):
        pq.write_table(pa.table({
            "site_code": ["av", "av"], "sku_code": ["S", "S"], "unit_id": pa.array([None, None], pa.string()), "po_id": ["P", "P"],
            "qty": [1, 1], "event_class": ["STOCK_DELETE"] * 2, "reason": ["DIS"] * 2, "event_ms": pa.array([500, None], pa.int64()),
            "received_ms": [received, received]}), os.path.join(folder, f"part-{k}.parquet"))
        result = streaming_jobs.stock_events_once(spark, os.path.dirname(folder), work_dir=work)
    assert sorted((r.event_ms or 0, r.received_ms) for r in result.collect()) == [(0, 900), (500, 900)]
    # Later deliveries added nothing to the table.
    logged = spark.read.parquet(os.path.join(work, "events")).groupBy("batch_id").count().collect()
    assert sorted(map(tuple, logged)) == [(0, 2), (2, 2)]


def test_partitioned_log_writes_few_files(spark, scratch):
    log = UpdateLog(os.path.join(scratch, "log"), ["week", "site"], LOG_SCHEMA, "week")
    rows = [(f"2024-W{w:02d}", f"S{k}", k) for w in range(1, 4) for k in range(200)]
    log.write(spark.createDataFrame(rows, LOG_SCHEMA).repartition(64), 0)
    for week in os.listdir(os.path.join(log.path, "batch_id=0")):
        if week.startswith("week="):
            files = [f for f in os.listdir(os.path.join(log.path, "batch_id=0", week)) if f.endswith(".parquet")]
            assert len(files) <= sinks.FILES_PER_FOLDER


def test_progress_folder_does_not_depend_on_the_working_directory(spark, scratch, monkeypatch):
    before = job_folder(spark, "job", "file:/data/ops")
    monkeypatch.chdir(scratch)
    assert job_folder(spark, "job", "file:/data/ops") == before == job_folder(spark, "job", "/data/ops")
