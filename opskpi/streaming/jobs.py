"""Streaming jobs: keep KPI tables current as new source files arrive.

Each job reads its source folder incrementally with the declared schema (Structured Streaming's
file source remembers which files it has processed), applies the same row rules as the batch
operator, aggregates with Spark's state store in update mode, and writes every micro-batch to
a result table through `UpdateLog`. Progress lives in a checkpoint folder under the session's
`spark.checkpoint.dir`, so a job stopped at any point resumes where it left off and counts every
input row exactly once. Runs use the `availableNow` trigger: process what has arrived, then stop;
schedule them, or pass another trigger for a continuously running query.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.config import DEFAULT, KpiConfig
from opskpi.functions.weeks import business_week_of_ms
from opskpi.operators import metrics, revenue, waste
from opskpi.operators.quality import validated_stock_events
from opskpi.plans.pipeline import Pipeline
from opskpi.session import job_folder
from opskpi.sources import SCHEMAS, table_path
from opskpi.sources.files import exists, fingerprint, is_dir
from opskpi.sources.tables import stored_schema
from opskpi.streaming.sinks import UpdateLog, WeekTable

TREND_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("week", T.StringType()),
    T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType()),
])
WASTE_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()), T.StructField("week", T.StringType()),
    T.StructField("sku_code", T.StringType()), T.StructField("waste_units", T.LongType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("week", T.StringType()), T.StructField("hour", T.IntegerType()),
    T.StructField("boxes", T.LongType()),
])
SHIPPED_SCHEMA = T.StructType([
    T.StructField("week", T.StringType()), T.StructField("box_id", T.LongType()),
    T.StructField("mealbox", T.IntegerType()), T.StructField("parent_box_id", T.LongType()),
    T.StructField("retail_value", T.DecimalType(28, 2)),
    T.StructField("retail_value_incl_shipping", T.DecimalType(29, 2)),
])
LEDGER_GROUP_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()), T.StructField("week", T.StringType()),
    T.StructField("sku_code", T.StringType()), T.StructField("unit_id", T.StringType()),
    T.StructField("po_id", T.StringType()), T.StructField("waste_units", T.LongType()),
])
WASTE_COST_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()), T.StructField("week", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("total_cost", T.DoubleType()),
])
SITE_REVENUE_SCHEMA = T.StructType([
    T.StructField("week", T.StringType()), T.StructField("site_code", T.StringType()),
    T.StructField("boxes", T.LongType()), T.StructField("revenue", T.DecimalType(38, 2)),
    T.StructField("revenue_incl_shipping", T.DecimalType(38, 2)),
])


def read_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incremental reader of a source table's files, with its declared schema.

    The table is either a folder of Parquet files (`<name>.parquet/`) or a single file of that
    name in `data_dir`; in the second case the folder is watched for files of that name.
    """
    path = table_path(data_dir, table)
    stored_schema(spark, data_dir, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def _run(query_writer, checkpoint: str, trigger: dict | None) -> None:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Numbers that a batch leaves free for valuations made when a job starts.
STARTS_PER_BATCH = 1_000_000

# Layout version of each job's saved progress and result tables; bump it when the job's plan changes.
STATE_VERSIONS = {
    "stream_metric_trend": 2,
    "stream_inventory_waste": 2,
    "stream_hourly_throughput": 3,
    "stream_site_revenue": 4,
    "stream_weekly_waste_cost": 3,
    "stock_events_once": 1,
    "load_stock_events": 3,
}


def _state_of(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Short name for the present state of the tables' files."""
    return uuid.uuid5(uuid.NAMESPACE_URL, repr([fingerprint(spark, table_path(data_dir, t)) for t in tables])).hex[:12]


def _work(spark: SparkSession, job: str, data_dir: str, work_dir: str | None, streamed: str) -> str:
    """Folder of the job's progress and results.

    A table kept as a folder only gains files, which the stream picks up. A table that is one file
    is delivered anew as a whole, and a stream never rereads a path it has seen: each delivery has
    progress of its own, so the result is that of the newest file.
    """
    work = work_dir or job_folder(spark, job, data_dir, STATE_VERSIONS[job])
    if is_dir(spark, table_path(data_dir, streamed)):
        return work
    return os.path.join(work, "file-" + _state_of(spark, data_dir, streamed))


def stream_metric_trend(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT, work_dir: str | None = None,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The chart series of minutes per box and error rates, kept current as metric rows arrive."""
    work = _work(spark, "stream_metric_trend", data_dir, work_dir, "metric_facts")
    keys = ["site", "week", "metric"]
    log = UpdateLog(os.path.join(work, "result"), keys, TREND_SCHEMA)
    rows = metrics.trend_rows(read_stream(spark, data_dir, "metric_facts", max_files_per_trigger), cfg)
    agg = rows.groupBy(*keys).agg(F.sum("value").alias("value"))
    _run(agg.writeStream.outputMode("update").foreachBatch(log.write), os.path.join(work, "progress"), trigger)
    return log.read_latest(spark)


def stream_inventory_waste(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT, work_dir: str | None = None,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stock waste units per site, week and SKU, kept current however late an event arrives.

    No watermark: a late deletion still changes its week's total, so the state keeps one small
    row per (site, week, SKU) group.
    """
    work = _work(spark, "stream_inventory_waste", data_dir, work_dir, "stock_events")
    keys = ["site_code", "week", "sku_code"]
    log = UpdateLog(os.path.join(work, "result"), keys, WASTE_SCHEMA)
    rows = waste.stock_waste_rows(read_stream(spark, data_dir, "stock_events", max_files_per_trigger), cfg)
    agg = rows.groupBy(F.upper("site_code").alias("site_code"), "week", "sku_code").agg(
        F.sum("qty").alias("waste_units")
    )
    _run(agg.writeStream.outputMode("update").foreachBatch(log.write), os.path.join(work, "progress"), trigger)
    return log.read_latest(spark)


def stream_hourly_throughput(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT, work_dir: str | None = None,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Boxes per site, day and producing hour, kept current with a late-row allowance.

    A row received more than `stream_late_days` after its minute is ignored; every other row
    counts, in whatever order rows arrive. There is no watermark: one row dated ahead of its
    arrival would move it forward and drop valid rows. The state is one small row per site and hour.
    """
    work = _work(spark, "stream_hourly_throughput", data_dir, work_dir, "line_minutes")
    keys = ["site", "date", "week", "hour"]
    log = UpdateLog(os.path.join(work, "result"), keys, HOURLY_SCHEMA)
    late = F.expr(f"INTERVAL {cfg.stream_late_days} DAYS")
    src = read_stream(spark, data_dir, "line_minutes", max_files_per_trigger)
    rows = src.where(F.col("received_at") <= F.col("minute_at") + late)
    start = F.lit(f"{cfg.report_year}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{cfg.report_year + 1}-01-01 00:00:00").cast("timestamp_ntz")
    rows = rows.where((F.col("minute_at") >= start) & (F.col("minute_at") < end) & ~F.hour("minute_at").isin(*cfg.off_hours))
    out = rows.groupBy("site", F.to_date("minute_at").alias("date"), "week", F.hour("minute_at").alias("hour")).agg(
        F.sum("boxes").alias("boxes"))
    _run(out.writeStream.outputMode("update").foreachBatch(log.write), os.path.join(work, "progress"), trigger)
    return log.read_latest(spark)


def _revalue_if_changed(spark: SparkSession, table: WeekTable, state: str, value: Callable[[list[str], int], None]) -> None:
    """Value all weeks again if the lookup tables' state is not the one that their rows were worked out from."""
    last = table.last_number(spark)
    if last is not None:
        # Week labels only: at most one per week of history.
        weeks = table.weeks(spark).collect()
        if any(w.note != state for w in weeks):
            value([w.week for w in weeks], last + 1)  # between the last batch's number and the next one's


def stream_site_revenue(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT, work_dir: str | None = None,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly meal boxes and revenue per packing site, kept current as lines and sequencing records arrive.

    Shipment lines are summed per box and parent in the state store and logged partitioned by week.
    After each batch the weeks it touched are matched with the sequencing records and replaced
    whole; the read is pruned to those weeks' folders. The records are a table that may grow or
    change: when it has since the last start, every week is matched again, with or without new
    shipments, so a box whose record came late moves to its site.
    """
    work = _work(spark, "stream_site_revenue", data_dir, work_dir, "shipments")
    shipped_log = UpdateLog(os.path.join(work, "boxes"), ["week", "box_id", "mealbox", "parent_box_id"], SHIPPED_SCHEMA,
                            partition_by="week")
    result = WeekTable(os.path.join(work, "result"), SITE_REVENUE_SCHEMA)
    state = _state_of(spark, data_dir, "box_tracking")
    tracking = Pipeline(spark, data_dir, cfg).t.box_tracking

    def value(weeks: list[str], number: int) -> None:
        shipped = shipped_log.read_latest(spark).where(F.col("week").isin(weeks))
        result.write(revenue.site_revenue(revenue.tracked_boxes(shipped, tracking), cfg), weeks, number, state)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        shipped_log.write(batch, batch_id)
        # Week labels of the revenue window only, so this list holds a few dozen values at most.
        weeks = [r.week for r in batch.select("week").distinct().collect()]
        if weeks:
            value(weeks, batch_id * STARTS_PER_BATCH)
        batch.unpersist()

    _revalue_if_changed(spark, result, state, value)
    lines = read_stream(spark, data_dir, "shipments", max_files_per_trigger)
    _run(revenue.shipped_boxes(lines, cfg).writeStream.outputMode("update").foreachBatch(write_batch),
         os.path.join(work, "progress"), trigger)
    return result.read(spark)


def stream_weekly_waste_cost(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT, work_dir: str | None = None,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly waste cost per site and source, kept current as stock events arrive.

    Stock events are summed per ledger group (site, week, SKU, handling unit, PO) in the state
    store and logged partitioned by week. After each batch the weeks it touched (every week, on
    the first batch) are valued again from the current groups of those weeks only, with the
    surplus-kit waste of the same weeks, through the batch job's supplier lookup, price tiers and
    dedupe; every step keys on the week, so one week's value never needs another week's rows.
    A valuation replaces its weeks whole: each valuation records which weeks it covers, and a
    week's rows are those of the newest valuation that covers it, so a row that vanishes (units
    netting to zero) vanishes from the result as well. Purchase orders, catalog, prices and surplus
    kits are read as tables when the job starts; suppliers and price tiers are worked out once for
    each state of those tables. When they have changed since the last start, every week is valued
    again, with or without new events.
    """
    work = _work(spark, "stream_weekly_waste_cost", data_dir, work_dir, "stock_events")
    groups_log = UpdateLog(os.path.join(work, "groups"), waste.LEDGER_GROUP_KEYS, LEDGER_GROUP_SCHEMA,
                           partition_by="week")
    result = WeekTable(os.path.join(work, "result"), WASTE_COST_SCHEMA)
    state = _state_of(spark, data_dir, "po_lines", "skus", "sku_prices", "picklist", "overproduction")
    lookups = os.path.join(work, "lookups", state)
    static = Pipeline(spark, data_dir, cfg)

    def saved(name: str, table: DataFrame) -> DataFrame:
        path = os.path.join(lookups, name)
        if not exists(spark, os.path.join(path, "_SUCCESS")):
            table.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    tiers = [saved(f"tier_{k}", tier) for k, tier in enumerate(static.tiers, 1)]
    catalog, kits = saved("catalog", static.sku_catalog), saved("kits", static.overproduction_waste)
    suppliers = saved("suppliers", waste.po_supplier(static.t.po_lines, cfg))

    def value(weeks: list[str], number: int) -> None:
        in_weeks = F.col("week").isin(weeks)
        ledger = waste.waste_ledger(
            waste.supplied_ledger(groups_log.read_latest(spark).where(in_weeks), suppliers, cfg), kits.where(in_weeks))
        cost = waste.weekly_waste_cost(waste.priced_waste(ledger, catalog, *tiers), cfg)
        result.write(cost, weeks, number, state)

    def labels(weeks: DataFrame) -> list[str]:
        """Week labels only: at most one per week of history, whatever the batch size."""
        return sorted(r.week for r in weeks.distinct().collect() if r.week is not None)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        groups_log.write(batch, batch_id)
        touched = batch.select("week") if batch_id > 0 else batch.select("week").union(kits.select("week"))
        value(labels(touched), batch_id * STARTS_PER_BATCH)
        batch.unpersist()

    def value_all(weeks: list[str], number: int) -> None:
        """Value known weeks, and those that only the changed surplus kits have."""
        value(sorted({*weeks, *labels(kits.select("week"))}), number)

    _revalue_if_changed(spark, result, state, value_all)
    rows = waste.stock_waste_rows(read_stream(spark, data_dir, "stock_events", max_files_per_trigger), cfg)
    _run(waste.ledger_groups(rows).writeStream.outputMode("update").foreachBatch(write_batch),
         os.path.join(work, "progress"), trigger)
    return result.read(spark)


def stock_events_once(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT, work_dir: str | None = None,
                      trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stock event feed without retried deliveries, kept current as files arrive.

    Rows that agree in all but their time of receipt are one event, received when first delivered.
    Each batch is compared with the events already written for the weeks it touches, and only new
    events, or known ones with an earlier receipt, are added to the table. What was seen before is
    looked up in the table itself, so nothing is kept in memory or in a state store, and a retry is
    recognised however late it comes.
    """
    work = _work(spark, "stock_events_once", data_dir, work_dir, "stock_events")
    columns = SCHEMAS["stock_events"].fieldNames()
    keys = [*(c for c in columns if c != "received_ms"), "week"]
    log = UpdateLog(os.path.join(work, "events"), keys, T.StructType([
        *SCHEMAS["stock_events"].fields, T.StructField("week", T.StringType())]), partition_by="week")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.groupBy(*keys).agg(F.min("received_ms").alias("received_ms")).persist()
        # Week labels only: at most one per week of history, whatever the batch size.
        weeks = [r.week for r in batch.select("week").distinct().collect()]
        touched = F.col("week").isin([w for w in weeks if w is not None])
        if None in weeks:
            touched = touched | F.col("week").isNull()
        # Earlier batches only: a batch that is replayed must not take its own first try for known.
        known = log.read_latest(spark, upto=batch_id - 1).where(touched).withColumnRenamed("received_ms", "_known_ms")
        merged = batch.unionByName(known, allowMissingColumns=True).groupBy(*keys).agg(
            F.min("received_ms").alias("received_ms"), F.min("_known_ms").alias("_known_ms"), F.max(
                F.col("_known_ms").isNotNull()).alias("_is_known"))
        log.write(merged.where(~F.col("_is_known") | (F.col("received_ms") < F.col("_known_ms"))).select(
            *log.schema.fieldNames()), batch_id)
        batch.unpersist()

    events = read_stream(spark, data_dir, "stock_events", max_files_per_trigger).withColumn(
        "week", business_week_of_ms("event_ms"))
    _run(events.writeStream.foreachBatch(write_batch), os.path.join(work, "progress"), trigger)
    return log.read_latest(spark).select(*columns)


EVENT_SCHEMA = T.StructType([
    *SCHEMAS["stock_events"].fields, T.StructField("event_date", T.DateType()),
    T.StructField("invalid_column", T.StringType()), T.StructField("valid", T.BooleanType()),
    T.StructField("week", T.StringType()),
])


def _loaded_stock_events(spark: SparkSession, data_dir: str, work_dir: str | None, trigger: dict | None) -> DataFrame:
    """Load what has arrived; returns all loaded rows, valid or not."""
    work = _work(spark, "load_stock_events", data_dir, work_dir, "stock_events")
    checked = validated_stock_events(read_stream(spark, data_dir, "stock_events")).withColumn(
        "valid", F.col("invalid_column").isNull())
    loaded = os.path.join(work, "loaded")
    _run(checked.writeStream.format("parquet").partitionBy("valid", "week").option("path", loaded),
         os.path.join(work, "progress"), trigger)
    return spark.read.schema(EVENT_SCHEMA).parquet(loaded)


def load_stock_events(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT, work_dir: str | None = None,
                      trigger: dict | None = None) -> DataFrame:
    """Load raw stock events into a table partitioned by validity and business week.

    Rows missing a site, SKU, class, quantity or time are set aside with the first failing column.
    One stream reads every file once and commits both parts together, so valid and quarantined
    rows always add up to the rows read. Returns the valid ones.
    """
    loaded = _loaded_stock_events(spark, data_dir, work_dir, trigger).where("valid")
    return loaded.select(*SCHEMAS["stock_events"].fieldNames(), "event_date", "week")


def stock_event_quarantine(spark: SparkSession, data_dir: str, cfg: KpiConfig = DEFAULT, work_dir: str | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Stock events `load_stock_events` set aside, with the first column that failed.

    Runs the loader first; it only processes files it has not seen, so this is cheap after a load.
    """
    loaded = _loaded_stock_events(spark, data_dir, work_dir, trigger).where("not valid")
    return loaded.select(*SCHEMAS["stock_events"].fieldNames(), "event_date", "week", "invalid_column")
