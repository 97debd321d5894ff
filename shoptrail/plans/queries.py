"""Batch job entry points that run against a directory of input tables.

Each job uses a new lake or warehouse in the shared scratch directory and returns what it wrote.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from shoptrail.operators import cleaning, gold
from shoptrail.operators.deliveries import filter_by_run_dates, run_dates, split_evenly
from shoptrail.operators.frames import union_by_name
from shoptrail.operators.ranking import with_position
from shoptrail.plans import compaction, erasure, recovery
from shoptrail.plans.backfill import RunLog, backfill
from shoptrail.plans.daily import RunOptions, run_day, run_days, stage_report
from shoptrail.plans.drill import ReadFault, fault_drill
from shoptrail.plans.gate import check_retention, retention_report
from shoptrail.plans.publish import load_report, publish
from shoptrail.plans.restate import EventDateTables
from shoptrail.plans.rewrite import DENSE_COMPRESSION
from shoptrail.plans.transform import build_silver, transform, transform_delivery
from shoptrail.plans.user_totals import UserTotals
from shoptrail.quality.lines import quarantine
from shoptrail.reports.totals import daily_totals
from shoptrail.schemas import (
    EVENT_COLUMNS,
    FUNNEL,
    SALES,
    WAREHOUSE_TABLES,
    WarehouseTable,
)
from shoptrail.session import run_concurrently
from shoptrail.sources import files
from shoptrail.sources.lake import Lake
from shoptrail.sources.partitioned import OPEN_PARQUET_FILES
from shoptrail.sources.scratch import (
    create_scratch_folder,
    create_local_dataframe,
    stored,
)
from shoptrail.sources.tables import ShopTables
from shoptrail.sources.warehouse import ParquetWarehouse

DEFAULT_RUN_DATE = dt.date(2026, 6, 19)
INCREMENTS = 3
MIN_FRAGMENTS = 8
HASH_DISTRIBUTION_ROW_THRESHOLD = 100_000
DRILL_FAULTS = (
    ReadFault("bronze", dt.date(2026, 6, 19), times=1),
    ReadFault("silver", dt.date(2026, 6, 20), times=1),
    ReadFault("silver", dt.date(2026, 6, 22)),
)
HEADLINE_TOTALS = [
    "unique_users",
    "total_events",
    "units_sold",
    "revenue",
    "page_views",
]
REPLAY_COLUMNS = {
    "run_date": "date",
    "lines_recovered": "bigint",
    "lines_quarantined": "bigint",
    "silver_before": "bigint",
    "silver_after": "bigint",
    "passed_before": "boolean",
    "passed_after": "boolean",
}

# These jobs run interactively, so failed stages are retried immediately.
NO_RETRY_DELAY = RunOptions(retry_delay=dt.timedelta(0))


def _new_lake(spark: SparkSession) -> Lake:
    return Lake(spark, create_scratch_folder(spark, "lake"))


def _build_bronze_lake(spark: SparkSession, data_dir: str, *days: dt.date) -> Lake:
    """Create a lake with all raw lines, or only the given days, writing a file for each of them."""
    lake = _new_lake(spark)
    lines = ShopTables(spark, data_dir).bronze_lines()
    lake.land_lines(filter_by_run_dates(lines, days) if days else lines, days)
    return lake


def _build_full_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with bronze, silver, gold and quarantine built from all raw lines."""
    lake = _build_bronze_lake(spark, data_dir)
    run_concurrently(
        spark,
        lambda: transform(lake, lake.bronze.days()),
        lambda: quarantine(lake, ShopTables(spark, data_dir).bronze_lines()),
    )
    return lake


def _build_fragmented_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with many small silver files per run date (one per event on small dates).

    Events are hash-distributed across files, falling back to row numbers on dates where hashing
    leaves a file empty. Each task gets no more dates than it can write without sorting, and the
    long session ids are added after the shuffle.
    """
    lake = _new_lake(spark)
    events = ShopTables(spark, data_dir).events().drop("date")
    num_buckets = max(MIN_FRAGMENTS, spark.sparkContext.defaultParallelism)
    # Co-locate a visitor's events for compression, but salt the hash to avoid skew from hot keys.
    salt = expr(f"monotonically_increasing_id() DIV {HASH_DISTRIBUTION_ROW_THRESHOLD}")
    hashed = events.withColumn("position", xxhash64("user_id", "ip_address", salt))
    bucket = pmod("position", lit(num_buckets))
    bucket_counts = hashed.groupBy("run_date").agg(count_distinct(bucket)).collect()
    if sparse_days := [day for day, count in bucket_counts if count < num_buckets]:
        numbered = with_position(
            filter_by_run_dates(events, sparse_days),
            ["event_id", "timestamp"],
            ["run_date"],
        )
        hashed = hashed.filter(~col("run_date").isin(sparse_days)).unionByName(numbered)
    num_date_groups = max(1, math.ceil(len(bucket_counts) / (OPEN_PARQUET_FILES - 1)))
    partition_id = (
        pmod(unix_date("run_date"), lit(num_date_groups)) * num_buckets + bucket
    )
    assigned = hashed.withColumn("task", partition_id.cast("int")).drop("position")
    silver = cleaning.enrich(
        assigned.repartitionById(num_date_groups * num_buckets, "task")
    )
    lake.silver.overwrite(silver, clustered=True, compression=DENSE_COMPRESSION)
    return lake


def _with_gold_totals(days: DataFrame, lake: Lake) -> DataFrame:
    """Add each run date's gold totals across all event dates, filling numeric nulls with 0."""
    tables = (
        layer.read().withColumn("date", col("run_date")) for layer in lake.gold.values()
    )
    totals = daily_totals(*tables).withColumnRenamed("date", "run_date")
    return days.join(totals, "run_date", "left").fillna(0)


def _with_warehouse_totals(days: DataFrame, warehouse: ParquetWarehouse) -> DataFrame:
    totals = daily_totals(*map(warehouse.read, WAREHOUSE_TABLES))
    joined = days.join(totals, days.run_date == totals.date, "left")
    return joined.select(*days.columns, *HEADLINE_TOTALS).fillna(0, HEADLINE_TOTALS)


def _copy_warehouse(
    tables: ShopTables, *table_subset: WarehouseTable
) -> ParquetWarehouse:
    warehouse = ParquetWarehouse(
        tables.spark, create_scratch_folder(tables.spark, "warehouse")
    )
    warehouse.copy_from(tables.warehouse(), table_subset or WAREHOUSE_TABLES)
    return warehouse


def land_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the original and redelivered events as daily JSON Lines files and read them back."""
    tables = ShopTables(spark, data_dir)
    lake = _new_lake(spark)
    lake.land_events(tables.bronze_events())
    lake.land_events(tables.bronze_redelivered())
    return lake.bronze.read()


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncleaned bronze records in which at least one of the nine fields is non-null."""
    lake = _build_bronze_lake(spark, data_dir)
    has_any_field = greatest(*map(isnotnull, EVENT_COLUMNS))
    return lake.records(lake.bronze.days()).filter(has_any_field)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events as silver rows with their event date, without writing them."""
    return cleaning.enrich(ShopTables(spark, data_dir).events())


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from every day's raw lines and read it back with its partition columns."""
    lake = _build_bronze_lake(spark, data_dir)
    build_silver(lake, lake.bronze.days())
    return lake.silver.folders.read()


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and gold for every run date and return the union of the three gold tables."""
    lake = _new_lake(spark)
    transform_delivery(lake, ShopTables(spark, data_dir).bronze_events())
    gold_df = union_by_name(
        layer.read().withColumn("gold_table", lit(table.name))
        for table, layer in lake.gold.items()
    )
    key_cols = ["gold_table", "run_date", "date", "product_id", "category", "device"]
    return gold_df.select(
        *key_cols, *(name for name in gold_df.columns if name not in key_cols)
    )


def transform_run_date(
    spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Transform one run date from bronze to gold and return its totals by event date."""
    lake = _build_bronze_lake(spark, data_dir, day)
    transform(lake, [day])
    return daily_totals(*(layer.read() for layer in lake.gold.values()))


def retention_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver for every day and check whether it retained enough of the raw lines."""
    lake = _build_bronze_lake(spark, data_dir)
    days = lake.bronze.days()
    build_silver(lake, days)
    return retention_report(spark, check_retention(lake, days))


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every run date's gold to a copy of the warehouse and report each table's load."""
    tables = ShopTables(spark, data_dir)
    lake = _new_lake(spark)
    warehouse, _ = run_concurrently(
        spark,
        lambda: _copy_warehouse(tables),
        lambda: transform_delivery(lake, tables.bronze_events()),
    )
    return load_report(warehouse, publish(lake, warehouse, lake.silver.days()))


def daily_run(
    spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run one day end to end against a warehouse copy and return the copy's totals by date."""
    lake, warehouse = run_concurrently(
        spark,
        lambda: _build_bronze_lake(spark, data_dir, day),
        lambda: _copy_warehouse(ShopTables(spark, data_dir)),
    )
    run_day(lake, warehouse, day, NO_RETRY_DELAY)
    return daily_totals(*map(warehouse.read, WAREHOUSE_TABLES))


def run_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all days against an empty warehouse and report each stage's status per day."""
    lake = _build_bronze_lake(spark, data_dir)
    warehouse = ParquetWarehouse(spark, create_scratch_folder(spark, "warehouse"))
    return stage_report(
        spark, run_days(lake, warehouse, lake.bronze.days(), NO_RETRY_DELAY)
    )


def backfill_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse with one restart and report each day's outcome and totals.

    The first run completes half of the days and is interrupted after writing silver for the rest.
    """
    lake = _build_bronze_lake(spark, data_dir)
    warehouse = ParquetWarehouse(spark, create_scratch_folder(spark, "warehouse"))
    warehouse.create_tables()
    days = lake.bronze.days()
    start = min(days, default=dt.date.min)
    end = max(days, default=dt.date.max)
    batch_size = max(1, math.ceil(len(days) / 2))

    def should_stop(stage: str, batch: Sequence[dt.date]) -> bool:
        return stage == "gate" and end in batch

    for options in (
        dataclasses.replace(NO_RETRY_DELAY, should_stop=should_stop),
        NO_RETRY_DELAY,
    ):
        backfill(
            lake,
            warehouse,
            RunLog(spark, lake.run_log_path),
            start,
            end,
            options,
            batch_size,
        )

    outcomes = RunLog(spark, lake.run_log_path).report().drop("check_attempts")
    return _with_warehouse_totals(outcomes, warehouse)


def recover_from_read_errors(
    spark: SparkSession,
    data_dir: str,
    faults: Sequence[ReadFault] = DRILL_FAULTS,
    options: RunOptions = NO_RETRY_DELAY,
) -> DataFrame:
    """Backfill with read errors injected at the gate, restart once and report outcomes per day."""
    roots = {
        layer: create_scratch_folder(spark, layer)
        for layer in ("bronze", "silver", "gold")
    }
    Lake(spark, **roots).land_lines(ShopTables(spark, data_dir).bronze_lines())
    warehouse = ParquetWarehouse(spark, create_scratch_folder(spark, "warehouse"))
    warehouse.create_tables()
    return _with_warehouse_totals(
        fault_drill(roots, warehouse, faults, options), warehouse
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined lines with a renamed JSON key and report each day before and after."""
    lake = _build_full_lake(spark, data_dir)
    before = {
        check.run_date: check for check in check_retention(lake, lake.bronze.days())
    }
    recovered = recovery.replay_quarantine(lake)
    after = before | {
        check.run_date: check for check in check_retention(lake, list(recovered))
    }
    remaining = dict(lake.quarantine.read().groupBy("run_date").count().collect())
    rows = (
        (day, recovered.get(day, 0), remaining.get(day, 0))
        + (check.silver_count, after[day].silver_count, check.passed, after[day].passed)
        for day, check in before.items()
    )
    report = create_local_dataframe(spark, rows, REPLAY_COLUMNS)
    return _with_gold_totals(report, lake).select(*REPLAY_COLUMNS, *HEADLINE_TOTALS)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user erasure requests to a fully built lake and report the remaining data per day."""
    lake = _build_full_lake(spark, data_dir)
    changes = erasure.erase_users(lake, ShopTables(spark, data_dir).erasure_requests())
    remaining = retention_report(spark, check_retention(lake, lake.bronze.days()))
    report = remaining.join(changes, "run_date", "left")
    return _with_gold_totals(
        report.select(*changes.columns, "bronze_count", "silver_count"), lake
    )


def compact_silver(
    spark: SparkSession, data_dir: str, max_file_rows: int = compaction.MAX_FILE_ROWS
) -> DataFrame:
    """Write silver as many small files, compact it and report file and row statistics per day."""
    lake = _build_fragmented_lake(spark, data_dir)
    before = stored(
        compaction.file_counts(lake).selectExpr("run_date", "files AS files_before")
    )
    compaction.compact_silver(lake, max_file_rows)
    after = compaction.file_counts(lake).withColumnRenamed("files", "files_after")
    row_stats = (
        lake.silver.read()
        .groupBy("run_date")
        .agg(
            count_distinct("event_id").alias("event_ids"),
            count_distinct("session_id").alias("sessions"),
            F.min("timestamp").alias("first_event"),
            F.max("timestamp").alias("last_event"),
            F.sum("price").alias("price_total"),
        )
    )
    return before.join(after, "run_date").join(row_stats, "run_date")


def rerun_redelivered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from the original deliveries, rerun redelivered days and return the funnel."""
    tables = ShopTables(spark, data_dir)
    lake = _new_lake(spark)
    transform_delivery(lake, tables.bronze_events())
    transform_delivery(lake, tables.bronze_redelivered())
    return lake.gold[FUNNEL].read().select("run_date", *FUNNEL.columns)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact user and event counts per event date, including late-arriving events."""
    return gold.daily_active_users(ShopTables(spark, data_dir).events())


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per event date, product and category over the full history."""
    return gold.product_sales(ShopTables(spark, data_dir).events())


def funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts and conversion per event date and device over the full history."""
    return gold.funnel_metrics(ShopTables(spark, data_dir).events())


def restate_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all deliveries incrementally, restating past days, and return daily active users."""
    tables = ShopTables(spark, data_dir)
    event_date_tables = EventDateTables(spark, create_scratch_folder(spark, "restated"))
    bronze = tables.bronze_events()
    for days in split_evenly(run_dates(bronze), INCREMENTS):
        event_date_tables.take_in(filter_by_run_dates(bronze, days))
    event_date_tables.take_in(tables.bronze_redelivered())
    return event_date_tables.daily_users.read()


def user_totals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the run dates into lifetime totals per user and return the totals."""
    bronze = ShopTables(spark, data_dir).bronze_events()
    totals = UserTotals(
        spark, files.join(create_scratch_folder(spark, "users"), "user_totals")
    )
    for days in split_evenly(run_dates(bronze), INCREMENTS):
        totals.apply(bronze, days)
    return totals.read()
