"""Helpers for listing, filtering and partitioning the run dates of a deliveries table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

# Files with this many rows are a few megabytes, so compacting them is not worth a shuffle.
SUFFICIENT_ROWS_PER_FILE = 25_000


def run_dates(deliveries: DataFrame) -> list[dt.date]:
    """Return the distinct run dates, oldest first. One row per day is safe to collect."""
    return sorted(
        row.run_date for row in deliveries.select("run_date").distinct().collect()
    )


def partition_by_run_date(
    deliveries: DataFrame, open_files: int = 0
) -> tuple[DataFrame, list[dt.date]]:
    """Prepare deliveries for a write partitioned by run date, and return them with their run dates.

    A large deliveries table is usually stored in arrival order, and a shuffle would dominate the
    cost. Rows are therefore only rebalanced if tasks would each write to many date partitions, or
    would leave most cores idle. Writing to many partitions is acceptable if the files get enough
    rows and each task stays below ``open_files``, its limit of concurrent writers.
    """
    file_stats = deliveries.select("run_date", spark_partition_id().alias("task"))
    file_stats = file_stats.groupBy("run_date", "task").count()
    file_stats = file_stats.withColumn(
        "folders", count("*").over(Window.partitionBy("task"))
    )
    daily_stats = file_stats.groupBy("run_date").agg(
        count("*").alias("files"),
        F.sum("count").alias("rows"),
        F.max("folders").alias("folders"),
        (F.max("task") + 1).alias("tasks"),
    )
    daily_stats = daily_stats.collect()
    num_files = sum(day.files for day in daily_stats)
    num_rows = sum(day.rows for day in daily_stats)
    num_tasks = max((day.tasks for day in daily_stats), default=0)
    num_cores = deliveries.sparkSession.sparkContext.defaultParallelism
    fanout_ok = num_rows >= SUFFICIENT_ROWS_PER_FILE * num_files and all(
        day.folders < open_files for day in daily_stats
    )
    if (
        num_files > 2 * (num_tasks + len(daily_stats)) and not fanout_ok
    ) or 2 * num_tasks < num_cores:
        deliveries = deliveries.hint("rebalance", "run_date")
    return deliveries, sorted(run_date for run_date, *_ in daily_stats)


def filter_by_run_dates(deliveries: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Filter to the given run dates with a predicate that can be pushed down to the scan."""
    return deliveries.filter(col("run_date").isin(list(days)))


def split_evenly(days: Sequence[dt.date], num_chunks: int) -> list[Sequence[dt.date]]:
    """Split days into at most ``num_chunks`` consecutive, non-empty chunks of similar length."""
    bounds = [len(days) * i // num_chunks for i in range(num_chunks + 1)]
    return [days[start:end] for start, end in zip(bounds, bounds[1:]) if start < end]
