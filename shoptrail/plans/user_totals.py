"""Lifetime totals per user, updated incrementally without rescanning the history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_micros, when

from shoptrail.functions.measures import purchase_count, purchase_revenue
from shoptrail.operators import cleaning
from shoptrail.operators.deliveries import filter_by_run_dates
from shoptrail.session import apply_required_settings
from shoptrail.sources.deltas import MAX_DELTAS, DeltaTable

TOTAL_COLUMNS = {
    "user_id": "string",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "events": "bigint",
    "purchases": "bigint",
    "revenue": "double",
    "last_device": "string",
}


class UserTotals:
    """A persisted table with one row per user. Each increment upserts only the affected users."""

    def __init__(
        self, spark: SparkSession, path: str, max_deltas: int = MAX_DELTAS
    ) -> None:
        apply_required_settings(spark)
        columns = {**TOTAL_COLUMNS, "last_device_at": "timestamp"}
        self._table = DeltaTable(
            spark, path, columns, "user_id", _aggregate_by_user, max_deltas
        )

    def apply(self, bronze: DataFrame, days: Sequence[dt.date]) -> list[dt.date]:
        """Merge the run dates that have not been applied yet and return them."""
        applied_days = self._table.applied()
        days = [day for day in days if day.isoformat() not in applied_days]
        if days:
            events = cleaning.identified_events(filter_by_run_dates(bronze, days))
            self._table.merge(
                [day.isoformat() for day in days], _aggregate_by_user_device(events)
            )
        return days

    def read(self, user_id: str | None = None) -> DataFrame:
        """Return totals for all users or one user. Sorted files let a lookup skip most data."""
        totals = self._table.read().select(*TOTAL_COLUMNS)
        return totals if user_id is None else totals.filter(totals.user_id == user_id)


def _aggregate_by_user_device(events: DataFrame) -> DataFrame:
    """Aggregate by user and device, avoiding the sort needed to select a user's last device."""
    totals = events.groupBy("user_id", col("device").alias("last_device")).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        count("*").alias("events"),
        purchase_count().alias("purchases"),
        purchase_revenue().alias("revenue"),
    )
    return totals.withColumn("last_device_at", col("last_seen"))


def _aggregate_by_user(totals: DataFrame) -> DataFrame:
    recency_key = struct(
        -unix_micros("last_device_at"), "last_device", "last_device_at"
    )
    has_device_and_time = (
        col("last_device").isNotNull() & col("last_device_at").isNotNull()
    )
    latest = F.min(when(has_device_and_time, recency_key))
    return totals.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(F.sum(name).alias(name) for name in ("events", "purchases", "revenue")),
        latest["last_device"].alias("last_device"),
        latest["last_device_at"].alias("last_device_at"),
    )
