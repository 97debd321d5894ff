"""Sessionization of user events: sessions by IP address and day, visits by inactivity timeout."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, when

from shoptrail.functions.clock import time_bucket_start
from shoptrail.functions.measures import (
    funnel_counts,
    purchase_count,
    purchase_revenue,
    sum_or_zero,
)
from shoptrail.functions.records import session_id
from shoptrail.functions.windows import preceding_rows_frame
from shoptrail.schemas import SESSION_KEY

INACTIVITY_TIMEOUT = dt.timedelta(minutes=30)


def session_summary(events: DataFrame) -> DataFrame:
    """Compute each session's time range, funnel counts and revenue, hashing its id only once."""
    return events.groupBy(*SESSION_KEY).agg(
        session_id(col("date")).alias("session_id"),
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        count("*").alias("events"),
        *funnel_counts(),
        purchase_revenue().alias("revenue"),
    )


def visits(
    events: DataFrame, idle_timeout: dt.timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Sessionize each user's events into visits, splitting on gaps longer than ``idle_timeout``.

    A gap inside a time bucket of that length cannot end a visit, so events are pre-aggregated per
    bucket. This bounds each user's window partition by the time range rather than the event count.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    last_seen = F.max("ended_at").over(preceding_rows_frame(user_window))
    is_new_visit = coalesce(
        col("started_at") > last_seen + lit(idle_timeout), lit(True)
    )
    visit_buckets = (
        _aggregate_time_buckets(events, idle_timeout)
        .withColumn("opens_visit", is_new_visit)
        .withColumns(
            {
                "visit_number": count_if("opens_visit").over(user_window).cast("int"),
                "first_slot": F.max(when(col("opens_visit"), col("slot"))).over(
                    user_window
                ),
            }
        )
    )
    is_new_device = coalesce(col("previous_slot") < col("first_slot"), lit(True))
    return visit_buckets.groupBy("user_id", "visit_number").agg(
        *_session_aggregates(),
        sum_or_zero(when(is_new_device, col("devices"))).alias("devices"),
    )


def _aggregate_time_buckets(
    events: DataFrame, bucket_duration: dt.timedelta
) -> DataFrame:
    """Aggregate user activity per time bucket, counting devices by the bucket of their prior use.

    This allows counting a visit's distinct devices without collecting them into a set.
    """
    bucket = time_bucket_start("timestamp", bucket_duration).alias("slot")
    per_device = events.groupBy("user_id", bucket, "device").agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        count("*").alias("events"),
        purchase_count().alias("purchases"),
    )
    previous_bucket = lag("slot").over(
        Window.partitionBy("user_id", "device").orderBy("slot")
    )
    return (
        per_device.withColumn("previous_slot", previous_bucket)
        .groupBy("user_id", "slot", "previous_slot")
        .agg(*_session_aggregates(), count("device").alias("devices"))
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    ]
