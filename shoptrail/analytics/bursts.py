"""Detect user ids with bot-like bursts of events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from shoptrail.functions.clock import MINUTE, time_bucket_start
from shoptrail.functions.windows import unbounded_frame, sum_preceding
from shoptrail.operators.skew import salted_join
from shoptrail.sources.scratch import checkpointed, stored

BURST_EVENT_THRESHOLD = 20


def burst_users(
    events: DataFrame,
    min_events: int = BURST_EVENT_THRESHOLD,
    span: dt.timedelta = MINUTE,
) -> DataFrame:
    """Return users with at least ``min_events`` within any ``span``, and their peak event count.

    A burst overlaps at most two time buckets of length ``span``, so one holds at least half of its
    events. Counting per bucket is a cheap prefilter that excludes nearly all users before sorting.
    """
    bucket_counts = events.groupBy(
        "user_id", time_bucket_start("timestamp", span)
    ).count()
    busy_buckets = bucket_counts.filter(col("count") * 2 >= min_events)
    candidates = stored(
        busy_buckets.groupBy("user_id").agg(F.sum("count").alias("busy_events"))
    )
    event_counts = checkpointed(
        salted_join(
            events, candidates, ["user_id"], size="busy_events", how="left_semi"
        )
        .groupBy("user_id", "timestamp", "ip_address")
        .agg(count("*").alias("events"))
    )
    totals = event_counts.groupBy("user_id").agg(
        F.sum("events").alias("total_events"),
        count_distinct("ip_address").alias("addresses"),
    )
    peak = F.min(struct((-col("in_span")).alias("fewer"), "timestamp"))
    peaks = (
        _count_events_in_window(event_counts, span)
        .filter(col("in_span") >= min_events)
        .groupBy("user_id")
        .agg(
            (-peak["fewer"]).alias("peak_events"), peak["timestamp"].alias("peak_start")
        )
    )
    return peaks.join(totals, "user_id")


def _count_events_in_window(event_counts: DataFrame, span: dt.timedelta) -> DataFrame:
    """Count each user's events in a sliding window of length ``span`` starting at each timestamp.

    A window aligned with a bucket contains exactly that bucket's events. As it slides forward,
    those events leave and the next bucket's enter, so one running sum per user and bucket suffices.
    """
    zero, events = lit(0), col("events")
    delta_rows = array(
        struct("timestamp", events.alias("leaving"), zero.alias("entering")),
        struct(
            (col("timestamp") - lit(span)).alias("timestamp"),
            zero.alias("leaving"),
            events.alias("entering"),
        ),
    )
    deltas = (
        event_counts.select("user_id", inline(delta_rows))
        .groupBy("user_id", "timestamp")
        .agg(F.sum("leaving").alias("leaving"), F.sum("entering").alias("entering"))
        .withColumn("slot", time_bucket_start("timestamp", span))
    )
    bucket_window = Window.partitionBy("user_id", "slot").orderBy("timestamp")
    net_change = sum_preceding(col("entering") - col("leaving"), bucket_window)
    counts = deltas.withColumn(
        "in_span", F.sum("leaving").over(unbounded_frame(bucket_window)) + net_change
    )
    return counts.filter("leaving > 0")
