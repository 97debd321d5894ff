"""Skew-tolerant operators over time-ordered events.

Non-skewed keys use one shuffle and a plain window, which would sort a hot key in a single task. Hot
keys are instead range-partitioned into blocks of similar row count, however narrow their time span.
Blocks are sorted independently, and only one or two rows per block are combined to propagate the
result across block boundaries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lead,
    least,
    row_number,
    struct,
    unix_micros,
    when,
)

from shoptrail.functions.clock import to_micros
from shoptrail.functions.windows import preceding_rows_frame
from shoptrail.operators.frames import union_by_name
from shoptrail.operators.ranking import assign_range_blocks
from shoptrail.operators.skew import apply_by_key_size, salted_join
from shoptrail.sources.scratch import stored


def with_next_value(
    events: DataFrame, key: Sequence[str], value: Column, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add ``next``, the value of the next event with the same key, or null for the last event.

    Duplicate rows are collapsed into one with a ``count``. The remaining events of a key must be
    unique on ``timestamp`` and ``tie_break``, and ``value`` must never be null.
    """

    def ordered_window(*block_cols: Column | str) -> WindowSpec:
        return Window.partitionBy(*key, *block_cols).orderBy("timestamp", *tie_break)

    def lead_by_key(df: DataFrame) -> DataFrame:
        deduped = df.repartition(*key).groupBy(*events.columns).count()
        return deduped.withColumn("next", lead(value).over(ordered_window()))

    def lead_by_block(df: DataFrame) -> DataFrame:
        deduped = df.groupBy(*events.columns).count()
        block_leads = assign_range_blocks(
            deduped, *key, "timestamp", *tie_break
        ).select(
            "*",
            lead(value).over(ordered_window("block")).alias("next"),
            row_number().over(ordered_window("block")).alias("place"),
        )
        # Interior rows stay partitioned by block; boundary rows share one window partition per key.
        interior_block = when(
            (col("place") > 1) & col("next").isNotNull(), col("block")
        )
        next_value = coalesce("next", lead(value).over(ordered_window(interior_block)))
        return block_leads.select(*deduped.columns, next_value.alias("next"))

    return apply_by_key_size(events, key, ordinary=lead_by_key, hot=lead_by_block)


def as_of_match(
    events: DataFrame,
    asking: Column,
    offering: Column,
    key: Sequence[str],
    within: dt.timedelta,
    *,
    forward: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """As-of join the ``asking`` events (left side) to the ``offering`` events (candidates) by key.

    Each left event matches the latest candidate at or before it, or with ``forward`` the earliest
    at or after it, up to the ``within`` tolerance. The result has a ``match`` struct with that
    event's ``timestamp`` and ``carry`` columns, or null. Ties go to the smallest ``carry`` values,
    nulls last. Null keys never match. No row pairs are generated, so the cost stays linear.
    """
    # A forward match is a backward match on negated time. The best candidate is the minimum struct.
    sort_time = unix_micros("timestamp") * (-1 if forward else 1)
    tie_breakers = [part for name in carry for part in (col(name).isNull(), col(name))]
    is_candidate = least(offering.eqNullSafe(True), *map(isnotnull, key))
    candidate = when(
        is_candidate, struct((-sort_time).alias("age"), *tie_breakers, "timestamp")
    )
    payload = struct(*(name for name in events.columns if name not in key))
    timeline = events.filter(asking | offering).select(
        *key,
        sort_time.alias("clock"),
        candidate.alias("offer"),
        when(asking, payload).alias("asker"),
    )

    def best_by_key(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*key).orderBy("clock")
        return df.withColumn("best", F.min("offer").over(window)).filter(
            "asker IS NOT NULL"
        )

    matched = apply_by_key_size(
        timeline, key, best_by_key, hot=lambda df: _best_by_block(df, key)
    )
    in_tolerance = col("clock") + col("best.age") <= to_micros(within)
    match = when(
        in_tolerance, struct(*(f"best.{name}" for name in ("timestamp", *carry)))
    )
    return matched.select(*key, "asker.*", match.alias("match"))


def _best_by_block(timeline: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the left-side rows of hot keys with their running ``best`` candidate.

    Each block is seeded with the best candidate of all preceding blocks. The seed row has a null
    ``clock``, so it sorts first.
    """
    timeline = stored(timeline)
    aggs = F.min("offer").alias("offer"), count("asker").alias("askers")
    by_time = assign_range_blocks(
        timeline.groupBy(*key, "clock").agg(*aggs), *key, "clock"
    )
    preceding_blocks = preceding_rows_frame(Window.partitionBy(*key).orderBy("block"))
    seeds = (
        by_time.groupBy(*key, "block")
        .agg(F.min("offer").alias("offer"))
        .withColumn("offer", F.min("offer").over(preceding_blocks))
    )
    best = F.min("offer").over(Window.partitionBy(*key, "block").orderBy("clock"))
    matches = union_by_name([by_time, seeds]).select(
        *key, "clock", "askers", best.alias("best")
    )
    left = timeline.filter("asker IS NOT NULL")
    lookup = stored(matches.filter("askers > 0"))
    return salted_join(left, lookup, [*key, "clock"], size="askers", how="left").drop(
        "askers"
    )
