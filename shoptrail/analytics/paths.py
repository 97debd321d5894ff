"""Ordered funnel and session path analysis."""

from __future__ import annotations

import datetime as dt
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    get,
    length,
    lit,
    map_from_arrays,
    pmod,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unix_micros,
    when,
)

from shoptrail.functions.clock import time_bucket_start
from shoptrail.functions.measures import is_event_type, percent
from shoptrail.functions.records import session_digest
from shoptrail.operators.frames import union_by_name
from shoptrail.operators.skew import salted_join
from shoptrail.schemas import FUNNEL_STAGES
from shoptrail.sources.scratch import checkpointed, stored

TOP_PATHS = 50
MAX_SHORT_PATH_STEPS = 1_000
BUCKET_DURATION = dt.timedelta(minutes=5)

STAGES = list(FUNNEL_STAGES)

# One-letter stage codes in funnel order, assigned so encoded paths sort the same as full paths.
STAGE_CODES = [string.ascii_lowercase[sorted(STAGES).index(stage)] for stage in STAGES]


def _timestamp_if_type(event_type: str) -> Column:
    return when(is_event_type(event_type), col("timestamp"))


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count, per date, the sessions that bounce and those that reach each funnel stage in order.

    If any four events are in funnel order, so are the first view, the first click after it, the
    last cart addition before the last purchase, and that purchase. Two aggregations find these
    without sorting.
    """
    events = events.select(session_digest(), "date", "timestamp", "event_type")
    sessions = stored(
        events.groupBy("session", "date").agg(
            count("*").alias("events"),
            F.min(_timestamp_if_type("page_view")).alias("first_view"),
            F.max(_timestamp_if_type("click")).alias("last_click"),
            F.max(_timestamp_if_type("add_to_cart")).alias("last_cart"),
            F.max(_timestamp_if_type("purchase")).alias("last_purchase"),
        )
    )
    event_time = col("timestamp")
    click_time = F.min(
        when(event_time >= col("first_view"), _timestamp_if_type("click"))
    )
    cart_time = F.max(
        when(event_time <= col("last_purchase"), _timestamp_if_type("add_to_cart"))
    )
    candidate_sessions = sessions.filter(
        "first_view <= last_click AND first_view <= last_cart"
    )
    mid_funnel_events = events.filter(is_event_type("click", "add_to_cart"))
    conversion_flags = (
        salted_join(
            mid_funnel_events, candidate_sessions, ["session", "date"], size="events"
        )
        .groupBy("session", "date")
        .agg(
            (click_time <= F.max("last_cart")).alias("carted"),
            (click_time <= cart_time).alias("purchased"),
        )
    )
    conditions = {
        "sessions": "events > 0",
        "bounced": "events = 1",
        "viewed": "first_view IS NOT NULL",
        "clicked": "first_view <= last_click",
        "carted": "carted",
        "purchased": "purchased",
    }
    counts = (
        count_if(expr(condition)).alias(name) for name, condition in conditions.items()
    )
    return union_by_name([sessions, conversion_flags]).groupBy("date").agg(*counts)


def top_paths(
    events: DataFrame, top_n: int = TOP_PATHS, short_steps: int = MAX_SHORT_PATH_STEPS
) -> DataFrame:
    """Return the most common full paths through the funnel, collapsing consecutive repeated steps.

    For long paths, only the length is computed at first. Equal paths have equal lengths, so they
    are built in full only if enough sessions share a length for one to rank in the top N.
    """
    bucket_paths = _build_bucket_paths(events)
    sessions = _measure_session_paths(bucket_paths, short_steps)
    counts = checkpointed(
        sessions.groupBy("steps", "route").agg(count("*").alias("sessions"))
    )

    paths = counts.filter("route IS NOT NULL").drop("steps")
    top_counts = paths.select("sessions").orderBy(desc("sessions")).take(top_n)
    min_sessions = top_counts[-1].sessions if len(top_counts) == top_n else 1
    candidate_lengths = counts.filter(
        col("route").isNull() & (col("sessions") >= min_sessions)
    )
    if not candidate_lengths.isEmpty():
        candidates = bucket_paths.join(
            sessions.join(candidate_lengths, "steps", "left_semi"),
            "session",
            "left_semi",
        )
        long_paths = candidates.groupBy("session").agg(
            _concat_bucket_paths(col("route")).alias("route")
        )
        paths = union_by_name(
            [paths, long_paths.groupBy("route").agg(count("*").alias("sessions"))]
        )

    sort_order = [desc("sessions"), asc("route")]
    code_to_stage = map_from_arrays(lit(STAGE_CODES), lit(STAGES))
    path = array_join(
        transform(split("route", ""), lambda code: code_to_stage[code]), ">"
    )
    return (
        paths.orderBy(*sort_order)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("position"),
            path.alias("path"),
            "sessions",
            percent("sessions", counts.agg(F.sum("sessions")).scalar()).alias(
                "share_pct"
            ),
        )
    )


def _collapse_repeated_steps(parts: Column) -> Column:
    return regexp_replace(array_join(parts, ""), r"(.)(?=\1)", "")


def _concat_bucket_paths(path: Column) -> Column:
    """Return an aggregate expression that concatenates a session's bucket paths in time order."""
    return _collapse_repeated_steps(
        sort_array(collect_list(struct("slot", path.alias("route"))))["route"]
    )


def _build_bucket_paths(events: DataFrame) -> DataFrame:
    """Encode the stages of each session and time bucket as a ``route``, one letter per step.

    Rows are deduplicated before the shuffle, the bucket duration bounds each group's size, and a
    very large session is spread over hundreds of tasks.
    """
    stage_index = array_position(lit(STAGES), col("event_type")) - 1
    steps = sort_array(
        collect_set(unix_micros("timestamp") * len(STAGES) + stage_index)
    )
    codes = transform(
        steps,
        lambda step: get(lit(STAGE_CODES), pmod(step, lit(len(STAGES))).cast("int")),
    )
    bucket = time_bucket_start("timestamp", BUCKET_DURATION).alias("slot")
    session_buckets = events.filter(is_event_type(*STAGES)).groupBy(
        session_digest(), bucket
    )
    return session_buckets.agg(_collapse_repeated_steps(codes).alias("route"))


def _measure_session_paths(bucket_paths: DataFrame, short_steps: int) -> DataFrame:
    """Return each session's exact number of ``steps``, and its ``route`` if within ``short_steps``.

    Only the first and last steps of a long bucket path can merge with adjacent buckets, so the
    steps between them are counted rather than shuffled.
    """
    is_long = length("route") > max(short_steps, 3)
    endpoints = concat_ws("*", substring("route", 1, 1), substring("route", -1, 1))
    abbreviated_path = when(is_long, endpoints).otherwise(col("route"))
    sessions = bucket_paths.groupBy("session").agg(
        _concat_bucket_paths(abbreviated_path).alias("route"),
        F.sum(length("route") - length(abbreviated_path)).alias("left_out"),
    )
    steps = length("route") + col("left_out")
    return sessions.select(
        "session",
        steps.alias("steps"),
        when(steps <= short_steps, col("route")).alias("route"),
    )
