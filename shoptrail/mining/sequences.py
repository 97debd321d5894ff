"""Sequential pattern mining over the categories viewed in each session."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    size,
    sort_array,
    struct,
    transform,
)

from shoptrail.functions.evaluation import evaluate_once
from shoptrail.functions.measures import is_event_type
from shoptrail.functions.records import session_digest
from shoptrail.operators.frames import union_by_name
from shoptrail.operators.skew import salted_join
from shoptrail.session import choose_task_count
from shoptrail.sources.scratch import checkpointed, stored

MIN_SUPPORT_COUNT = 5
MIN_SUPPORT_DENOMINATOR = 200

# Pruning long sessions is lossless only for sequences up to this length.
MAX_SEQUENCE_LENGTH = 4
LONG_SESSION_VIEWS = 100
MIN_SESSIONS_PER_TASK = 5_000


def frequent_category_sequences(
    events: DataFrame,
    min_sessions: int = MIN_SUPPORT_COUNT,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
    long_session: int = LONG_SESSION_VIEWS,
) -> DataFrame:
    """Mine frequent sequences of two to four categories viewed at strictly increasing timestamps.

    Frequent sequences grow by one category at a time, as in PrefixSpan (Pei et al., 2001). Most
    sessions follow one of a few paths, so paths are deduplicated and weighted by session count.
    Spark's PrefixSpan does not support weights and tests every frequent prefix on every session.
    """
    page_views = events.filter(is_event_type("page_view") & col("category").isNotNull())
    views = stored(page_views.select(session_digest(), "timestamp", "category"))
    session_lengths = stored(views.groupBy("session").agg(count("*").alias("views")))
    num_sessions = session_lengths.count()
    is_frequent = col("sessions") >= max(
        min_sessions, math.ceil(num_sessions / support_denominator)
    )

    category_counts = views.groupBy("category").agg(
        count_distinct("session").alias("sessions")
    )
    filtered_views = views.join(
        stored(category_counts.filter(is_frequent)), "category", "left_semi"
    )
    long_sessions = stored(session_lengths.filter(col("views") > long_session))
    joined = salted_join(
        filtered_views, long_sessions, ["session"], size="views", how="left"
    )
    pruned = union_by_name(
        [
            joined.filter("views IS NULL"),
            _prune_long_sessions(stored(joined.filter("views > 0"))),
        ]
    )

    # Paths are small but expensive to process, so Spark would create too few partitions.
    num_partitions = choose_task_count(
        events.sparkSession, num_sessions, MIN_SESSIONS_PER_TASK
    )
    prefixes = checkpointed(
        _extend_sequences(_build_distinct_paths(pruned).repartition(num_partitions))
    )
    levels = []
    for _ in range(MAX_SEQUENCE_LENGTH - 1):
        prefixes = _extend_sequences(prefixes)
        support_counts = prefixes.groupBy("categories").agg(
            F.sum("sessions").alias("sessions")
        )
        levels.append(stored(support_counts.filter(is_frequent)))
        prefixes = prefixes.join(levels[-1], "categories", "left_semi")
    return union_by_name(levels).withColumn("support", col("sessions") / num_sessions)


def _prune_long_sessions(views: DataFrame) -> DataFrame:
    """Drop redundant views from long sessions, preserving all sequences of up to four categories.

    A sequence can always start at its first category's first view and end at its last category's
    last view. Its second item can be the earliest matching view after the start, and its third the
    latest before the end. So between consecutive boundaries (any category's first or last view),
    only the earliest and latest view of each category are needed.
    """
    ts = col("timestamp")
    category_spans = views.groupBy("session", "views", "category").agg(
        F.min(ts).alias("first"), F.max(ts).alias("last")
    )
    boundaries = category_spans.groupBy("session", "views").agg(
        collect_list("first").alias("firsts"), collect_list("last").alias("lasts")
    )
    joined = salted_join(
        views.drop("views"), stored(boundaries), ["session"], size="views"
    )
    num_started = size(F.filter("firsts", lambda first: first < ts)).alias("begun")
    num_remaining = size(F.filter("lasts", lambda last: last > ts)).alias("ahead")
    by_interval = joined.groupBy("session", "category", num_started, num_remaining)
    endpoints = by_interval.agg(array(F.min(ts), F.max(ts)).alias("kept"))
    return endpoints.select("session", "category", explode("kept").alias("timestamp"))


def _build_distinct_paths(views: DataFrame) -> DataFrame:
    """Count ``sessions`` per distinct path, with an empty prefix and the full path in ``rest``.

    Timestamps are replaced with their rank so that identical paths at different times match.
    """
    sorted_views = sort_array(collect_set(struct("timestamp", "category")))
    sessions = (
        views.groupBy("session")
        .agg(sorted_views.alias("views"))
        .filter(size("views") > 1)
    )
    ranked_views = transform(
        "views",
        lambda view: struct(
            array_position("instants", view["timestamp"]).alias("rank"),
            view["category"].alias("category"),
        ),
    )
    return (
        sessions.withColumn(
            "instants", evaluate_once(array_distinct("views.timestamp"))
        )
        .groupBy(ranked_views.alias("rest"))
        .agg(count("*").alias("sessions"))
        .withColumn("categories", array().cast("array<string>"))
    )


def _extend_sequences(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix by the first occurrence of each category in its suffix (``rest``)."""
    first_view = get(
        "rest", array_position("rest.category", col("category")).cast("int") - 1
    )
    return (
        prefixes.withColumn("category", explode(array_distinct("rest.category")))
        .withColumn("reached", evaluate_once(first_view["rank"]))
        .select(
            array_append("categories", col("category")).alias("categories"),
            F.filter("rest", lambda view: view["rank"] > col("reached")).alias("rest"),
            "sessions",
        )
    )
