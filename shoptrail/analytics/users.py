"""User activity, retention and RFM scoring.

Windows run over a user's distinct days or weeks, so the date range bounds their partition size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    grouping_id,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from shoptrail.functions.clock import week_start
from shoptrail.functions.measures import percent, round_to_cents, sum_or_zero
from shoptrail.operators.gold import filter_purchases
from shoptrail.operators.ranking import with_prefix_sums
from shoptrail.sources.scratch import checkpointed

ROLLING_DAYS = {"dau": 1, "wau": 7, "mau": 30}

RFM_LEVELS = 5
RFM_SCORES = {
    "recency_score": "last_purchase",
    "frequency_score": "purchases",
    "monetary_score": "revenue",
}


def _user_active_dates(events: DataFrame) -> DataFrame:
    return events.select("user_id", "date").distinct()


def _user_date_window() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy("date")


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for each date with events.

    Each active date starts an interval that runs until the user's next active date. A user's
    intervals never overlap, so they can be counted first and then exploded into individual dates.
    """
    max_days = max(ROLLING_DAYS.values())
    interval_days = least(
        datediff(lead("date").over(_user_date_window()), "date"), lit(max_days)
    )
    intervals = (
        _user_active_dates(events)
        .withColumn("days", interval_days)
        .groupBy("date", "days")
        .count()
    )
    exploded = intervals.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
    counts = (
        sum_or_zero(when(col("age") < days, col("count"))).alias(name)
        for name, days in ROLLING_DAYS.items()
    )
    rolling_counts = exploded.groupBy(date_add("date", "age").alias("date")).agg(
        *counts
    )
    return rolling_counts.filter("dau > 0").withColumn(
        "stickiness", col("dau") / col("mau")
    )


def new_and_returning_users(events: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed users for each date with events."""
    gaps = _user_active_dates(events).select(
        "date",
        datediff("date", lag("date").over(_user_date_window())).alias("since"),
        datediff(lead("date").over(_user_date_window()), "date").alias("until"),
    )
    active_status = when(isnull("since"), "new").when(col("since") == 1, "retained")
    status_rows = array(
        struct("date", active_status.otherwise("returning").alias("kind")),
        struct(
            date_add("date", 1).alias("date"),
            when(~col("until").eqNullSafe(1), "lapsed").alias("kind"),
        ),
    )
    statuses = ("new", "retained", "returning", "lapsed")
    return (
        gaps.select(inline(status_rows))
        .groupBy("date")
        .agg(
            count_if(col("kind") != "lapsed").alias("active_users"),
            *(
                count_if(col("kind") == status).alias(f"{status}_users")
                for status in statuses
            ),
        )
        .filter("active_users > 0")
    )


def weekly_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    user_weeks = events.select("user_id", week_start("date").alias("week")).distinct()
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    activity = cohorts.groupBy("cohort_week", weeks_since).agg(
        count("*").alias("active_users")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    with_cohort_size = activity.withColumn("cohort_size", cohort_size)
    return with_cohort_size.withColumn(
        "retention_pct", percent("active_users", "cohort_size")
    )


def rfm_scores(events: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value. Ties score equally.

    A score is one plus the number of quintile boundaries strictly below the buyer's value, so
    buyers only need to be compared with twelve exact boundaries, four per metric.
    """
    buyers = checkpointed(
        filter_purchases(events)
        .groupBy("user_id")
        .agg(
            F.max("timestamp").alias("last_purchase"),
            count("*").alias("purchases"),
            round_to_cents(F.sum("price")).alias("revenue"),
        )
    )

    def score_metric(metric: str) -> Column:
        return (
            size(F.filter(f"cuts.{metric}", lambda boundary: boundary < col(metric)))
            + 1
        )

    boundaries = _quantile_boundaries(buyers, list(RFM_SCORES.values())).scalar()
    scores = {name: score_metric(metric) for name, metric in RFM_SCORES.items()}
    return buyers.withColumn("cuts", boundaries).withColumns(scores).drop("cuts")


def _quantile_boundaries(buyers: DataFrame, metrics: list[str]) -> DataFrame:
    """Return one row with a struct listing the exact quintile boundaries of each metric."""
    histograms = buyers.groupingSets([[metric] for metric in metrics], *metrics).agg(
        grouping_id().alias("measure"), count("*").alias("n")
    )
    cumulative_counts = with_prefix_sums(
        histograms, metrics, {"n": col("n")}, ["measure"]
    )
    candidates = cumulative_counts.withColumn(
        "fifth", explode(lit(list(range(1, RFM_LEVELS))))
    )
    target = col("fifth") * col("n_total")
    range_start = RFM_LEVELS * col("n_before")
    boundaries = candidates.filter(
        (range_start < target) & (target <= range_start + RFM_LEVELS * col("n"))
    )
    return boundaries.agg(
        struct(*(collect_list(metric).alias(metric) for metric in metrics))
    )
