"""Approximate distinct user counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from shoptrail.functions.clock import week_start
from shoptrail.functions.measures import is_event_type
from shoptrail.operators.ranking import with_prefix_sums
from shoptrail.sources.lake import DailyTable

# Base-2 logarithms of the sketch sizes. Standard errors are 0.8%, 1.2% and 0.8% respectively.
ACTIVE_USERS_PRECISION = 14
PRODUCT_REACH_PRECISION = 13
CATEGORY_AUDIENCE_PRECISION = 14

SUMMARY_COLUMNS = {"date": "date", "events": "bigint", "users": "binary"}


def _hashed(col_name: str) -> Column:
    """Hash non-null values so that sketches count empty strings, which they otherwise skip."""
    return when(col(col_name).isNotNull(), xxhash64(col_name))


class UserSummaries:
    """Persisted HyperLogLog sketches of users per run date and event date, up to 16 kB each."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = DailyTable(spark, path, SUMMARY_COLUMNS)

    def update(self, events: DataFrame) -> None:
        """Build sketches from complete run dates and overwrite their existing summaries."""
        summaries = events.groupBy("run_date", "date").agg(
            count("*").alias("events"),
            hll_sketch_agg(_hashed("user_id"), ACTIVE_USERS_PRECISION).alias("users"),
        )
        self.table.overwrite(summaries)

    def active_users(self) -> DataFrame:
        """Return exact event counts and approximate users per day, week and month.

        Only the stored summaries are read, so no events are scanned.
        """
        date = col("date")
        period_starts = {
            "day": date,
            "week": week_start(date),
            "month": trunc(date, "month"),
        }
        summaries = self.table.read().withColumns(period_starts)
        periods = summaries.unpivot(
            ["events", "users"], list(period_starts), "period", "period_start"
        )
        return periods.groupBy("period", "period_start").agg(
            F.sum("events").alias("total_events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )


def product_reach(events: DataFrame) -> DataFrame:
    """Return exact page views and approximate distinct users and IP addresses per product.

    Sketch size grows with cardinality, so long-tail products cost only a few bytes each.
    """

    def estimate_distinct(col_name: str) -> Column:
        return hll_sketch_estimate(
            hll_sketch_agg(_hashed(col_name), PRODUCT_REACH_PRECISION)
        )

    page_views = events.filter(
        is_event_type("page_view") & col("product_id").isNotNull()
    )
    return page_views.groupBy("product_id").agg(
        count("*").alias("page_views"),
        estimate_distinct("user_id").alias("approx_users"),
        estimate_distinct("ip_address").alias("approx_addresses"),
    )


def category_overlap(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of catalogue categories.

    Theta sketches support intersection, so each category is aggregated only once. Each sketch is
    then joined to just the pairs that need it.
    """
    product_sketches = events.groupBy("product_id").agg(
        theta_sketch_agg(_hashed("user_id"), CATEGORY_AUDIENCE_PRECISION).alias("users")
    )
    category_sketches = (
        product_sketches.join(catalog, "product_id")
        .groupBy("category")
        .agg(theta_union_agg("users", CATEGORY_AUDIENCE_PRECISION).alias("users"))
    )
    indexed = with_prefix_sums(category_sketches, ["category"], {"categories": lit(1)})
    idx = col("categories_before")
    max_idx = col("categories_total") - 1

    def build_join_side(df: DataFrame, side: str, join_key: Column) -> DataFrame:
        category = col("category").alias(f"category_{side}")
        sketch = col("users").alias(side)
        return df.select(category, sketch, join_key.alias("place"))

    left = build_join_side(
        indexed.filter(idx < max_idx), "a", explode(sequence(idx + 1, max_idx))
    )
    union_size = theta_sketch_estimate(
        theta_union("a", "b", CATEGORY_AUDIENCE_PRECISION)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return left.join(build_join_side(indexed, "b", idx), "place").select(
        "category_a",
        "category_b",
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )
