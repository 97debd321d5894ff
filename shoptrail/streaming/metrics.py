"""Streaming jobs that incrementally update the shop's metrics from raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    posexplode,
    timestamp_diff,
    to_date,
    trunc,
    window,
)

from shoptrail.functions.clock import HOUR
from shoptrail.functions.measures import conversion_rate, funnel_counts, is_event_type
from shoptrail.operators import cleaning, gold
from shoptrail.operators.ranking import top_per_group
from shoptrail.schemas import FUNNEL_STAGES, SALES, USERS
from shoptrail.streaming.job import UpsertJob, filter_on_time_events, running_key_counts

TRENDING_PRODUCTS = 5
TRENDING_HOURS = 6


def _with_window_start(df: DataFrame, start_col: str) -> DataFrame:
    """Replace the window column with its start time and add the month partition column.

    The metric tables are small, so they are partitioned by month.
    """
    start = col("window.start")
    return df.withColumns({start_col: start, "month": trunc(start, "month")}).drop(
        "window"
    )


class DailyActiveUsers(UpsertJob):
    """Maintain exact counts of distinct users and events per event date.

    The state store tracks the users of each open daily window and holds the day's total event
    count under a null user ID. Each micro-batch adds its first-seen users to the stored count.
    """

    columns = USERS.gold_columns
    partitioning = {"month": "date"}

    def updates(self, stream_df: DataFrame) -> DataFrame:
        user_and_total = explode(array("user_id", lit(None)))
        events = filter_on_time_events(stream_df).select(
            "timestamp", user_and_total.alias("user_id")
        )
        return running_key_counts(events, [window("timestamp", "1 day"), "user_id"])

    def changes(self, batch_df: DataFrame) -> DataFrame:
        by_date = _with_window_start(batch_df, "date").groupBy(
            "month", to_date("date").alias("date")
        )
        return by_date.agg(
            count_if(col("is_new") & col("user_id").isNotNull()).alias("unique_users"),
            F.max("rows").alias("total_events"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("month", "date").agg(
            F.sum("unique_users").alias("unique_users"),
            F.max("total_events").alias("total_events"),
        )


class ProductSales(UpsertJob):
    """Maintain units sold and revenue per event date and product.

    Running totals live in the target table, so there is no watermark and late events are kept.
    """

    columns = SALES.gold_columns
    partitioning = {"date": "date"}
    has_watermark = False

    def updates(self, stream_df: DataFrame) -> DataFrame:
        purchases = cleaning.timed_events(stream_df.filter(is_event_type("purchase")))
        return purchases.select("date", "event_type", "product_id", "category", "price")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return gold.product_sales(batch_df)

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("date", "product_id", "category").agg(
            F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue")
        )


class HourlyFunnel(UpsertJob):
    """Maintain funnel counts and conversion rate per clock hour and device.

    Counts never decrease, so the maximum is always the latest value.
    """

    columns = {
        "hour_start": "timestamp",
        "device": "string",
        **dict.fromkeys(FUNNEL_STAGES.values(), "bigint"),
        "conversion_rate": "double",
    }
    partitioning = {"month": "date"}

    def updates(self, stream_df: DataFrame) -> DataFrame:
        by_hour = filter_on_time_events(stream_df).groupBy(
            window("timestamp", "1 hour"), "device"
        )
        return by_hour.agg(*funnel_counts())

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return _with_window_start(batch_df, "hour_start")

    def combine(self, df: DataFrame) -> DataFrame:
        latest_counts = (F.max(name).alias(name) for name in FUNNEL_STAGES.values())
        hourly_counts = df.groupBy("month", "hour_start", "device").agg(*latest_counts)
        return hourly_counts.withColumn("conversion_rate", conversion_rate())


class TrendingProducts(UpsertJob):
    """Maintain the most viewed products per six-hour window, sliding on the hour.

    Each state row holds a product's view counts for all 24 windows that start on a given day,
    which uses a tenth of the state of one row per window. Counts never decrease, so a window's
    top products can be recomputed from its previous top products and the micro-batch's updates.
    """

    columns = {
        "window_start": "timestamp",
        "position": "int",
        "product_id": "string",
        "page_views": "bigint",
    }
    partitioning = {"month": "date"}

    def updates(self, stream_df: DataFrame) -> DataFrame:
        views = filter_on_time_events(
            stream_df.filter(is_event_type("page_view") & isnotnull("product_id"))
        )
        daily_window = window("timestamp", f"{23 + TRENDING_HOURS} hours", "24 hours")
        windowed_views = views.select(
            daily_window, "timestamp", "product_id"
        ).withColumn("hour", timestamp_diff("HOUR", "window.start", "timestamp"))
        hour = col("hour")
        counts = (
            count_if(hour.between(start, start + TRENDING_HOURS - 1))
            for start in range(24)
        )
        return windowed_views.groupBy("window", "product_id").agg(
            array(*counts).alias("counts")
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        windows = batch_df.select("*", posexplode("counts").alias("hour", "page_views"))
        start = col("day") + col("hour") * lit(HOUR)
        counts = _with_window_start(windows.filter("page_views > 0"), "day").select(
            "month", start.alias("window_start"), "product_id", "page_views"
        )
        return self._leaders(counts)

    def combine(self, df: DataFrame) -> DataFrame:
        by_product = df.groupBy("month", "window_start", "product_id")
        return self._leaders(by_product.agg(F.max("page_views").alias("page_views")))

    @staticmethod
    def _leaders(counts: DataFrame) -> DataFrame:
        order = [desc("page_views"), "product_id"]
        return top_per_group(counts, ["window_start"], order, TRENDING_PRODUCTS)
