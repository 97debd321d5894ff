"""Watermarked streaming jobs for sessionization and abandoned cart detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when, window
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.analytics.sessions import INACTIVITY_TIMEOUT
from shoptrail.functions.clock import DAY
from shoptrail.functions.measures import is_event_type, purchase_count
from shoptrail.schemas import ddl
from shoptrail.sources import files
from shoptrail.streaming.job import WatermarkedJob, filter_on_time_events


class Visits(WatermarkedJob):
    """Sessionizes events with a 30-minute inactivity gap. Late events can extend or merge sessions."""

    columns = {
        "user_id": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "events": "bigint",
        "purchases": "bigint",
    }

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        session_window = F.session_window(
            "timestamp", f"{INACTIVITY_TIMEOUT.seconds} seconds"
        )
        sessions_df = (
            filter_on_time_events(stream_df)
            .groupBy(session_window, "user_id")
            .agg(
                F.min("timestamp").alias("started_at"),
                F.max("timestamp").alias("ended_at"),
                count("*").alias("events"),
                purchase_count().alias("purchases"),
            )
        )
        return sessions_df.writeStream.outputMode("append").foreachBatch(self.append)

    def still_open(self, state_df: DataFrame) -> DataFrame:
        fields = {"visit": "struct<start: timestamp, end: timestamp>", **self.columns}
        sessions_df = state_df.select(col("value").cast(f"struct<{ddl(fields)}>"))
        return sessions_df.select("value.*").drop("visit")


class AbandonedCarts(WatermarkedJob):
    """Detects add-to-cart events with no purchase for the same user and product within 24 hours.

    Only the last same-day purchase and the first next-day purchase are needed to classify a cart.
    For each two-day window, the state therefore holds the first day's cart events and only those
    two purchase timestamps per user and product. A stream-stream join would compare every cart
    event of a high-volume user with every purchase.
    """

    columns = {"user_id": "string", "product_id": "string", "carted_at": "timestamp"}

    _shopping = ("window", "user_id", "product_id")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        events_df = stream_df.filter(
            is_event_type("add_to_cart", "purchase") & isnotnull("product_id")
        )
        windowed_df = filter_on_time_events(events_df).select(
            window("timestamp", "2 days", "1 day"), "*"
        )
        event_time = col("timestamp")
        is_first_day = event_time < col("window.start") + lit(DAY)
        aggregated_df = (
            windowed_df.filter(is_first_day | is_event_type("purchase"))
            .withColumn("carted_at", when(is_event_type("add_to_cart"), event_time))
            .groupBy(*self._shopping, "carted_at")
            .agg(
                F.max(when(is_first_day, event_time)).alias("last_same_day"),
                F.min(when(~is_first_day, event_time)).alias("first_next_day"),
            )
        )
        return aggregated_df.writeStream.outputMode("append").foreachBatch(
            self._store_abandoned
        )

    def _store_abandoned(self, batch: DataFrame, batch_id: int) -> None:
        """Append abandoned carts, rereading the batch in the job's own session for AQE skew joins."""
        path = files.join(self.root, "closed_windows")
        batch.write.mode("overwrite").parquet(path)
        self.append(
            self._abandoned(self.spark.read.schema(batch.schema).parquet(path)),
            batch_id,
        )

    def _abandoned(self, windows_df: DataFrame) -> DataFrame:
        carts_df = windows_df.filter("carted_at IS NOT NULL").select(
            *self._shopping, "carted_at"
        )
        purchases_df = windows_df.filter("carted_at IS NULL").drop("carted_at")
        is_purchased = (col("last_same_day") >= col("carted_at")) | (
            col("first_next_day") <= col("carted_at") + lit(DAY)
        )
        joined_df = carts_df.join(purchases_df, list(self._shopping), "left")
        return joined_df.filter(~coalesce(is_purchased, lit(False))).select(
            *self.columns
        )

    def still_open(self, state_df: DataFrame) -> DataFrame:
        """Return carts in open windows that have no matching purchase yet, treating them as abandoned."""
        purchase_time_exprs = (
            "value.max AS last_same_day",
            "value.min AS first_next_day",
        )
        return self._abandoned(state_df.selectExpr("key.*", *purchase_time_exprs))
