"""Queries that replay a directory of input tables through each streaming job, with restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.scratch import create_scratch_folder
from shoptrail.sources.tables import ShopTables
from shoptrail.streaming import behaviour, ingest, metrics
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.replay import replay_events, replay_lines


def _run_event_stream(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_class(spark, create_scratch_folder(spark, "stream"))
    return replay_events(job, ShopTables(spark, data_dir).bronze_events())


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to the silver table as raw files arrive."""
    job = ingest.SilverStream(spark, create_scratch_folder(spark, "stream"))
    return replay_lines(job, ShopTables(spark, data_dir).bronze_lines())


def stream_retention_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate per run date and flag dates below 95%."""
    job = ingest.RetentionMonitor(spark, create_scratch_folder(spark, "stream"))
    return replay_lines(job, ShopTables(spark, data_dir).bronze_lines())


def stream_drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events that were sent more than once."""
    return _run_event_stream(ingest.EventDeduplicator, spark, data_dir)


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily active users, accepting events up to two days late."""
    return _run_event_stream(metrics.DailyActiveUsers, spark, data_dir)


def stream_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert product sales, accepting arbitrarily late purchases."""
    return _run_event_stream(metrics.ProductSales, spark, data_dir)


def stream_hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel per hour and device, accepting events up to two days late."""
    return _run_event_stream(metrics.HourlyFunnel, spark, data_dir)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed products per six-hour window, sliding hourly."""
    return _run_event_stream(metrics.TrendingProducts, spark, data_dir)


def stream_inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity gap, including sessions still open."""
    return _run_event_stream(behaviour.Visits, spark, data_dir)


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return add-to-cart events that were not followed by a purchase within a day."""
    return _run_event_stream(behaviour.AbandonedCarts, spark, data_dir)
