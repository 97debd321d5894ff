"""Approximate queries over the raw events in an input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sketches import audiences, distributions
from shoptrail.sources.scratch import create_scratch_folder
from shoptrail.sources.tables import ShopTables


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users from persisted sketches."""
    summaries = audiences.UserSummaries(
        spark, create_scratch_folder(spark, "summaries")
    )
    summaries.update(ShopTables(spark, data_dir).timed_events())
    return summaries.active_users()


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and IP addresses that viewed each product."""
    return audiences.product_reach(ShopTables(spark, data_dir).events())


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap for each pair of catalogue categories."""
    tables = ShopTables(spark, data_dir)
    return audiences.category_overlap(tables.events(), tables.catalog())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of session duration and event count."""
    return distributions.session_quantiles(ShopTables(spark, data_dir).timed_events())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, IP addresses and products that account for at least 0.5% of all events."""
    return distributions.heavy_hitters(ShopTables(spark, data_dir).events())
