"""Entry points that run each analysis on the raw events in a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import bursts, carts, paths, products, sessions, traffic, users
from shoptrail.sources.tables import ShopTables


def kpi_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date's four headline KPIs with the previous day's."""
    return traffic.kpi_day_over_day(ShopTables(spark, data_dir).timed_events())


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, users, purchases and revenue by weekday and hour."""
    return traffic.hourly_traffic(ShopTables(spark, data_dir).timed_events())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by week, category and device, with all subtotals."""
    return traffic.sales_cube(ShopTables(spark, data_dir).events())


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one session summary per user, IP address and day."""
    return sessions.session_summary(ShopTables(spark, data_dir).timed_events())


def inactivity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits with a 30-minute inactivity timeout."""
    return sessions.visits(ShopTables(spark, data_dir).timed_events())


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the sessions that bounce and those that reach each funnel stage in order."""
    return paths.ordered_funnel(ShopTables(spark, data_dir).timed_events())


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common paths through the four funnel stages."""
    return paths.top_paths(ShopTables(spark, data_dir).timed_events())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users, and stickiness (DAU/MAU)."""
    return users.rolling_active_users(ShopTables(spark, data_dir).timed_events())


def new_and_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per day."""
    return users.new_and_returning_users(ShopTables(spark, data_dir).timed_events())


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    return users.weekly_cohort_retention(ShopTables(spark, data_dir).timed_events())


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer on recency, frequency and monetary value (RFM)."""
    return users.rfm_scores(ShopTables(spark, data_dir).timed_events())


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user ids with at least 20 events within a minute."""
    return bursts.burst_users(ShopTables(spark, data_dir).timed_events())


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics and revenue for every catalogue product."""
    tables = ShopTables(spark, data_dir)
    return products.product_conversion(tables.events(), tables.catalog())


def markdown_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion lift from price markdowns per category."""
    tables = ShopTables(spark, data_dir)
    return products.markdown_lift(tables.events(), tables.catalog())


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history from the prices recorded in its events."""
    return products.price_history(ShopTables(spark, data_dir).timed_events())


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day and category, the cart additions that convert to a purchase within a day."""
    return carts.cart_abandonment(ShopTables(spark, data_dir).timed_events())


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last click on that product within a week."""
    return carts.last_click_attribution(ShopTables(spark, data_dir).timed_events())
