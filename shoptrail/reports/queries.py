"""Report queries over the warehouse tables in an input data directory."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from shoptrail.reports import dashboard, sales, status, totals
from shoptrail.schemas import FUNNEL, SALES, USERS, WAREHOUSE_TABLES, WarehouseTable
from shoptrail.sources.tables import ShopTables

log = logging.getLogger(__name__)

PERIOD_SUMMARY_SQL = """
WITH facts AS (
    SELECT date, unique_users, NULL AS product_id, 0 AS units_sold, 0D AS revenue,
           0 AS page_views, 0 AS purchases
    FROM daily_active_users
    UNION ALL
    SELECT date, NULL, product_id, units_sold, revenue, 0, 0 FROM product_sales
    UNION ALL
    SELECT date, NULL, NULL, 0, 0D, page_views, purchases FROM funnel_metrics
)
SELECT period,
       count(unique_users) AS days_loaded,
       avg(unique_users) AS avg_daily_users,
       count(DISTINCT product_id) AS products_sold,
       sum(units_sold) AS units_sold,
       sum(revenue) AS revenue,
       coalesce(try_divide(100D * sum(purchases), sum(page_views)), 0D) AS conversion_pct
FROM (SELECT trunc(date, :period) AS period, * FROM facts)
GROUP BY period
"""


def _read(spark: SparkSession, data_dir: str, table: WarehouseTable) -> DataFrame:
    return ShopTables(spark, data_dir).warehouse().read(table)


def _read_all(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [_read(spark, data_dir, table) for table in WAREHOUSE_TABLES]


def dashboard_page(
    spark: SparkSession, data_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Return KPIs, funnel, devices, categories and top products for a date (default: latest)."""
    return dashboard.dashboard_page(ShopTables(spark, data_dir).warehouse(), day)


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count or read error, and log a preview of daily active users."""
    warehouse = ShopTables(spark, data_dir).warehouse()
    for row in status.preview_users(warehouse).collect():
        log.info("%s: %d users, %d events", *row)
    return status.table_row_counts(warehouse)


def warehouse_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the three warehouse tables by month using parameterised SQL."""
    warehouse = ShopTables(spark, data_dir).warehouse()
    monthly_summary = warehouse.query(PERIOD_SUMMARY_SQL, {"period": "month"})
    return monthly_summary.withColumnRenamed("period", "month")


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded dates, newest first."""
    return dashboard.available_dates(_read(spark, data_dir, USERS))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users, events, purchases, page views, conversion and revenue per calendar day."""
    return totals.daily_kpis(*_read_all(spark, data_dir))


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily funnel as four ordered stages."""
    return dashboard.funnel_stages(_read(spark, data_dir, FUNNEL))


def device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's share of daily page views."""
    return dashboard.device_share(_read(spark, data_dir, FUNNEL))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category, ranked in ascending order."""
    return dashboard.category_revenue(_read(spark, data_dir, SALES))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each day."""
    return dashboard.top_products(_read(spark, data_dir, SALES))


def dau_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users and event counts, oldest first."""
    return dashboard.users_trend(_read(spark, data_dir, USERS))


def dau_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users and event counts as two chart series."""
    return dashboard.users_trend_series(_read(spark, data_dir, USERS))


def warehouse_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days that are missing, partially loaded, or have mismatched sales and funnel totals."""
    return totals.consistency_audit(*_read_all(spark, data_dir))


def category_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a category's units sold are far above or below its baseline."""
    return sales.category_anomalies(_read(spark, data_dir, SALES))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all products as A, B or C by lifetime revenue."""
    return sales.abc_classes(_read(spark, data_dir, SALES))
