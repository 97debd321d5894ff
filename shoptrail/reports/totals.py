"""Aggregate the three warehouse tables into one row per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, lit, sequence, when

from shoptrail.functions.measures import percent, sum_or_zero
from shoptrail.operators.frames import union_by_name

TOTALS = (
    "unique_users",
    "total_events",
    "sales_rows",
    "units_sold",
    "revenue",
    "funnel_rows",
    "page_views",
    "purchases",
)


def _union_tables(users: DataFrame, sales: DataFrame, funnel: DataFrame) -> DataFrame:
    """Union the tables so that one aggregation replaces three aggregations and two outer joins."""
    tables = {"user_rows": users, "sales_rows": sales, "funnel_rows": funnel}
    return union_by_name(
        df.withColumn(count_col, lit(1)) for count_col, df in tables.items()
    )


def daily_totals(users: DataFrame, sales: DataFrame, funnel: DataFrame) -> DataFrame:
    """Return row counts and totals for each date in any table, with 0 where a table lacks it."""
    combined = _union_tables(users, sales, funnel)
    return combined.groupBy("date").agg(*(sum_or_zero(c).alias(c) for c in TOTALS))


def _calendar_totals(
    users: DataFrame, sales: DataFrame, funnel: DataFrame
) -> DataFrame:
    """Return totals for every date from the earliest to the latest, filling gaps with 0.

    Each loaded date generates the missing dates up to the next one, so tables are scanned once.
    """
    metric_cols = ("user_rows", *TOTALS)
    grouped = _union_tables(users, sales, funnel).groupBy(col("date").alias("loaded"))
    totals = grouped.agg(*(sum_or_zero(c).alias(c) for c in metric_cols))
    range_end = coalesce(lead("loaded").over(Window.orderBy("loaded")) - 1, "loaded")
    date_ranges = totals.withColumn("dates", sequence("loaded", range_end))
    date_spine = date_ranges.withColumn("date", explode("dates"))
    return date_spine.selectExpr(
        "date", *(f"IF(date = loaded, {c}, 0) AS {c}" for c in metric_cols)
    )


def daily_kpis(users: DataFrame, sales: DataFrame, funnel: DataFrame) -> DataFrame:
    """Return KPIs per calendar day. Conversion is computed from totals, not from stored rates."""
    return _calendar_totals(users, sales, funnel).select(
        "date",
        col("unique_users").alias("total_users"),
        "total_events",
        col("purchases").alias("total_purchases"),
        col("page_views").alias("total_page_views"),
        percent("purchases", "page_views").alias("conversion_pct"),
        col("revenue").alias("total_revenue"),
    )


def consistency_audit(
    users: DataFrame, sales: DataFrame, funnel: DataFrame
) -> DataFrame:
    """Label each calendar day as missing, partial, mismatch (units sold vs. purchases) or ok."""
    users_missing = col("user_rows") == 0
    funnel_missing = col("funnel_rows") == 0
    status = (
        when(users_missing & funnel_missing & (col("sales_rows") == 0), "missing")
        .when(users_missing | funnel_missing, "partial")
        .when(col("units_sold") != col("purchases"), "mismatch")
        .otherwise("ok")
    )
    count_cols = ["user_rows", "sales_rows", "funnel_rows", "units_sold", "purchases"]
    return _calendar_totals(users, sales, funnel).select(
        "date", *count_cols, status.alias("status")
    )
