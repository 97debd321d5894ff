"""Dashboard metrics. Each panel can process multiple dates at once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, desc, inline, lit, row_number, struct

from shoptrail.functions.measures import percent, round_to_cents, sum_or_zero
from shoptrail.operators.frames import union_by_name
from shoptrail.operators.ranking import top_per_group
from shoptrail.schemas import USERS, WAREHOUSE_TABLES
from shoptrail.sources.warehouse import Warehouse

TOP_PRODUCTS = 10

# Funnel chart labels mapped to their source columns, in stage order.
STAGE_LABELS = {
    "Page Views": "page_views",
    "Clicks": "clicks",
    "Add to Cart": "adds_to_cart",
    "Purchases": "purchases",
}


def _with_row_number_by_date(users: DataFrame, order_by: Column) -> DataFrame:
    """Add a row number. The unpartitioned window is safe as the table has one row per day."""
    return users.withColumn("position", row_number().over(Window.orderBy(order_by)))


def available_dates(users: DataFrame) -> DataFrame:
    """Return the dates available for reporting as strings, newest first."""
    ranked = _with_row_number_by_date(users, desc("date"))
    return ranked.select("position", col("date").cast("string"))


def users_trend(users: DataFrame) -> DataFrame:
    """Return daily active users and event counts, oldest first. Missing days are not filled in."""
    return users.select(*USERS.columns).orderBy("date")


def users_trend_series(users: DataFrame) -> DataFrame:
    """Unpivot daily active users and event counts into two chart series."""
    series = _with_row_number_by_date(users, asc("date")).unpivot(
        ["date", "position"], ["unique_users", "total_events"], "metric", "value"
    )
    return series.select("date", "metric", col("value").cast("bigint"), "position")


def _explode_entries(values_by_label: Mapping[str, Column]) -> Column:
    """Explode a mapping into one (position, label, value) row per entry."""
    entries = (
        struct(lit(position), lit(label), value.alias("value"))
        for position, (label, value) in enumerate(values_by_label.items(), start=1)
    )
    return inline(array(*entries)).alias("position", "label", "value")


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """Return daily stage totals across devices, as counts and as a percentage of page views."""
    totals = funnel.groupBy("date").agg(
        *(F.sum(c).alias(c) for c in STAGE_LABELS.values())
    )
    stages = _explode_entries({label: col(c) for label, c in STAGE_LABELS.items()})
    return totals.select("date", "page_views", stages).select(
        "date",
        col("position").alias("stage_order"),
        col("label").alias("stage"),
        col("value").alias("events"),
        percent("value", "page_views").alias("pct_of_initial"),
    )


def device_share(funnel: DataFrame) -> DataFrame:
    """Return each device's share of daily page views."""
    total_page_views = F.sum("page_views").over(Window.partitionBy("date"))
    return funnel.select(
        "date",
        "device",
        col("page_views").cast("bigint"),
        percent("page_views", total_page_views).alias("share_pct"),
    )


def category_revenue(sales: DataFrame) -> DataFrame:
    """Return daily revenue per category, ranked in ascending order."""
    totals = sales.groupBy("date", "category").agg(
        round_to_cents(F.sum("revenue")).alias("revenue")
    )
    revenue_window = Window.partitionBy("date").orderBy("revenue", "category")
    return totals.withColumn("position", row_number().over(revenue_window))


def top_products(sales: DataFrame, limit: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top sales rows by revenue per date, breaking ties by ascending product ID."""
    ranked = top_per_group(sales, ["date"], [desc("revenue"), "product_id"], limit)
    return ranked.select(
        "date", "position", "product_id", "category", "units_sold", "revenue"
    )


def kpi_cards(users: DataFrame, sales: DataFrame, funnel: DataFrame) -> DataFrame:
    """Compute the four KPIs from a single date's rows. Empty input yields zeros."""
    metric_cols = ["unique_users", "purchases", "revenue", "page_views"]
    totals = union_by_name([users, sales, funnel]).agg(
        *(sum_or_zero(c).alias(c) for c in metric_cols)
    )
    kpis = {
        "active_users": col("unique_users"),
        "purchases": col("purchases"),
        "revenue": col("revenue"),
        "conversion_pct": percent("purchases", "page_views"),
    }
    return totals.select(
        _explode_entries({label: value.cast("double") for label, value in kpis.items()})
    )


def dashboard_page(warehouse: Warehouse, day: dt.date | None = None) -> DataFrame:
    """Build all panels for one date (the latest by default), reading only that date's rows."""
    day = day or warehouse.read(USERS).agg(F.max("date")).first()[0]
    dates = [day] if day else []
    users, sales, funnel = (warehouse.read(table, dates) for table in WAREHOUSE_TABLES)
    stages = funnel_stages(funnel).withColumnRenamed("stage_order", "position")
    page_views_window = Window.partitionBy("date").orderBy(desc("page_views"), "device")
    devices = funnel.withColumn("position", row_number().over(page_views_window))
    panels = {
        "kpi": (kpi_cards(users, sales, funnel), "label", "value"),
        "funnel": (stages, "stage", "events"),
        "device": (devices, "device", "page_views"),
        "category": (category_revenue(sales), "category", "revenue"),
        "product": (top_products(sales), "product_id", "revenue"),
    }
    page = union_by_name(
        df.select(
            lit(day).cast("date").alias("date"),
            lit(panel).alias("panel"),
            "position",
            col(label_col).alias("label"),
            col(value_col).cast("double").alias("value"),
        )
        for panel, (df, label_col, value_col) in panels.items()
    )
    return page.filter(col("date").isNotNull())
