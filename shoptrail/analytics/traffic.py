"""Traffic and sales metrics by day, hour and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    try_divide,
    unix_date,
)

from shoptrail.functions.clock import week_start
from shoptrail.functions.measures import (
    is_event_type,
    percent,
    purchase_count,
    purchase_revenue,
    round_to_cents,
)
from shoptrail.operators.gold import filter_purchases


def headline_kpis(events: DataFrame) -> DataFrame:
    """Compute the four headline KPIs per date with events, as ``metric`` and ``value`` columns."""
    metrics = {
        "active_users": count_distinct("user_id"),
        "purchases": purchase_count(),
        "revenue": round_to_cents(purchase_revenue()),
        "conversion_pct": percent(
            purchase_count(), count_if(is_event_type("page_view"))
        ),
    }
    daily_kpis = events.groupBy("date").agg(
        *(expr.cast("double").alias(name) for name, expr in metrics.items())
    )
    return daily_kpis.unpivot("date", list(metrics), "metric", "value")


def kpi_day_over_day(events: DataFrame) -> DataFrame:
    """Compare each date's headline KPIs with those of the previous calendar day."""
    previous_day = (
        Window.partitionBy("metric").orderBy(unix_date("date")).rangeBetween(-1, -1)
    )
    return (
        headline_kpis(events)
        .withColumn("previous", F.max("value").over(previous_day))
        .withColumn("pct_of_previous", try_divide(100 * col("value"), col("previous")))
    )


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Aggregate events, users, purchases and revenue by weekday (1 is Monday) and UTC hour.

    Distinct user counts are exact.
    """
    weekday = F.weekday("date") + 1
    hour = F.hour("timestamp")
    return events.groupBy(weekday.alias("weekday"), hour.alias("hour")).agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("unique_users"),
        purchase_count().alias("purchases"),
        purchase_revenue().alias("revenue"),
    )


def sales_cube(events: DataFrame) -> DataFrame:
    """Build a cube of units, revenue and exact distinct buyers by week, category and device.

    ``level`` is the grouping id: it adds 4, 2 and 1 when week, category and device, respectively,
    are rolled up. This distinguishes a subtotal from a group whose week or device is actually null.
    """
    dimensions = ["week", "category", "device"]
    purchases = filter_purchases(events).withColumn("week", week_start("date"))
    cube = purchases.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        count("*").alias("units_sold"),
        F.sum("price").alias("revenue"),
        count_distinct("user_id").alias("buyers"),
    )
    return cube.select("level", *dimensions, "units_sold", "revenue", "buyers")
