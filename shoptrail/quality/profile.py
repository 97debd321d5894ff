"""Data profiling per delivery: column statistics, late arrivals and catalog mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnan, length, when

from shoptrail.functions.clock import parse_iso_timestamp
from shoptrail.functions.measures import (
    HALF_A_CENT,
    percent,
    purchase_count,
    purchase_revenue,
    sum_or_zero,
)
from shoptrail.schemas import EVENT_COLUMNS


def column_profile(bronze: DataFrame) -> DataFrame:
    """Compute null, invalid and exact distinct counts and max length per run date and column.

    All nine columns are counted by value in one pass, and each distinct value is validated once.
    """
    # Adding zero normalizes -0.0 to 0.0; they are the same price but cast to different strings.
    stringified = bronze.withColumn("price", (col("price") + 0.0).cast("string"))
    unpivoted = stringified.unpivot(
        "run_date", list(EVENT_COLUMNS), "column_name", "value"
    )
    counts = unpivoted.groupBy("run_date", "column_name", "value").agg(
        count("*").alias("rows")
    )

    column_name = col("column_name")
    value = col("value")
    row_count = col("rows")
    is_invalid = (
        when(column_name == "price", value == "NaN")
        .when(
            column_name == "timestamp",
            value.isNotNull() & parse_iso_timestamp(value).isNull(),
        )
        .otherwise(value == "")
    )
    return counts.groupBy("run_date", "column_name").agg(
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(when(value.isNull(), row_count)).alias("null_count"),
        sum_or_zero(when(is_invalid, row_count)).alias("unusable_count"),
        count(value).alias("distinct_count"),
        F.max(when(column_name != "price", length(value))).alias("max_length"),
    )


def late_arrivals(events: DataFrame) -> DataFrame:
    """Aggregate events, purchases and revenue by run date and arrival lag in days."""
    lag_totals = events.groupBy(
        "run_date", datediff("run_date", "date").alias("lag_days")
    ).agg(
        count("*").alias("events"),
        purchase_count().alias("purchases"),
        purchase_revenue().alias("revenue"),
    )
    share = percent("events", F.sum("events").over(Window.partitionBy("run_date")))
    return lag_totals.select(
        "run_date",
        "lag_days",
        "events",
        share.alias("share_pct"),
        "purchases",
        "revenue",
    )


def catalog_mismatches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count events per run date whose product, category or price does not match the catalog.

    Events are pre-aggregated before the join, so a popular product contributes only a few rows.
    """
    event_counts = (
        events.filter(col("product_id").isNotNull())
        .groupBy("run_date", "product_id", "category", "price")
        .agg(count("*").alias("events"))
    )
    lookup = catalog.withColumnsRenamed(
        {"category": "list_category", "price": "list_price"}
    )
    in_catalog = col("list_category").isNotNull()
    price_missing = col("price").isNull() | isnan("price")
    price_differs = F.abs(col("price") - col("list_price")) > HALF_A_CENT
    checks = {
        "unknown_product": ~in_catalog,
        "wrong_category": in_catalog
        & ~col("category").eqNullSafe(col("list_category")),
        "missing_price": in_catalog & price_missing,
        "other_price": in_catalog & ~price_missing & price_differs,
    }
    return (
        event_counts.join(lookup, "product_id", "left")
        .groupBy("run_date")
        .agg(
            sum_or_zero("events").alias("product_events"),
            *(
                sum_or_zero(when(failed, col("events"))).alias(name)
                for name, failed in checks.items()
            ),
        )
    )
