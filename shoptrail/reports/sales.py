"""Historical sales reports: anomaly detection and ABC product classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    percentile,
    row_number,
    when,
)

from shoptrail.functions.measures import round_to_cents
from shoptrail.operators.ranking import with_prefix_sums
from shoptrail.sources.scratch import stored

BASELINE_DATES = 28
ANOMALY_FACTOR = 2

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of the
# products ranked above it.
ABC_LIMITS = {"A": 80, "B": 95}


def category_units(sales: DataFrame) -> DataFrame:
    """Return units sold for every category and loaded date, filling gaps with 0.

    Loaded dates are attached to each category as one array, bounded by the number of days.
    """
    daily_units = stored(
        sales.groupBy("category", "date").agg(F.sum("units_sold").alias("units"))
    )
    loaded_dates = daily_units.agg(collect_set("date")).scalar()
    categories = (
        daily_units.select("category").distinct().withColumn("dates", loaded_dates)
    )
    zeros = categories.select(
        "category", explode("dates").alias("date"), lit(0).alias("units")
    )
    return (
        daily_units.unionByName(zeros)
        .groupBy("date", "category")
        .agg(F.sum("units").alias("units"))
    )


def category_anomalies(sales: DataFrame, lookback: int = BASELINE_DATES) -> DataFrame:
    """Compare daily category units with their median over the prior ``lookback`` loaded dates."""
    category_window = Window.partitionBy("category").orderBy("date")
    with_baseline = category_units(sales).withColumns(
        {
            "baseline": percentile("units", 0.5).over(
                category_window.rowsBetween(-lookback, -1)
            ),
            "position": row_number().over(category_window),
        }
    )
    flag = (
        when(col("units") > col("baseline") * ANOMALY_FACTOR, "high")
        .when(col("units") < col("baseline") / ANOMALY_FACTOR, "low")
        .otherwise("normal")
    )
    return (
        with_baseline.filter(col("position") > lookback)
        .drop("position")
        .withColumn("flag", flag)
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products by lifetime revenue and assign ABC classes by preceding cumulative share.

    The running total uses decimals, so products on a class boundary are classified exactly.
    """
    products = sales.groupBy("product_id").agg(
        round_to_cents(F.sum("revenue")).alias("revenue")
    )
    revenue = col("revenue").cast("decimal(24, 2)")
    ranked = with_prefix_sums(
        products,
        [desc("revenue"), asc("product_id")],
        {"products": lit(1), "money": revenue},
    )
    preceding_revenue = col("money_before")
    total_revenue = col("money_total")
    class_exprs = (
        when(
            (total_revenue > 0) & (preceding_revenue * 100 < total_revenue * threshold),
            label,
        )
        for label, threshold in ABC_LIMITS.items()
    )
    cumulative_pct = (
        100
        * (preceding_revenue + revenue).cast("double")
        / total_revenue.cast("double")
    )
    return ranked.select(
        "product_id",
        "revenue",
        (col("products_before") + 1).alias("position"),
        when(total_revenue > 0, cumulative_pct).alias("cumulative_pct"),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )
