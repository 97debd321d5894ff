"""Product conversion, markdown lift and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct, try_divide, when

from shoptrail.functions.measures import (
    HALF_A_CENT,
    conversion_rate,
    funnel_counts,
    is_event_type,
    purchase_revenue,
)
from shoptrail.functions.windows import unbounded_frame


def product_conversion(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute funnel metrics and revenue per catalogue product, with zeros if it has no events."""
    funnels = events.groupBy("product_id").agg(
        *funnel_counts(), purchase_revenue().alias("revenue")
    )
    catalog_funnels = catalog.select("product_id", "category").join(
        funnels, "product_id", "left"
    )
    return catalog_funnels.fillna(0).withColumn("conversion_rate", conversion_rate())


def markdown_lift(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare purchases per page view at markdown and list prices for each catalogue category.

    Stratifying by product controls for which products get marked down. ``lift`` pools the
    per-product comparisons as a Mantel-Haenszel rate ratio; 1 means no effect.
    """
    priced = events.filter(is_event_type("page_view", "purchase")).filter(
        "price > 0 AND NOT isnan(price)"
    )
    funnels_by_price = priced.groupBy("product_id", "price").agg(*funnel_counts())
    discount = col("list_price") - col("price")
    price_conditions = {
        "list": F.abs(discount) <= HALF_A_CENT,
        "markdown": discount > HALF_A_CENT,
    }
    counts = {
        f"{price_type}_{name}": F.sum(when(condition, col(name)))
        for price_type, condition in price_conditions.items()
        for name in ("page_views", "purchases")
    }
    products = (
        funnels_by_price.join(
            catalog.withColumnRenamed("price", "list_price"), "product_id"
        )
        .groupBy("product_id", "category")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .filter("list_page_views > 0 AND markdown_page_views > 0")
    )
    total_views = col("list_page_views") + col("markdown_page_views")
    lift = try_divide(
        F.sum(col("markdown_purchases") / total_views * col("list_page_views")),
        F.sum(col("list_purchases") / total_views * col("markdown_page_views")),
    )
    sums = (F.sum(name).alias(name) for name in counts)
    return products.groupBy("category").agg(
        F.count("*").alias("products"), *sums, lift.alias("lift")
    )


def daily_prices(events: DataFrame) -> DataFrame:
    """Return each product's most frequent positive price per date, taking the lowest on ties."""
    priced = events.filter("product_id IS NOT NULL AND price > 0 AND NOT isnan(price)")
    price_counts = priced.groupBy("product_id", "date", "price").count()
    modal_price = F.min(struct(-col("count"), "price"))["price"]
    return price_counts.groupBy("product_id", "date").agg(modal_price.alias("price"))


def price_history(events: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history. ``valid_to`` is the next ``valid_from``."""
    by_date = Window.partitionBy("product_id").orderBy("date")
    prices = daily_prices(events).withColumns(
        {
            "previous_price": lag("price").over(by_date),
            "days_left": F.count("*").over(unbounded_frame(by_date))
            - row_number().over(by_date)
            + 1,
        }
    )
    price_changes = prices.filter(~col("price").eqNullSafe(col("previous_price")))
    return price_changes.select(
        "product_id",
        col("date").alias("valid_from"),
        lead("date").over(by_date).alias("valid_to"),
        "price",
        (col("days_left") - lead("days_left", default=0).over(by_date)).alias(
            "days_observed"
        ),
    )
