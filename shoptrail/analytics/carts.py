"""Cart abandonment and last-click purchase attribution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shoptrail.functions.clock import DAY, seconds_between
from shoptrail.functions.measures import is_event_type, sum_or_zero
from shoptrail.operators.cleaning import fill_defaults
from shoptrail.operators.ranking import exact_median
from shoptrail.operators.timeline import as_of_match
from shoptrail.sources.scratch import checkpointed

CART_ATTRIBUTION_WINDOW = DAY
CLICK_ATTRIBUTION_WINDOW = 7 * DAY
USER_PRODUCT_KEY = ("user_id", "product_id")


def cart_abandonment(
    events: DataFrame, within: dt.timedelta = CART_ATTRIBUTION_WINDOW
) -> DataFrame:
    """Compute cart conversions, abandoned value and median time to buy per date and category."""
    product_events = events.filter(col("product_id").isNotNull())
    required_cols = [
        *USER_PRODUCT_KEY,
        "event_type",
        "timestamp",
        "date",
        "category",
        "price",
    ]
    matched = as_of_match(
        fill_defaults(product_events, "category", "price").select(*required_cols),
        asking=is_event_type("add_to_cart"),
        offering=is_event_type("purchase"),
        key=USER_PRODUCT_KEY,
        within=within,
        forward=True,
    )

    group_cols = ["date", "category"]
    time_to_purchase = seconds_between("timestamp", "match.timestamp").alias("seconds")
    aggregates = count("*").alias("carts"), F.sum("price").alias("value")
    delay_histogram = checkpointed(
        matched.groupBy(*group_cols, time_to_purchase).agg(*aggregates)
    )
    is_converted = col("seconds").isNotNull()
    totals = delay_histogram.groupBy(*group_cols).agg(
        sum_or_zero("carts").alias("carts"),
        sum_or_zero(when(is_converted, col("carts"))).alias("converted"),
        sum_or_zero(when(~is_converted, col("value"))).alias("abandoned_value"),
    )
    medians = exact_median(delay_histogram, group_cols, "seconds", "carts")
    return totals.join(
        medians.withColumnRenamed("median", "median_seconds"), group_cols, "left"
    )


def last_click_attribution(
    events: DataFrame, within: dt.timedelta = CLICK_ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return each purchase with the time and device of its buyer's last click on that product."""
    purchases = as_of_match(
        fill_defaults(events, "price").drop(
            "category", "ip_address", "date", "run_date"
        ),
        asking=is_event_type("purchase"),
        offering=is_event_type("click"),
        key=USER_PRODUCT_KEY,
        within=within,
        carry=["device"],
    )
    return purchases.select(
        "event_id",
        "user_id",
        "product_id",
        col("timestamp").alias("purchased_at"),
        "device",
        "price",
        col("match.timestamp").alias("clicked_at"),
        col("match.device").alias("click_device"),
    )
