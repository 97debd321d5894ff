"""Deduplicate resent events and compare redeliveries of a run date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from shoptrail.operators.cleaning import fill_defaults
from shoptrail.operators.deliveries import filter_by_run_dates, run_dates
from shoptrail.schemas import DELIVERY_COLUMNS

# Sort columns, in priority order, used to select the first delivery among duplicate events.
DELIVERY_ORDER = (
    "run_date",
    "timestamp",
    "user_id",
    "event_type",
    "product_id",
    "category",
    "price",
    "device",
    "ip_address",
)
NULLABLE_AFTER_CLEANING = ("timestamp", "event_type", "device", "ip_address")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the earliest delivered row per event ID, cleaned, with its row count in ``copies``.

    Using a min aggregate instead of a ranking window allows partial aggregation before the
    shuffle, which avoids skew even if a faulty producer reuses one ID for a third of all rows.
    """
    sort_key = []
    for col_name in DELIVERY_ORDER:
        if col_name in NULLABLE_AFTER_CLEANING:
            sort_key.append(col(col_name).isNull())
        sort_key.append(col(col_name))
    deduplicated = (
        fill_defaults(events)
        .groupBy("event_id")
        .agg(F.min(struct(*sort_key)).alias("first"), count("*").alias("copies"))
    )
    return deduplicated.select("event_id", "first.*", "copies").select(
        *DELIVERY_COLUMNS, "copies"
    )


def redelivery_diff(original: DataFrame, redelivery: DataFrame) -> DataFrame:
    """Return the event IDs added, removed or changed by the redelivery of a run date.

    Raw rows are compared on all columns. An ID whose rows differ only in their number of
    duplicates is treated as unchanged.
    """
    old = filter_by_run_dates(original, run_dates(redelivery)).withColumn(
        "is_new", lit(False)
    )
    combined = old.unionByName(redelivery.withColumn("is_new", lit(True)))
    row_counts = (
        combined.filter(col("event_id").isNotNull())
        .groupBy(*DELIVERY_COLUMNS)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    event_counts = row_counts.groupBy("run_date", "event_id").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        bool_or(least("old", "new") == 0).alias("differs"),
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return event_counts.filter("differs").select(
        "run_date", "event_id", change_type.alias("change"), "old_rows", "new_rows"
    )
