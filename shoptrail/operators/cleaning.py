"""Clean raw records into events. All steps are row-level and support batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, when

from shoptrail.functions.clock import parse_iso_timestamp
from shoptrail.functions.evaluation import evaluate_once
from shoptrail.functions.records import session_id

UNKNOWN = "unknown"

# Defaults for missing values. A NaN price counts as missing.
DEFAULTS = {"product_id": UNKNOWN, "category": UNKNOWN, "price": 0.0}


def drop_missing_ids(bronze: DataFrame) -> DataFrame:
    """Drop records with a null event id or user id.

    Empty strings are kept. This is the only cleaning rule that removes rows.
    """
    return bronze.filter("event_id IS NOT NULL AND user_id IS NOT NULL")


def parse_timestamp(events: DataFrame) -> DataFrame:
    """Parse the ISO ``timestamp`` string. Rows with unparseable values are kept, with a null."""
    return events.withColumn("timestamp", parse_iso_timestamp(col("timestamp")))


def fill_defaults(events: DataFrame, *columns: str) -> DataFrame:
    """Fill missing values in ``columns``, or in all ``DEFAULTS`` columns if none are given."""
    return events.fillna({name: DEFAULTS[name] for name in columns or DEFAULTS})


def nullify_non_finite_prices(records: DataFrame) -> DataFrame:
    """Set non-finite prices to null. Spark's JSON reader parses "NaN" and "Infinity" as numbers."""
    return records.withColumn(
        "price", when(F.abs("price") < float("inf"), col("price"))
    )


def add_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("date", col("timestamp").cast("date"))


def add_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("hour", hour("timestamp"))


def add_session_id(events: DataFrame) -> DataFrame:
    return events.withColumn("session_id", session_id(col("timestamp").cast("date")))


def enrich(events: DataFrame) -> DataFrame:
    """Fill in defaults, and add each event's hour and session id."""
    return events.transform(fill_defaults).transform(add_hour).transform(add_session_id)


def to_silver(bronze: DataFrame) -> DataFrame:
    """Clean and enrich raw records. Events are not deduplicated."""
    return (
        bronze.transform(drop_missing_ids).transform(parse_timestamp).transform(enrich)
    )


def identified_events(bronze: DataFrame) -> DataFrame:
    """Return records that have both ids, with a nullable parsed timestamp and date.

    No defaults are filled in.
    """
    return add_event_date(parse_timestamp(drop_missing_ids(bronze)))


def timed_events(bronze: DataFrame) -> DataFrame:
    """Return the subset of ``identified_events`` with a valid timestamp."""
    timestamp = evaluate_once(parse_iso_timestamp(col("timestamp")))
    parsed = drop_missing_ids(bronze).withColumn("timestamp", timestamp)
    return add_event_date(parsed.filter(col("timestamp").isNotNull()))
