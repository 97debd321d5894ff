"""Aggregations for the three gold tables.

Each takes events with a ``date`` column and prepends ``per`` to its grouping key: the run date for
the stored tables, or nothing for a view of the full history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, grouping, when

from shoptrail.functions.measures import conversion_rate, funnel_counts, is_event_type
from shoptrail.operators.cleaning import fill_defaults
from shoptrail.schemas import FUNNEL, FUNNEL_STAGES, SALES, USERS, WarehouseTable

_STACKED_KEY = ("table_name", "run_date", "date", "product_id", "category", "device")


def daily_active_users(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count exact distinct users and total events per event date.

    The first shuffle is by date and user after partial aggregation, so neither a hot date nor a hot
    user overloads a task.
    """
    return events.groupBy(*per, "date").agg(
        count_distinct("user_id").alias("unique_users"),
        count("*").alias("total_events"),
    )


def filter_purchases(events: DataFrame) -> DataFrame:
    """Return purchase events, with defaults for a missing product, category or price."""
    return fill_defaults(events.filter(is_event_type("purchase")))


def product_sales(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum units and revenue per event date, product and category. Each purchase is one unit."""
    grouped = filter_purchases(events).groupBy(*per, "date", "product_id", "category")
    return grouped.agg(count("*").alias("units_sold"), F.sum("price").alias("revenue"))


def funnel_metrics(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count events in each funnel stage per event date and device, regardless of event order."""
    counts = events.groupBy(*per, "date", "device").agg(*funnel_counts())
    return counts.withColumn("conversion_rate", conversion_rate())


def gold_tables(events: DataFrame) -> dict[WarehouseTable, DataFrame]:
    """Compute all three metrics per run date. Late events count under their ingestion run date."""
    metrics = {USERS: daily_active_users, SALES: product_sales, FUNNEL: funnel_metrics}
    return {
        table: metric(events, per=["run_date"]) for table, metric in metrics.items()
    }


def gold_keys(events: DataFrame) -> DataFrame:
    """Compute the row keys of ``gold_tables``, tagged with ``table_name``, in one scan."""
    return _aggregate_grouping_sets(events, []).select(*_STACKED_KEY)


def stacked_gold(events: DataFrame) -> DataFrame:
    """Compute all rows of ``gold_tables``, tagged with ``table_name``, in one scan of the events.

    In each row, only the columns that belong to its table are meaningful.
    """
    grouped = _aggregate_grouping_sets(events, ["user_id"]).groupBy(*_STACKED_KEY)
    sums = grouped.agg(
        count("user_id").alias("unique_users"),
        *(
            F.sum(name).alias(name)
            for name in ("total_events", "revenue", *FUNNEL_STAGES.values())
        ),
    )
    return sums.withColumns(
        {"units_sold": sums["purchases"], "conversion_rate": conversion_rate()}
    )


def _aggregate_grouping_sets(events: DataFrame, user_cols: Sequence[str]) -> DataFrame:
    """Aggregate with one grouping set per table, adding ``user_cols`` to the users table's set."""
    date_cols = ["run_date", "date"]
    product_cols = ["product_id", "category"]
    purchase_cols = {
        name: when(is_event_type("purchase"), col(name))
        for name in (*product_cols, "price")
    }
    table_name = (
        when(grouping("device") == 0, FUNNEL.name)
        .when(grouping("product_id") == 0, SALES.name)
        .otherwise(USERS.name)
    )
    grouping_sets = [
        [*date_cols, *user_cols],
        [*date_cols, *product_cols],
        [*date_cols, "device"],
    ]
    return (
        fill_defaults(events)
        .withColumns(purchase_cols)
        .groupingSets(grouping_sets, *date_cols, *user_cols, *product_cols, "device")
        .agg(
            table_name.alias("table_name"),
            count("*").alias("total_events"),
            F.sum("price").alias("revenue"),
            *funnel_counts(),
        )
        .filter((col("table_name") != SALES.name) | col("product_id").isNotNull())
    )
