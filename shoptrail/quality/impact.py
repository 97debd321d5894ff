"""Measure the impact of data quality issues on the headline KPIs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from shoptrail.analytics.bursts import burst_users
from shoptrail.analytics.traffic import headline_kpis
from shoptrail.operators import cleaning
from shoptrail.operators.deliveries import filter_by_run_dates, run_dates
from shoptrail.operators.frames import union_by_name
from shoptrail.operators.skew import salted_join
from shoptrail.quality.resends import deduplicate_events
from shoptrail.sources.scratch import stored


def redelivery_impact(original: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Preview how publishing each redelivery would change the KPIs for its date.

    As in the warehouse, only events whose event date matches their run date are counted.
    """

    def filter_on_time(bronze: DataFrame) -> DataFrame:
        return cleaning.timed_events(bronze).filter(col("date") == col("run_date"))

    baseline = filter_by_run_dates(original, run_dates(redelivered))
    return _compared(
        {
            "delivered": filter_on_time(baseline),
            "redelivered": filter_on_time(redelivered),
        }
    )


def adjusted_kpis(events: DataFrame) -> DataFrame:
    """Compare each date's reported KPIs with KPIs excluding duplicate events and burst users.

    Events are deduplicated first so that a burst of duplicates does not flag a real user as a bot.
    """
    deduplicated = stored(cleaning.add_event_date(deduplicate_events(events)))
    bots = stored(burst_users(deduplicated))
    adjusted = salted_join(
        deduplicated, bots, ["user_id"], size="total_events", how="left_anti"
    )
    return _compared({"reported": events, "adjusted": adjusted})


def _compared(versions: Mapping[str, DataFrame]) -> DataFrame:
    """Return KPIs for two versions of the events and the percent change from first to second."""
    old, new = versions
    kpis = union_by_name(
        headline_kpis(events).withColumnRenamed("value", name)
        for name, events in versions.items()
    )
    value_cols = (coalesce(F.max(name), lit(0.0)).alias(name) for name in versions)
    change_pct = try_divide(100 * (col(new) - col(old)), F.abs(old))
    return (
        kpis.groupBy("date", "metric")
        .agg(*value_cols)
        .withColumn("change_pct", change_pct)
    )
