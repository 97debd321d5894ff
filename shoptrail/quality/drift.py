"""Detect distribution drift in well-formed deliveries relative to the preceding days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    greatest,
    lit,
    log,
    sequence,
    when,
)

from shoptrail.functions.measures import sum_or_zero
from shoptrail.sources.scratch import stored

DRIFT_FIELDS = ("event_type", "device", "category")
BASELINE_DAYS = 7

# Lower bound on a value's share in either distribution, to keep the stability index finite.
MIN_SHARE = 1e-4

# Conventional population stability index (PSI) threshold for a significant shift.
DRIFT_THRESHOLD = 0.25


def delivery_drift(
    events: DataFrame,
    fields: Sequence[str] = DRIFT_FIELDS,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Compare each field's distribution per run date with a baseline of the preceding days.

    Flags files that pass the retention gate despite missing all purchases or a whole device type.
    ``stability_index`` is the population stability index, and ``moved_pct`` is the percentage of
    events that would have to change value to match the baseline. Null counts as a distinct value.
    Run dates with no delivery in the baseline window are omitted.
    """
    unpivoted = events.unpivot("run_date", list(fields), "field", "value")
    counts = unpivoted.groupBy("run_date", "field", "value").count()

    days_ahead = col("days_ahead")
    exploded = counts.withColumn(
        "days_ahead", explode(sequence(lit(0), lit(baseline_days)))
    )
    value_counts = stored(
        exploded.groupBy(
            date_add("run_date", days_ahead).alias("run_date"), "field", "value"
        ).agg(
            sum_or_zero(when(days_ahead == 0, col("count"))).alias("now"),
            sum_or_zero(when(days_ahead > 0, col("count"))).alias("before"),
        )
    )
    totals = value_counts.groupBy("run_date", "field").agg(
        F.sum("now").alias("events"), F.sum("before").alias("baseline_events")
    )
    comparable = stored(totals.filter("events > 0 AND baseline_events > 0"))

    current = col("now") / col("events")
    baseline = col("before") / col("baseline_events")
    actual, expected = (
        greatest(share, lit(MIN_SHARE)) for share in (current, baseline)
    )
    psi = F.sum((actual - expected) * log(actual / expected))
    return (
        value_counts.join(comparable, ["run_date", "field"])
        .groupBy(*comparable.columns)
        .agg(
            psi.alias("stability_index"),
            (50 * F.sum(F.abs(current - baseline))).alias("moved_pct"),
            (psi >= DRIFT_THRESHOLD).alias("drifted"),
        )
    )
