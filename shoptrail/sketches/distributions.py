"""Traffic distributions: heavy hitters and session quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    xxhash64,
)

from shoptrail.functions.clock import seconds_between
from shoptrail.schemas import SESSION_KEY

PERCENTILES = (50, 90, 99)

# The maximum rank error of a quantile is the session count divided by this value.
QUANTILE_ACCURACY = 2_000

HEAVY_FIELDS = ("user_id", "ip_address", "product_id")
HEAVY_ONE_IN = 200
COUNTERS_PER_FIELD = 2**15


def session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate daily percentiles of session duration and event count in bounded memory."""
    metrics = {
        "seconds": seconds_between(F.min("timestamp"), F.max("timestamp")),
        "events": count("*").cast("double"),
    }
    sessions = events.groupBy(*SESSION_KEY).agg(
        *(v.alias(name) for name, v in metrics.items())
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    daily_stats = sessions.groupBy("date").agg(
        count("*").alias("sessions"),
        *(
            percentile_approx(name, quantiles, QUANTILE_ACCURACY).alias(name)
            for name in metrics
        ),
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "values")
    return (
        daily_stats.unpivot(["date", "sessions"], list(metrics), "metric", "values")
        .select("*", explode(percentile_map).alias("percentile", "approx_value"))
        .select("date", "metric", "percentile", "sessions", "approx_value")
    )


def heavy_hitters(
    events: DataFrame,
    fields: Sequence[str] = HEAVY_FIELDS,
    k: int = HEAVY_ONE_IN,
    counters: int = COUNTERS_PER_FIELD,
) -> DataFrame:
    """Find values that occur in at least ``1/k`` of events, without counting every distinct value.

    The first pass counts values in a fixed number of hash buckets. A heavy hitter's bucket always
    meets the threshold too, and a field has at most ``k`` such buckets. The second pass counts only
    the values in those buckets, so there are no false negatives and the counts are exact.
    """
    bucket = pmod(xxhash64("field", "value"), lit(counters * len(fields)))
    unpivoted = events.unpivot([], list(fields), "field", "value")
    bucket_counts = unpivoted.groupBy(bucket.alias("counter")).agg(
        count("*").alias("hits")
    )
    with_total = bucket_counts.withColumn(
        "cells", bucket_counts.agg(F.sum("hits")).scalar()
    )
    heavy_buckets = with_total.filter(
        col("hits") * k * len(fields) >= col("cells")
    ).collect()
    event_count = heavy_buckets[0].cells // len(fields) if heavy_buckets else 0

    in_heavy_bucket = bucket.isin([row.counter for row in heavy_buckets])
    candidates = unpivoted.filter(col("value").isNotNull() & in_heavy_bucket)
    value_counts = candidates.groupBy("field", "value").agg(
        count("*").alias("approx_events")
    )
    return value_counts.filter(col("approx_events") * k >= event_count)
