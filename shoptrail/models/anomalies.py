"""Anomaly detection for crawler and fraudulent sessions."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    when,
)

from shoptrail.functions.clock import seconds_between
from shoptrail.functions.measures import funnel_counts, purchase_revenue
from shoptrail.functions.records import session_id
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources.scratch import checkpointed

# Signals that indicate each anomaly type. All are one-sided: only high values are anomalous.
SIGNALS_BY_ANOMALY_TYPE = {
    "crawler": ("events", "products", "events_per_minute", "views_per_action"),
    "fraud": ("purchases", "purchases_without_cart", "spend"),
}
SIGNALS = list(itertools.chain(*SIGNALS_BY_ANOMALY_TYPE.values()))

# Quantile used as the upper bound of each signal's normal range.
NORMAL_QUANTILE = 0.99
ANOMALY_THRESHOLD = 1.5


def session_anomalies(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute anomaly scores for every session and flag those at or above ``threshold``.

    Each signal is log-scaled to score 0 up to its median and 1 at its ``NORMAL_QUANTILE``. The
    score for an anomaly type is the root mean square of its signal scores. Unlike clustering, this
    does not mistake a group of similar crawlers for normal traffic, and it flags nothing when
    there are no outliers.
    """
    sessions = checkpointed(_compute_session_signals(events))
    quantiles = (
        percentile_approx(name, [0.5, NORMAL_QUANTILE], 2_000) for name in SIGNALS
    )
    baselines = dict(zip(SIGNALS, sessions.agg(*quantiles).first()))

    def rms_score(signals: Sequence[str]) -> Column:
        squares = [
            _deviation_score(name, *(baselines[name] or (0, 0))) ** 2
            for name in signals
        ]
        return sqrt(sum(squares) / len(squares))

    scored = sessions.withColumns(
        {
            f"{name}_score": rms_score(signals)
            for name, signals in SIGNALS_BY_ANOMALY_TYPE.items()
        }
    )
    max_score = greatest("crawler_score", "fraud_score")
    is_flagged = max_score >= threshold
    anomaly_type = when(col("crawler_score") == max_score, "crawler").otherwise("fraud")
    return scored.withColumns(
        {
            "score": max_score,
            "flagged": is_flagged,
            "suspicion": when(is_flagged, anomaly_type),
        }
    )


def _compute_session_signals(events: DataFrame) -> DataFrame:
    sessions = events.groupBy(*SESSION_KEY).agg(
        count("*").alias("events"),
        count_distinct("product_id").alias("products"),
        seconds_between(F.min("timestamp"), F.max("timestamp")).alias("seconds"),
        purchase_revenue().alias("revenue"),
        *funnel_counts(),
    )
    actions = col("clicks") + col("adds_to_cart") + col("purchases")
    purchases_without_cart = greatest(col("purchases") - col("adds_to_cart"), lit(0))
    return sessions.select(
        *SESSION_KEY,
        session_id(col("date")).alias("session_id"),
        "events",
        "products",
        (col("events") / (1 + col("seconds") / 60)).alias("events_per_minute"),
        (col("page_views") / (1 + actions)).alias("views_per_action"),
        "purchases",
        purchases_without_cart.alias("purchases_without_cart"),
        F.abs("revenue").alias("spend"),
    )


def _deviation_score(signal: str, median: float, upper_bound: float) -> Column:
    """Return the signal's log-scale deviation above the median, relative to its normal range.

    The range spans at least a factor of two to avoid inflated scores for near-constant signals.
    """
    normal_range = max(math.log1p(upper_bound) - math.log1p(median), math.log(2))
    return greatest(log1p(signal) - math.log1p(median), lit(0.0)) / normal_range
