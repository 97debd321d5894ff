"""Propensity models for cart conversion and user churn."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    count,
    count_if,
    datediff,
    exp,
    explode,
    hour,
    lit,
    log,
    log1p,
    when,
)

from shoptrail.functions.clock import seconds_between
from shoptrail.functions.measures import is_event_type
from shoptrail.functions.records import session_digest
from shoptrail.functions.windows import sum_preceding
from shoptrail.operators.skew import salted_join
from shoptrail.schemas import SESSION_KEY
from shoptrail.sources.scratch import stored

MAIN_DEVICES = ("desktop", "mobile")

ACTIVE_DAYS = 14
CHURN_DAYS = 7


def with_probability(
    df: DataFrame, train_df: DataFrame, features: Sequence[Column], label_col: str
) -> DataFrame:
    """Add the ``probability`` of a boolean label, using logistic regression fitted on ``train_df``.

    Falls back to the Laplace-smoothed positive rate if ``train_df`` has fewer than two classes.
    """
    class_counts = dict(train_df.groupBy(label_col).count().collect())
    if len(class_counts) < 2:
        positive_rate = (class_counts.get(True, 0) + 1) / (
            sum(class_counts.values()) + 2
        )
        return df.withColumn("probability", lit(positive_rate))
    numeric_cols = [feature.cast("double") for feature in features]
    vector = array_to_vector(array(*numeric_cols))
    assembled = train_df.select(
        vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(assembled)
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        col * weight for col, weight in zip(numeric_cols, weights)
    )
    return df.withColumn("probability", 1 / (1 + exp(-log_odds)))


def cart_conversion(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict each session's probability of a purchase after its first add-to-cart event.

    Trains on sessions before the cutoff and scores those on or after it. Features use only the
    session's events up to that add-to-cart event and the user's cart history from earlier days.
    """
    sessions = stored(_with_user_history(stored(_build_cart_features(events))))
    converted = F.col("earlier_bought")
    abandoned = F.col("earlier_carts") - F.col("earlier_bought")
    features = [
        log((converted + 1) / (abandoned + 2)),
        log1p("earlier_carts"),
        log1p("views"),
        log1p("clicks"),
        F.col("views") == 0,
        F.col("clicks") == 0,
        log1p("browsing_seconds"),
        F.col("browsing_seconds") == 0,
        hour("carted_at"),
        *(F.col(f"on_{device}") for device in MAIN_DEVICES),
    ]
    train_df = sessions.filter(F.col("date") < cutoff)
    test_df = sessions.filter(F.col("date") >= cutoff)
    scored = with_probability(test_df, train_df, features, "purchased")
    return scored.select(*SESSION_KEY, "purchased", "probability")


def _build_cart_features(events: DataFrame) -> DataFrame:
    """Build session features as of the first add-to-cart, and label whether a purchase followed."""
    events = events.withColumn("session", session_digest())
    carted_at = F.min(when(is_event_type("add_to_cart"), F.col("timestamp"))).alias(
        "carted_at"
    )
    sessions = events.groupBy("session").agg(carted_at, count("*").alias("events"))
    cart_sessions = stored(sessions.filter("carted_at IS NOT NULL"))
    in_feature_window = F.col("timestamp") <= F.col("carted_at")
    device_flags = (
        count_if(in_feature_window & (F.col("device") == device)) > 0
        for device in MAIN_DEVICES
    )
    return (
        salted_join(events, cart_sessions, ["session"], size="events")
        .groupBy(*SESSION_KEY, "carted_at")
        .agg(
            count_if(in_feature_window & is_event_type("page_view")).alias("views"),
            count_if(in_feature_window & is_event_type("click")).alias("clicks"),
            *(
                flag.alias(f"on_{device}")
                for device, flag in zip(MAIN_DEVICES, device_flags)
            ),
            seconds_between(F.min("timestamp"), "carted_at").alias("browsing_seconds"),
            (count_if(~in_feature_window & is_event_type("purchase")) > 0).alias(
                "purchased"
            ),
        )
    )


def _with_user_history(sessions: DataFrame) -> DataFrame:
    daily = sessions.groupBy("user_id", "date").agg(
        count("*").alias("carts"), count_if("purchased").alias("bought")
    )
    window = Window.partitionBy("user_id").orderBy("date")
    prior_totals = (
        sum_preceding(name, window).alias(f"earlier_{name}")
        for name in ("carts", "bought")
    )
    return sessions.join(
        daily.select("user_id", "date", *prior_totals), ["user_id", "date"]
    )


def user_churn(events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Predict one-week churn probability for users active in the two weeks before the cutoff.

    Trains on a snapshot from one week earlier, whose labels are known by the cutoff. Later events
    are used only to populate ``churned`` for evaluation.
    """
    train_cutoff = cutoff - dt.timedelta(days=CHURN_DAYS)
    users = stored(_build_churn_features(events, [train_cutoff, cutoff]))
    feature_cols = (
        "days_idle",
        "days_last_week",
        "days_active",
        "events",
        "purchases",
        "days_known",
    )
    scored = with_probability(
        users.filter(F.col("as_of") == cutoff),
        users.filter(F.col("as_of") == train_cutoff),
        [log1p(name) for name in feature_cols],
        "churned",
    )
    return scored.select("user_id", "churned", "probability")


def _build_churn_features(
    events: DataFrame, as_of_dates: Sequence[dt.date]
) -> DataFrame:
    """Build full-history features and churn labels for recently active users as of each date."""
    observed_events = events.filter(
        F.col("date") < max(as_of_dates) + dt.timedelta(days=CHURN_DAYS)
    )
    daily = observed_events.groupBy("user_id", "date").agg(
        count("*").alias("events"),
        count_if(is_event_type("purchase")).alias("purchases"),
    )
    days_ago = datediff("as_of", "date")
    is_past = days_ago > 0
    users = (
        daily.withColumn("as_of", explode(lit(list(as_of_dates))))
        .filter(days_ago > -CHURN_DAYS)
        .groupBy("user_id", "as_of")
        .agg(
            F.min(when(is_past, days_ago)).alias("days_idle"),
            F.max(days_ago).alias("days_known"),
            count_if(days_ago.between(1, 7)).alias("days_last_week"),
            count_if(is_past).alias("days_active"),
            *(
                F.sum(when(is_past, F.col(name))).alias(name)
                for name in ("events", "purchases")
            ),
            bool_and(is_past).alias("churned"),
        )
    )
    return users.filter(F.col("days_idle") <= ACTIVE_DAYS)
