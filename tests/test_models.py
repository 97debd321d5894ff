"""Test that models return the expected rows on each dataset and beat baselines on held-out data."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from shoptrail.models import (
    anomalies,
    forecast,
    propensity,
    queries,
    recommendations,
    segments,
)
from shoptrail.schemas import SALES
from shoptrail.sources.tables import ShopTables
from shoptrail.session import overriding
from tests.support import (
    query_duckdb,
    assert_same_rows,
    day,
    make_event,
    make_dataframe,
    rows,
    make_timed_events,
)

CUTOFF = queries.DEFAULT_CUTOFF

INTERACTIONS_SQL = """
    SELECT user_id, product_id, c.category, count(DISTINCT date), bool_or(event_type = 'purchase')
    FROM ${timed_events} JOIN product_catalog c USING (product_id)
    WHERE event_type IN ('page_view', 'click', 'add_to_cart', 'purchase') AND date %s '2026-07-13'
    GROUP BY ALL
"""


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_cart_model_scores_every_recent_cart_session(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """SELECT user_id, ip_address, date,
                  coalesce(max("timestamp") FILTER (event_type = 'purchase')
                           > min("timestamp") FILTER (event_type = 'add_to_cart'), false)
           FROM ${timed_events} WHERE date >= '2026-07-13'
           GROUP BY user_id, ip_address, date HAVING bool_or(event_type = 'add_to_cart')""",
    )
    actual = queries.cart_conversion_model(spark, data_dir).collect()
    assert_same_rows((row[:4] for row in actual), expected)
    assert all(0 <= row.probability <= 1 for row in actual)


def test_cart_model_meets_auc_and_calibration_thresholds(spark, large_sample_dir):
    scored = queries.cart_conversion_model(spark, large_sample_dir).toPandas()
    assert compute_roc_auc(scored.purchased, scored.probability) >= 0.58
    assert abs(scored.probability.mean() - scored.purchased.mean()) <= 0.05


def test_cart_model_has_no_leakage_after_first_add_to_cart(spark, sample_dir):
    def make_session(user: str, *later_event_types: str) -> list[dict]:
        steps = enumerate(["page_view", "click", "add_to_cart", *later_event_types])
        return [
            make_event(event_type, at=10 * n, on=CUTOFF, user_id=user)
            for n, event_type in steps
        ]

    paired_sessions = make_session("leaves") + make_session(
        "buys", "page_view", "add_to_cart", "purchase"
    )
    events = (
        ShopTables(spark, sample_dir)
        .timed_events()
        .unionByName(make_timed_events(spark, paired_sessions))
    )
    scored = propensity.cart_conversion(events, CUTOFF).where(
        "user_id IN ('leaves', 'buys')"
    )
    (negative_label, negative_score), (positive_label, positive_score) = rows(
        scored, "purchased", "probability"
    )
    assert (negative_label, positive_label, negative_score) == (
        False,
        True,
        positive_score,
    )


def test_churn_model_scores_every_recently_active_user(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """SELECT user_id, NOT bool_or(date BETWEEN '2026-07-13' AND '2026-07-19')
           FROM ${timed_events}
           GROUP BY user_id HAVING bool_or(date BETWEEN '2026-06-29' AND '2026-07-12')""",
    )
    actual = queries.user_churn_model(spark, data_dir).collect()
    assert_same_rows((row[:2] for row in actual), expected)
    assert all(0 <= row.probability <= 1 for row in actual)


def test_churn_model_meets_auc_and_calibration_thresholds(spark, realistic_dir):
    scored = queries.user_churn_model(spark, realistic_dir).toPandas()
    assert compute_roc_auc(scored.churned, scored.probability) >= 0.68
    assert abs(scored.probability.mean() - scored.churned.mean()) <= 0.15


def test_churn_model_has_no_leakage_on_or_after_cutoff(spark, sample_dir):
    events = ShopTables(spark, sample_dir).timed_events()
    with_future, without_future = (
        dict(rows(propensity.user_churn(df, CUTOFF), "user_id", "probability"))
        for df in (events, events.where(col("date") < CUTOFF))
    )
    assert with_future == pytest.approx(without_future, abs=1e-6)


def test_cart_model_predicts_uniform_prior_without_training_data(spark):
    events = make_timed_events(spark, [make_event("add_to_cart", on=CUTOFF)])
    assert rows(propensity.cart_conversion(events, CUTOFF), "probability") == [(0.5,)]


def compute_segment_quality(users: pd.DataFrame) -> tuple[float, float]:
    """Return the share of users nearest their own centroid and the unexplained variance ratio."""
    points = np.log1p(users[["page_views", "clicks", "adds_to_cart", "purchases"]])
    centroids = points.groupby(users.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    sq_errors = sq_distances[np.arange(len(users)), users.segment]
    total_ss = ((points - points.mean()) ** 2).to_numpy().sum()
    return (
        np.mean(sq_errors <= sq_distances.min(axis=1) + 1e-9),
        sq_errors.sum() / total_ss,
    )


def test_segments_cover_every_user(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """SELECT user_id, count(*) FILTER (event_type = 'page_view'),
                  count(*) FILTER (event_type = 'click'),
                  count(*) FILTER (event_type = 'add_to_cart'),
                  count(*) FILTER (event_type = 'purchase')
           FROM ${identified_events} GROUP BY user_id""",
    )
    actual = queries.user_behaviour_segments(spark, data_dir).collect()
    assert_same_rows((row[:5] for row in actual), expected)
    assert {row.segment for row in actual} == set(range(5 if actual else 0))


def test_segments_are_compact_and_ordered_by_activity(spark, realistic_dir):
    users = queries.user_behaviour_segments(spark, realistic_dir).toPandas()
    nearest_centroid_share, unexplained_variance = compute_segment_quality(users)
    assert nearest_centroid_share >= 0.95 and unexplained_variance <= 0.25
    assert users.groupby("segment").page_views.mean().is_monotonic_increasing


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_user_profiles_get_separate_segments(spark, kinds):
    users_per_profile = [400, 1, 1, 1, 1]
    events = [
        make_event(user_id=f"{profile}-{user_index}")
        for profile in range(kinds)
        for user_index in range(users_per_profile[profile])
        for _ in range(profile + 1)
    ]
    actual = set(
        rows(
            segments.behaviour_segments(make_timed_events(spark, events)),
            "page_views",
            "segment",
        )
    )
    assert actual == {(profile + 1, profile) for profile in range(kinds)}


def test_recommendations_match_brute_force_scoring(spark, data_dir, monkeypatch):
    repeat_weight, prior_weight = mixture = recommendations.DEFAULT_MIXTURE
    monkeypatch.setattr(recommendations, "MIXTURES", [mixture])
    days, purchases, category_by_product = Counter(), set(), {}
    for user, product, category, count, purchased in query_duckdb(
        data_dir, INTERACTIONS_SQL % "<"
    ):
        category_by_product[product] = category
        purchases |= {(user, product)} if purchased else set()
        for key in itertools.product(
            [user, None], [("p", product), ("c", category), None]
        ):
            days[key] += count

    def compute_score(user: str, product: str) -> float:
        item_key = ("p", product)
        category_key = ("c", category_by_product[product])
        affinity = (
            (1 - repeat_weight)
            * days[user, category_key]
            * days[None, item_key]
            / days[None, category_key]
        )
        prior = prior_weight * days[None, item_key] / days[None, None]
        return (repeat_weight * days[user, item_key] + affinity + prior) / (
            days[user, None] + prior_weight
        )

    scores_by_user = defaultdict(list)
    for user, position, product, score in rows(
        queries.product_recommendations(spark, data_dir)
    ):
        scores_by_user[user].append(score)
        assert (
            position == len(scores_by_user[user]) and (user, product) not in purchases
        )
        assert score == pytest.approx(compute_score(user, product))
    for user in {user for user, _ in days} - {None}:
        scores = (
            compute_score(user, product)
            for product in category_by_product
            if (user, product) not in purchases
        )
        assert scores_by_user[user] == pytest.approx(sorted(scores, reverse=True)[:10])


def test_recommendation_hit_rate_beats_popularity_baseline(spark, realistic_dir):
    train_rows = query_duckdb(realistic_dir, INTERACTIONS_SQL % "<")
    holdout = {row[:2] for row in query_duckdb(realistic_dir, INTERACTIONS_SQL % ">=")}
    purchases = {row[:2] for row in train_rows if row[4]}
    user_counts = Counter(row[1] for row in train_rows)
    popular = sorted(user_counts, key=lambda product: (-user_counts[product], product))
    baseline = {
        pair
        for user in {row[0] for row in train_rows}
        for pair in itertools.islice(
            ((user, p) for p in popular if (user, p) not in purchases), 10
        )
    }
    recommended = rows(
        queries.product_recommendations(spark, realistic_dir), "user_id", "product_id"
    )
    model_hits, baseline_hits = (
        {user for user, _ in holdout & set(pairs)} for pairs in (recommended, baseline)
    )
    assert len(model_hits) > len(baseline_hits)


def test_forecast_covers_every_known_category_and_held_out_day(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """WITH newest AS (SELECT max(date) FROM wh_product_sales), grid AS (
               SELECT category, (FROM newest) - CAST(unnest(range(14)) AS INTEGER) AS date
               FROM wh_product_sales WHERE date <= (FROM newest) - 14 GROUP BY category)
           SELECT category, date, coalesce(sum(units_sold), 0)
           FROM grid LEFT JOIN wh_product_sales USING (category, date) GROUP BY ALL""",
    )
    actual = queries.category_sales_forecast(spark, data_dir).collect()
    assert_same_rows((row[:3] for row in actual), expected)
    assert all(0 <= row.forecast_units < math.inf for row in actual)


def test_forecast_beats_four_week_average(spark, large_sample_dir):
    averages = query_duckdb(
        large_sample_dir,
        """SELECT category, sum(units_sold) / 28 FROM wh_product_sales
           WHERE (SELECT max(date) FROM wh_product_sales) - date BETWEEN 14 AND 41 GROUP BY ALL""",
    )
    forecasts = queries.category_sales_forecast(spark, large_sample_dir).toPandas()
    baseline = forecasts.category.map(dict(averages)).fillna(0)
    errors = [
        (predicted - forecasts.actual_units).abs().sum()
        for predicted in (forecasts.forecast_units, baseline)
    ]
    assert errors[0] < 0.9 * errors[1]


def test_forecast_learns_weekly_seasonality_and_ignores_outlier_and_holdout(spark):
    def get_seasonal_units(offset: int) -> int:
        return 200 if day(offset).weekday() >= 5 else 100

    units = {
        offset: get_seasonal_units(offset) if offset < -13 else 1
        for offset in range(-120, 1)
    } | {-20: 900}
    sales = [(day(offset), "kite", "toys", sold, 1.0) for offset, sold in units.items()]
    forecasts = forecast.category_forecast(make_dataframe(spark, sales, SALES.columns))
    actual = rows(forecasts, "date", "forecast_units")
    assert dict(actual) == pytest.approx(
        {day(n): get_seasonal_units(n) for n in range(-13, 1)}, rel=0.02
    )


def test_forecast_predicts_future_dates_without_holdout(spark):
    sales = [(day(-n), "kite", "toys", 900 if n == 9 else 40, 1.0) for n in range(60)]
    forecasts = forecast.category_forecast(
        make_dataframe(spark, sales, SALES.columns), 2, held_out=0
    )
    actual = dict(rows(forecasts, "date", "forecast_units"))
    assert actual == pytest.approx({day(1): 40, day(2): 40})


@pytest.mark.parametrize("history", [[5], [5, 5], [0, 0], [1, 900], [900, 3, 1]])
def test_forecast_is_bounded_with_short_history(spark, history):
    sales = [
        (day(n - 400), "kite", "toys", units, 1.0) for n, units in enumerate(history)
    ]
    sales.append((day(0), "kite", "toys", 1, 1.0))
    actual = forecast.category_forecast(
        make_dataframe(spark, sales, SALES.columns)
    ).collect()
    assert len(actual) == 14 and all(
        0 <= row.forecast_units <= 2 * max(history) for row in actual
    )


def test_similar_products_are_ranked_lists_of_other_catalog_products(spark, data_dir):
    catalog = set(
        query_duckdb(data_dir, "SELECT product_id, category FROM product_catalog")
    )
    actual = rows(queries.similar_products(spark, data_dir))
    assert {row[:2] for row in actual} == catalog
    assert all((row[2] is None) == bool(row[-1]) for row in actual)
    ranked_rows = (row[:-1] for row in actual if row[2])
    for product, group in itertools.groupby(ranked_rows, key=lambda row: row[:2]):
        _, _, positions, similar_ids, categories, similarities = zip(*group)
        assert positions == tuple(range(1, len(set(similar_ids)) + 1))
        assert set(zip(similar_ids, categories)) <= catalog - {product}
        assert list(similarities) == sorted(similarities, reverse=True)


def test_similar_products_recover_categories_without_labels(spark, realistic_dir):
    actual = queries.similar_products(spark, realistic_dir).toPandas()
    [(num_products,)] = query_duckdb(
        realistic_dir, "SELECT count(*) FROM product_catalog"
    )
    assert actual.product_id.nunique() == num_products
    assert actual.note.count() < 0.1 * num_products
    assert (actual.category == actual.similar_category).mean() > 0.75


def test_similar_products_are_independent_of_parallelism(
    spark, sample_dir, monkeypatch
):
    def compute_rankings(parallelism: int) -> list[tuple]:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        with overriding(spark, {"spark.sql.shuffle.partitions": str(parallelism)}):
            result_df = queries.similar_products(spark, sample_dir)
            return rows(result_df, "product_id", "position", "similar_product_id")

    assert compute_rankings(2) == compute_rankings(5)


def test_every_session_gets_an_anomaly_score(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        "SELECT user_id, ip_address, date, session_id, events FROM ${session_summary}",
    )
    actual = queries.session_anomaly_scores(spark, data_dir).collect()
    assert_same_rows((row[:5] for row in actual), expected)
    assert all(0 <= row.score < math.inf for row in actual)


def test_anomaly_detection_flags_crawler_and_fraud_sessions(spark):
    rng = random.Random(2)
    funnel = ["page_view", "page_view", "click", "page_view", "add_to_cart", "purchase"]
    events = [
        make_event(
            event_type,
            at=n * interval,
            user_id=f"shopper{user}",
            product_id=f"p{rng.randrange(4)}",
        )
        for user, interval in enumerate(rng.choices(range(10, 200), k=600))
        for n, event_type in enumerate(funnel[: rng.randint(1, 6)])
    ]
    events += [
        make_event(at=n, user_id="spider", product_id=f"p{n}") for n in range(150)
    ]
    events += [
        make_event("purchase", at=900 * n, user_id="thief", price=900.0)
        for n in range(6)
    ]

    flagged = anomalies.session_anomalies(make_timed_events(spark, events)).where(
        "flagged"
    )
    assert rows(flagged, "user_id", "suspicion") == [
        ("spider", "crawler"),
        ("thief", "fraud"),
    ]
