"""Jobs that train and apply the models on a directory of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models import (
    anomalies,
    forecast,
    propensity,
    recommendations,
    segments,
    similarity,
)
from shoptrail.schemas import SALES
from shoptrail.sources.tables import ShopTables

DEFAULT_CUTOFF = dt.date(2026, 7, 13)


def cart_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the purchase probability of each session with a cart on or after the cutoff."""
    return propensity.cart_conversion(
        ShopTables(spark, data_dir).timed_events(), cutoff
    )


def user_churn_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each recently active user's churn probability for the week starting at the cutoff."""
    return propensity.user_churn(ShopTables(spark, data_dir).timed_events(), cutoff)


def user_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by their view, click, add-to-cart and purchase counts."""
    return segments.behaviour_segments(ShopTables(spark, data_dir).events())


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten products per user, based on events before the cutoff."""
    tables = ShopTables(spark, data_dir)
    return recommendations.recommend(tables.timed_events(), tables.catalog(), cutoff)


def category_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily units for the last two weeks, training on earlier sales."""
    return forecast.category_forecast(
        ShopTables(spark, data_dir).warehouse().read(SALES)
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's ten nearest neighbours, based on the order of views in sessions."""
    tables = ShopTables(spark, data_dir)
    return similarity.find_similar_products(tables.timed_events(), tables.catalog())


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's anomaly signals and its crawler and fraud scores."""
    return anomalies.session_anomalies(ShopTables(spark, data_dir).timed_events())
