"""Personalised product recommendations.

A user's next product is modelled as a mixture of three components: the user's own product history,
popularity within their preferred categories, and global popularity. The weight of global
popularity decreases as the user's history grows.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    lit,
    log,
    sequence,
)

from shoptrail.functions.measures import is_event_type
from shoptrail.operators.frames import union_by_name
from shoptrail.operators.ranking import top_per_group, with_prefix_sums
from shoptrail.schemas import FUNNEL_STAGES
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import stored

NUM_RECOMMENDATIONS = 10
VALIDATION_DAYS = 7
MAX_BROADCAST_PRODUCTS = 100_000


class MixtureWeights(NamedTuple):
    """Weights of the mixture components.

    ``loyalty`` is the fraction of a user's preference assigned to the same products rather than
    their categories. ``crowd`` is the weight of the global popularity prior, in interaction days.
    """

    loyalty: float
    crowd: float


DEFAULT_MIXTURE = MixtureWeights(loyalty=0.1, crowd=4.0)
MIXTURES = [
    MixtureWeights(loyalty, prior_weight)
    for loyalty in (0.02, 0.05, 0.1, 0.2, 0.5)
    for prior_weight in (1.0, 4.0, 16.0)
]


class _Preferences(NamedTuple):
    """Interaction days aggregated at each level of the mixture."""

    user_products: DataFrame
    user_categories: DataFrame
    users: DataFrame
    products: DataFrame


def recommend(
    events: DataFrame,
    catalog: DataFrame,
    cutoff: dt.date,
    count: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return each user's top ``count`` unpurchased products, based on events before the cutoff."""
    interactions = stored(_aggregate_interactions(events, catalog, cutoff))
    mixture, preferences = run_concurrently(
        events.sparkSession,
        lambda: _tune_mixture(interactions),
        lambda: _compute_ranked_preferences(interactions),
    )
    scored = (
        _generate_candidates(preferences, count)
        .groupBy("user_id", "product_id")
        .agg(
            F.max(_likelihood(mixture)).alias("score"), F.max("bought").alias("bought")
        )
    )
    order = [desc("score"), "product_id"]
    recommendations = top_per_group(
        scored.filter("bought = 0"), ["user_id"], order, count
    )
    return recommendations.select("user_id", "position", "product_id", "score")


def _aggregate_interactions(
    events: DataFrame, catalog: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Count interaction days and flag purchases for each user and catalogue product.

    Counting days prevents a burst of clicks from outweighing sustained interest.
    """
    train_events = events.filter(is_event_type(*FUNNEL_STAGES) & (col("date") < cutoff))
    daily = train_events.groupBy("user_id", "product_id", "date").agg(
        F.max(is_event_type("purchase").cast("int")).alias("bought")
    )
    user_products = daily.groupBy("user_id", "product_id").agg(
        F.count("*").alias("days"),
        count_if(datediff(lit(cutoff), "date") <= VALIDATION_DAYS).alias("latest_days"),
        F.max("bought").alias("bought"),
    )
    return user_products.join(catalog.select("product_id", "category"), "product_id")


def _compute_preferences(interactions: DataFrame) -> _Preferences:
    def aggregate_level(level: str, *group_cols: str) -> DataFrame:
        return interactions.groupBy(*group_cols).agg(
            F.sum("days").alias(f"{level}_days"),
            F.sum("bought").alias(f"{level}_bought"),
        )

    user_categories = stored(aggregate_level("user_category", "user_id", "category"))
    users = user_categories.groupBy("user_id").agg(
        *(
            F.sum(f"user_category_{name}").alias(f"user_{name}")
            for name in ("days", "bought")
        )
    )
    products = stored(
        aggregate_level("product", "product_id", "category").drop("product_bought")
    )
    categories = products.groupBy("category").agg(
        F.sum("product_days").alias("category_days")
    )
    total_days = products.agg(F.sum("product_days")).scalar()
    shares = products.join(stored(categories), "category").select(
        "product_id",
        "category",
        (col("product_days") / col("category_days")).alias("share_of_category"),
        (col("product_days") / total_days).alias("share_of_shop"),
    )
    user_products = interactions.select("user_id", "product_id", "days", "bought")
    return _Preferences(user_products, user_categories, stored(users), shares)


def _compute_ranked_preferences(interactions: DataFrame) -> _Preferences:
    """Compute preferences with each product's zero-based category and global popularity ranks."""
    preferences = _compute_preferences(interactions)
    order = [desc("share_of_shop"), asc("product_id")]
    ranked = with_prefix_sums(
        preferences.products, order, {"in_category": lit(1)}, ["category"]
    )
    ranked = with_prefix_sums(ranked, order, {"in_shop": lit(1)})
    return preferences._replace(products=stored(ranked))


def _with_preference_features(
    user_products: DataFrame, preferences: _Preferences
) -> DataFrame:
    """Join the features needed by ``_likelihood``, dropping unknown users and products."""
    return (
        user_products.join(preferences.products, "product_id")
        .join(preferences.user_categories, ["user_id", "category"], "left")
        .join(preferences.users, "user_id")
        .fillna(0, "user_category_days")
    )


def _likelihood(mixture: MixtureWeights) -> Column:
    return expr(f"""({mixture.loyalty}D * days
            + (1 - {mixture.loyalty}D) * user_category_days * share_of_category
            + {mixture.crowd}D * share_of_shop) / (user_days + {mixture.crowd}D)""")


def _tune_mixture(interactions: DataFrame) -> MixtureWeights:
    """Grid-search the mixture weights by log-likelihood on the held-out last week."""
    train_df = interactions.withColumn("days", col("days") - col("latest_days"))
    validation_df = train_df.filter("latest_days > 0").select(
        "user_id", "product_id", "days"
    )
    features = _with_preference_features(
        validation_df, _compute_preferences(train_df.filter("days > 0"))
    )
    log_likelihoods = features.agg(
        *(F.sum(log(_likelihood(mixture))) for mixture in MIXTURES)
    ).first()
    return (
        DEFAULT_MIXTURE
        if log_likelihoods[0] is None
        else max(zip(log_likelihoods, MIXTURES))[1]
    )


def _generate_candidates(preferences: _Preferences, count: int) -> DataFrame:
    """Generate every candidate product that could rank in a user's top ``count``.

    Outside the user's own history, scores follow the popularity ranking, both within each category
    the user has interacted with and across all other categories. Taking ``count`` products from
    each ranking, plus the number the user has purchased there, therefore gives exact results
    without scoring every user-product pair. A candidate can come from several sources; the row
    with the most complete features has the highest score, which is the correct one.
    """

    def join_top_products(
        users: DataFrame, bought_col: str, join_keys: list[str]
    ) -> DataFrame:
        # Broadcast the top-ranked products, which every user needs. Only heavy buyers need more.
        rank = col(join_keys[-1])
        max_rank = col(bought_col) + count - 1
        broadcast_limit = MAX_BROADCAST_PRODUCTS // max(
            1, preferences.products.filter(rank == 0).count()
        )
        user_ranks = users.withColumn(
            join_keys[-1], explode(sequence(lit(0), max_rank))
        )
        tail_candidates = user_ranks.filter(
            (max_rank >= broadcast_limit) & (rank >= broadcast_limit)
        ).join(preferences.products, join_keys)
        return user_ranks.join(
            broadcast(preferences.products.filter(rank < broadcast_limit)), join_keys
        ).unionByName(tail_candidates)

    user_categories = preferences.user_categories.join(preferences.users, "user_id")
    sources = [
        _with_preference_features(preferences.user_products, preferences),
        join_top_products(
            user_categories, "user_category_bought", ["category", "in_category_before"]
        ),
        join_top_products(preferences.users, "user_bought", ["in_shop_before"]),
    ]
    return union_by_name(sources).fillna(0, ["days", "bought", "user_category_days"])
