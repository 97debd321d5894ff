"""Build the product page transition graph and derive per-product metrics from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.clock import seconds_between
from shoptrail.functions.measures import is_event_type, sum_or_zero
from shoptrail.functions.records import session_digest
from shoptrail.operators.communities import RESOLUTION, detect_communities
from shoptrail.operators.fixed_point import solve_fixed_point
from shoptrail.operators.graphs import add_reverse_edges
from shoptrail.operators.timeline import with_next_value
from shoptrail.sources.scratch import stored

DAMPING = 0.85
TOLERANCE = 0.001

# A shorter dwell time suggests skimming or crawling, so the edge to the next product weighs less.
READING_SECONDS = 10


def _is_product_view() -> Column:
    return is_event_type("page_view") & col("product_id").isNotNull()


def view_transitions(events: DataFrame) -> DataFrame:
    """Pair each distinct product view (``source``) with the next view and the elapsed seconds."""
    views = events.filter(_is_product_view()).select(
        session_digest(), "timestamp", "product_id"
    )
    view = struct("product_id", "timestamp")
    return with_next_value(views, ["session"], view, ["product_id"]).select(
        col("product_id").alias("source"),
        col("next.product_id").alias("target"),
        seconds_between("timestamp", "next.timestamp").alias("seconds"),
    )


def pagerank(
    events: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each viewed product's PageRank over the transition graph, excluding self-loops.

    Dangling nodes teleport with the same distribution as any other node, which only scales all
    scores uniformly. Their contribution is omitted and the scores are normalised to sum to 1.
    With a constant term of 1 at every node, a residual bound also bounds each relative error.
    """
    transitions = stored(
        view_transitions(events)
        .groupBy("source", "target")
        .agg(count("*").alias("steps"))
    )
    changes_product = col("source") != col("target")
    departures = F.sum(when(changes_product, col("steps"))).alias("departures")
    products = stored(
        transitions.groupBy("source").agg(F.sum("steps").alias("views"), departures)
    )
    nodes = products.select(
        col("source").alias("node"),
        lit(1.0).alias("constant"),
        (1 / col("views")).alias("importance"),
    )
    edges = transitions.filter(changes_product).join(products.hint("merge"), "source")
    weighted_edges = edges.withColumn(
        "weight", damping * col("steps") / col("departures")
    )
    ranks = solve_fixed_point(
        nodes, weighted_edges, allowed_residual=lit(tolerance / 2.5)
    )
    score = col("value") / ranks.agg(F.sum("value")).scalar()
    return ranks.select(col("node").alias("product_id"), score.alias("score"))


def purchase_chance(events: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Compute the probability that a random walk from each product ends in a purchase.

    The walk follows observed transitions. Self-loops do not affect the outcome and are excluded.
    Error can accumulate along a walk, but walks are unlikely to far exceed the total view count.
    """
    transitions = stored(_count_transitions(events))
    is_purchase = col("bought")
    is_self_loop = col("source").eqNullSafe(col("target"))
    products = stored(
        transitions.groupBy("source").agg(
            F.sum("views").alias("page_views"),
            sum_or_zero(when(is_purchase, col("steps"))).alias("purchases"),
            sum_or_zero(when(~is_self_loop, col("steps"))).alias("departures"),
        )
    )
    nodes = products.select(
        col("source").alias("node"),
        "page_views",
        (col("purchases") / col("departures")).alias("constant"),
        col("departures").cast("double").alias("importance"),
    )
    # Reverse the edges: probability propagates from a product to the one viewed before it.
    edges = (
        transitions.filter(col("source") != col("target"))
        .join(products.hint("merge"), "source")
        .selectExpr(
            "target AS source", "source AS target", "steps / departures AS weight"
        )
    )
    total_views = transitions.agg(sum_or_zero("steps")).first()[0]
    relative_tolerance = max(tolerance / 5 / max(total_views, 1), 1e-12)
    probabilities = solve_fixed_point(
        nodes, edges, allowed_residual=relative_tolerance * F.abs("value")
    )
    return probabilities.select(
        col("node").alias("product_id"),
        "page_views",
        least(F.abs("value"), lit(1.0)).alias("purchase_chance"),
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from each product to each ``target``, a purchase, or the session's end."""
    product = when(is_event_type("page_view"), col("product_id")).alias("source")
    actions = events.filter(_is_product_view() | is_event_type("purchase")).select(
        session_digest(), "timestamp", is_event_type("purchase").alias("buys"), product
    )
    actions_with_next = with_next_value(
        actions, ["session"], struct("buys", "source"), ["buys", "source"]
    )
    outcome_cols = col("next.source").alias("target"), col("next.buys").alias("bought")
    return (
        actions_with_next.filter("NOT buys")
        .groupBy("source", *outcome_cols)
        .agg(count("*").alias("steps"), F.sum("count").alias("views"))
    )


def build_coview_edges(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build symmetric weighted edges between consecutively viewed catalogue products.

    Only adjacent views in a session are linked, so the edge count is linear in session length.
    Weights are integer-valued, so their sums do not depend on aggregation order.
    """
    dwell_weight = least(floor("seconds") + 1, lit(READING_SECONDS)) ** 2
    transitions = add_reverse_edges(view_transitions(events).filter("source != target"))
    edges = transitions.groupBy("source", "target").agg(
        F.sum(dwell_weight).alias("weight")
    )
    for endpoint in ("source", "target"):
        edges = edges.join(
            catalog.select(col("product_id").alias(endpoint)), endpoint, "left_semi"
        )
    return edges


def product_communities(
    events: DataFrame, catalog: DataFrame, resolution: float = RESOLUTION
) -> DataFrame:
    """Return each catalogue product's community and whether it is in that community's top category.

    A community is identified by its smallest product id. A product with no co-views forms a
    singleton community. A higher ``resolution`` produces smaller communities.
    """
    edges = build_coview_edges(events, catalog)
    hashed_edges = edges.withColumns(
        {endpoint: xxhash64(endpoint) for endpoint in ("source", "target")}
    )
    communities = detect_communities(hashed_edges, resolution)
    products = catalog.withColumn("node", xxhash64("product_id"))
    members = products.join(communities, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    category_counts = members.groupBy("label", "category").agg(
        count("*").alias("products"), F.min("product_id").alias("first")
    )
    community_stats = category_counts.groupBy("label").agg(
        F.min("first").alias("community_id"),
        F.sum("products").alias("community_size"),
        F.min(struct(-col("products"), "category"))["category"].alias("main_category"),
        (F.max("products") / F.sum("products")).alias("main_category_share"),
    )
    return members.join(stored(community_stats), "label").select(
        "product_id",
        "category",
        *community_stats.columns[1:],
        (col("category") == col("main_category")).alias("category_agrees"),
    )
