"""Market basket analysis of products that co-occur in sessions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    sort_array,
    when,
)

from shoptrail.functions.evaluation import evaluate_once
from shoptrail.functions.measures import is_event_type
from shoptrail.functions.records import session_digest
from shoptrail.operators.frames import union_by_name
from shoptrail.operators.pairs import frequent_pairs
from shoptrail.sources.scratch import checkpointed, stored

MIN_SHARED_BASKETS = 2

MIN_SUPPORT_COUNT = 5
MIN_SUPPORT_DENOMINATOR = 5_000
MAX_ITEMSET_SIZE = 4

# Maximum basket size to collect into one array. Larger baskets are processed as one row per item.
SMALL_BASKET_ITEMS = 500


def _build_basket_items(events: DataFrame, *event_types: str) -> DataFrame:
    """Return distinct session (``basket``) and product (``item``) pairs for these event types."""
    product_events = events.filter(
        is_event_type(*event_types) & col("product_id").isNotNull()
    )
    items = product_events.select(
        session_digest().alias("basket"), col("product_id").alias("item")
    )
    return stored(items.distinct())


def carted_together(
    events: DataFrame, min_shared: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return product pairs added to the cart or purchased in the same sessions, with their lift."""
    basket_items = _build_basket_items(events, "add_to_cart", "purchase")
    total_baskets = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    pairs = frequent_pairs(basket_items, min_shared)
    product_pairs = pairs.withColumnsRenamed(
        {"item_a": "product_a", "item_b": "product_b"}
    )
    return product_pairs.withColumn(
        "lift", col("baskets") * total_baskets / lift_denominator
    )


def frequent_product_sets(
    events: DataFrame,
    min_sessions: int = MIN_SUPPORT_COUNT,
    support_denominator: int = MIN_SUPPORT_DENOMINATOR,
    max_size: int = MAX_ITEMSET_SIZE,
    small_basket: int = SMALL_BASKET_ITEMS,
) -> DataFrame:
    """Mine frequent itemsets of products viewed in the same session.

    An itemset must occur in at least ``min_sessions`` sessions and have a support of at least
    ``1 / support_denominator``. Itemsets are extended one product at a time, using only products
    that are frequent with their subsets. Spark's FP-growth has no maximum itemset size, so a few
    crawlers following the same path would make it enumerate every subset of that path.
    """
    basket_items = _build_basket_items(events, "page_view")
    basket_sizes = stored(basket_items.groupBy("basket").count())
    total_sessions = basket_sizes.count()
    min_support_count = max(
        min_sessions, math.ceil(total_sessions / support_denominator)
    )

    levels = [
        stored(
            _orient_pairs_by_frequency(frequent_pairs(basket_items, min_support_count))
        )
    ]
    large_baskets = basket_sizes.filter(col("count") > small_basket)
    prefixes = _build_initial_prefixes(basket_items, large_baskets, levels[0])
    for size in range(3, max_size + 1):
        prefixes = _extend_prefixes(prefixes, levels[-1])
        if size < max_size:
            prefixes = stored(prefixes)
        candidates = prefixes.select("stem", explode("rest").alias("item"))
        counts = candidates.groupBy("stem", "item").agg(count("*").alias("baskets"))
        levels.append(stored(counts.filter(col("baskets") >= min_support_count)))
        prefixes = _prune_extensions(prefixes, levels[-1], col("stem"))

    products = sort_array(array_append("stem", col("item")))
    return union_by_name(levels).select(
        products.alias("products"),
        F.size(products).alias("set_size"),
        col("baskets").alias("sessions"),
        (col("baskets") / total_sessions).alias("support"),
    )


def _orient_pairs_by_frequency(pairs: DataFrame) -> DataFrame:
    """Use each pair's rarer item as the prefix (``stem``) and the other as its extension ``item``.

    Itemsets are then extended only by more frequent items, which limits fan-out for popular items.
    """
    a = col("item_a")
    b = col("item_b")
    a_is_rarer = col("baskets_a") <= col("baskets_b")
    return pairs.select(
        array(when(a_is_rarer, a).otherwise(b)).alias("stem"),
        when(a_is_rarer, b).otherwise(a).alias("item"),
        "baskets",
    )


def _build_initial_prefixes(
    basket_items: DataFrame, large_baskets: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return each basket's one-item prefixes (``stem``) and frequent extensions (``rest``)."""
    small_baskets = basket_items.join(large_baskets, "basket", "left_anti").groupBy(
        "basket"
    )
    item_lists = small_baskets.agg(collect_list("item").alias("rest")).filter(
        F.size("rest") > 2
    )
    exploded = item_lists.select("rest", explode("rest").alias("first"))
    small_basket_prefixes = _prune_extensions(
        exploded.withColumn("stem", array("first")), pairs, col("stem")
    )

    large_basket_items = basket_items.join(large_baskets, "basket", "left_semi")
    large_basket_prefixes = (
        large_basket_items.select("basket", array("item").alias("stem"))
        .join(pairs, "stem")
        .join(large_basket_items, ["basket", "item"], "left_semi")
        .groupBy("basket", "stem")
        .agg(collect_list("item").alias("rest"))
    )
    return small_basket_prefixes.unionByName(large_basket_prefixes.drop("basket"))


def _extend_prefixes(prefixes: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Extend each prefix by each item in ``rest``, then prune against the new prefix's tail."""
    exploded = prefixes.filter(F.size("rest") > 1).withColumn("pick", explode("rest"))
    extended = exploded.select(array_append("stem", col("pick")).alias("stem"), "rest")
    return _prune_extensions(
        extended, frequent_itemsets, F.slice("stem", 2, F.size("stem"))
    )


def _prune_extensions(
    prefixes: DataFrame, frequent_itemsets: DataFrame, prefix_subset: Column
) -> DataFrame:
    """Keep only the items in ``rest`` that form a frequent itemset with ``prefix_subset``."""
    extensions = checkpointed(
        frequent_itemsets.groupBy("stem").agg(collect_list("item"))
    )
    matched = prefixes.withColumn("part", prefix_subset).join(
        extensions.toDF("part", "fit"), "part"
    )
    pruned = matched.select(
        "stem", evaluate_once(array_intersect("fit", "rest")).alias("rest")
    )
    return pruned.filter(F.size("rest") > 0)
