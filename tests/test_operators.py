"""Test generic operators against brute-force results, forcing skew handling on small inputs."""

import datetime as dt
import itertools
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, unix_micros

from shoptrail import registry
from shoptrail.analytics import bursts, carts, paths, users
from shoptrail.functions.measures import is_event_type
from shoptrail.mining import baskets, browsing, sequences
from shoptrail.operators import graphs, nearest, pairs, skew
from shoptrail.operators.deliveries import split_evenly
from shoptrail.operators.ranking import exact_median, with_prefix_sums
from shoptrail.operators.timeline import as_of_match, with_next_value
from shoptrail.session import overriding
from shoptrail.sources.scratch import stored
from shoptrail.sources.tables import ShopTables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_event,
    make_dataframe,
    rows,
    make_timed_events,
)

BASKET_ITEM_COLUMNS = {"basket": "int", "item": "int"}


@pytest.fixture
def many_blocks(spark):
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def odd_events(spark, odd_dir):
    return ShopTables(spark, odd_dir).timed_events()


@pytest.fixture(
    params=[10_000, 100, 1], ids=["no hot keys", "some hot keys", "mostly hot keys"]
)
def hot_keys(request, monkeypatch, many_blocks):
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", request.param)


def test_split_evenly_balances_chunks():
    assert split_evenly("abcdefg", 3) == ["ab", "cd", "efg"]
    assert split_evenly("ab", 3) == ["a", "b"] and split_evenly("", 3) == []


def test_salted_join_spreads_hot_key_across_tasks(spark, many_blocks):
    skewed_df = spark.range(0, 1_200_000, 1, 12).selectExpr(
        "IF(id % 4 = 0, id, -1) AS key"
    )
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = skew.salted_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], size="count"
        )
        rows_per_task = [
            count for _, count in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_task) == 1_200_000 and max(rows_per_task) < 600_000


def test_prefix_sums_accumulate_across_partitions(spark, many_blocks):
    rng = random.Random(3)
    values = [(rng.choice("aaab"), n, rng.randint(-5, 9)) for n in range(300)]
    df = make_dataframe(spark, values, {"kind": "string", "n": "int", "x": "int"})

    def sum_above(target_kind: str, threshold: int) -> int:
        return sum(x for kind, n, x in values if kind == target_kind and n > threshold)

    expected = [
        (kind, n, x, sum_above(kind, n), sum_above(kind, -1)) for kind, n, x in values
    ]
    actual = with_prefix_sums(df, [desc("n")], {"x": col("x")}, ["kind"])
    assert rows(actual) == sorted(expected)


def test_medians_are_exact(spark, many_blocks):
    rng = random.Random(4)
    values = [
        (rng.randrange(20), rng.choice([None, *range(9)]), rng.randint(1, 3))
        for _ in range(90)
    ]
    values_by_group = defaultdict(list)
    for group, value, weight in values:
        values_by_group[group] += [] if value is None else [value] * weight
    df = make_dataframe(spark, values, {"kind": "int", "value": "int", "copies": "int"})
    actual = dict(rows(exact_median(df, ["kind"], "value", "copies")))
    assert actual == {
        group: statistics.median(non_null)
        for group, non_null in values_by_group.items()
        if non_null
    }


def test_with_next_value_returns_next_event_per_key(odd_events, hot_keys):
    events = odd_events.select("user_id", "ip_address", "timestamp", "event_id")
    row_counts = Counter(events.collect())
    sorted_rows = sorted(row_counts, key=lambda row: (repr(row[:2]), *row[2:]))
    expected = [
        (
            *row,
            row_counts[row],
            next_row.event_id if next_row and next_row[:2] == row[:2] else None,
        )
        for row, next_row in itertools.pairwise([*sorted_rows, None])
    ]
    actual = with_next_value(
        events, ["user_id", "ip_address"], col("event_id"), ["event_id"]
    )
    assert_same_rows(actual.collect(), expected)


def test_subsecond_hot_key_burst_is_sorted_across_tasks(spark, many_blocks):
    skewed_df = spark.range(200_000).selectExpr(
        "'guest' AS key", "timestamp_micros(id) AS timestamp"
    )
    with_next_df = with_next_value(skewed_df, ["key"], unix_micros("timestamp"))
    correct_df = with_next_df.filter("next = unix_micros(timestamp) + 1")
    rows_per_task = [
        count for _, count in correct_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 199_999 and max(rows_per_task) < 100_000


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_match_finds_nearest_event(odd_events, hot_keys, forward):
    is_purchase = is_event_type("purchase")
    is_click = is_event_type("click")
    purchases = odd_events.filter(is_purchase).select("product_id", "timestamp")
    clicks = (
        odd_events.filter(is_click).select(*purchases.columns, "ip_address").collect()
    )
    tolerance = dt.timedelta(minutes=30)

    def find_nearest_click(product_id, purchase_ts):
        gaps = (
            ((ts - purchase_ts) * (1 if forward else -1), key, ts, ip)
            for key, ts, ip in clicks
        )
        candidates = [
            (gap, ip is None, ip, ts)
            for gap, key, ts, ip in gaps
            if product_id is not None
            and key == product_id
            and dt.timedelta(0) <= gap <= tolerance
        ]
        return min(candidates, default=[None] * 4)[2:]

    joined = as_of_match(
        odd_events,
        is_purchase,
        is_click,
        ["product_id"],
        tolerance,
        forward=forward,
        carry=["ip_address"],
    )
    actual = joined.select(
        *purchases.columns, "match.ip_address", "match.timestamp"
    ).collect()
    assert_same_rows(
        actual, [(*row, *find_nearest_click(*row)) for row in purchases.collect()]
    )


@pytest.mark.parametrize("min_shared", [1, 2, 3, 8])
@pytest.mark.parametrize("repeats, huge_items", [(12, 40), (12, 20), (70, 2)])
def test_frequent_pairs_are_exact(spark, monkeypatch, min_shared, repeats, huge_items):
    limits = {
        "HUGE_BASKET_ITEMS": huge_items,
        "PAIRS_PER_BLOCK": 300,
        "PAIRS_AT_ONCE": 50,
    }
    for name, value in limits.items():
        monkeypatch.setattr(pairs, name, value)
    rng = random.Random(min_shared)
    sizes = [1, 2, 2, 3, 5] * repeats + [20, 30, 30, 40]
    basket_items = [sorted(rng.sample(range(40), size)) for size in sizes]
    support = Counter(itertools.chain(*basket_items))
    pair_counts = Counter(
        pair for items in basket_items for pair in itertools.combinations(items, 2)
    )
    expected = [
        (a, b, n, support[a], support[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]

    memberships = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    actual = pairs.frequent_pairs(
        make_dataframe(spark, memberships, BASKET_ITEM_COLUMNS), min_shared
    )
    assert rows(actual) == sorted(expected)


def test_basket_with_all_items_avoids_pair_explosion(spark):
    items = spark.range(200_000).selectExpr("id AS item")
    memberships = items.selectExpr("explode(array(-1, item DIV 2)) AS basket", "item")
    actual = pairs.frequent_pairs(memberships, 2)
    assert (
        actual.count()
        == actual.filter("item_b = item_a + 1 AND baskets = 2").count()
        == 100_000
    )


@pytest.mark.parametrize("basket_count", [1_000, 2_500])
def test_overlapping_large_baskets_generate_only_frequent_candidates(
    spark, monkeypatch, basket_count
):
    basket_matrix = np.random.default_rng(0).random((basket_count, 1_000)) < 0.2
    pair_counts = np.triu(basket_matrix.T.astype(float) @ basket_matrix, k=1)
    min_support = basket_count // 20
    candidates = []
    count_in_blocks = pairs._counted_in_blocks

    def record_candidates(*args):
        candidates.append(stored(count_in_blocks(*args)))
        return candidates[-1]

    monkeypatch.setattr(pairs, "_counted_in_blocks", record_candidates)
    memberships = make_dataframe(
        spark, np.argwhere(basket_matrix).tolist(), BASKET_ITEM_COLUMNS
    )
    actual = rows(
        pairs.frequent_pairs(memberships, min_support), "item_a", "item_b", "baskets"
    )
    assert actual == [
        (a, b, pair_counts[a, b]) for a, b in np.argwhere(pair_counts >= min_support)
    ]
    assert [df.count() for df in candidates] == [len(actual)]


def make_clustered_vectors(spark, count: int):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(12, 16))[rng.integers(12, size=count)]
    vectors += 0.3 * rng.normal(size=vectors.shape)
    table = pa.table({"id": range(count), "vector": vectors.tolist()})
    return vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    ), spark.createDataFrame(table)


def test_nn_descent_has_high_recall_and_near_linear_cost(spark, monkeypatch):
    comparisons = Counter()
    original_compare = nearest._compared

    def count_comparisons(members, top_k):
        group_sizes = members.groupBy("group").count()
        comparisons[count] += group_sizes.agg(F.sum(F.pow("count", 2))).first()[0]
        return original_compare(members, top_k)

    monkeypatch.setattr(nearest, "_compared", count_comparisons)
    for count in (6_000, 12_000):
        unit_vectors, vectors = make_clustered_vectors(spark, count)
        actual = rows(
            nearest.nearest_neighbours(vectors, 10).filter("id < 500"),
            "id",
            "neighbour",
        )
        expected = np.argsort(-unit_vectors[:500] @ unit_vectors.T)[:, 1:11]
        assert (
            sum(neighbour in expected[vector_id] for vector_id, neighbour in actual)
            >= 0.95 * expected.size
        )
    assert comparisons[12_000] < 2.5 * comparisons[6_000]


@pytest.mark.parametrize(
    "distinct_vectors, group_rows", [(400, 30), (400, 1_000), (3, 30)]
)
def test_nearest_neighbours_are_exact_in_low_dimensions(
    spark, distinct_vectors, group_rows
):
    vectors = np.resize(
        np.random.default_rng(5).normal(size=(distinct_vectors, 3)), (400, 3)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(400)
    with_zero_df = spark.createDataFrame(
        enumerate([*vectors.tolist(), [0.0] * 3]), ["id", "vector"]
    )

    neighbours_df = nearest.nearest_neighbours(with_zero_df, 4, group_rows)
    actual = rows(neighbours_df, "id", "position", "neighbour", "similarity")
    ids, _, neighbours, similarities = zip(*actual)
    assert similarities == pytest.approx(-np.sort(-cosines)[:, :4].ravel())
    assert similarities == pytest.approx(cosines[ids, neighbours])
    assert len(set(zip(ids, neighbours))) == len(actual)


def test_neighbour_lists_are_one_per_vector_and_independent_of_block_size(
    spark, monkeypatch
):
    (_, vectors), row_counts, original_compare = (
        make_clustered_vectors(spark, 300),
        [],
        nearest._compared,
    )

    def record_row_count(members, top_k):
        result = stored(original_compare(members, top_k))
        row_counts.append(result.count())
        return result

    monkeypatch.setattr(nearest, "_compared", record_row_count)
    single_block_rows = rows(nearest.nearest_neighbours(vectors, 5))
    assert max(row_counts) == 300

    monkeypatch.setattr(nearest, "MAX_BLOCK_VECTORS", 60)
    monkeypatch.setattr(nearest, "PAIRS_AT_ONCE", 500)
    assert rows(nearest.nearest_neighbours(vectors, 5)) == single_block_rows


def test_pagerank_matches_with_and_without_broadcast(spark, odd_events, monkeypatch):
    broadcast_ranks = dict(browsing.pagerank(odd_events).collect())
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", 0)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert dict(browsing.pagerank(odd_events).collect()) == pytest.approx(
            broadcast_ranks
        )


LARGE_GROUP_VARIANTS = {
    "top_session_paths": lambda events: paths.top_paths(events, short_steps=2),
    "frequent_product_sets": lambda events: baskets.frequent_product_sets(
        events, small_basket=3
    ),
    "frequent_category_sequences": lambda events: sequences.frequent_category_sequences(
        events, long_session=2
    ),
    "buyer_rfm_scores": users.rfm_scores,
    "ordered_session_funnel": paths.ordered_funnel,
    "burst_users": bursts.burst_users,
    "cart_abandonment": carts.cart_abandonment,
    "last_click_attribution": carts.last_click_attribution,
}


@pytest.mark.parametrize("name", LARGE_GROUP_VARIANTS)
def test_large_group_code_path_matches_sql(
    spark, data_dir, many_blocks, monkeypatch, name
):
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(pairs, "HUGE_BASKET_ITEMS", 2)
    result = LARGE_GROUP_VARIANTS[name](ShopTables(spark, data_dir).timed_events())
    assert_matches_sql(result, registry.load_sql_definition(name), data_dir)


def test_long_session_pruning_preserves_all_short_sequences(spark):
    rng = random.Random(6)
    sessions = [
        [(rng.randrange(12), rng.choice("aaaaaabbbcde")) for _ in range(14)]
        for _ in range(30)
    ]
    expected = Counter()
    for views in sessions:
        subsequences = (
            seq
            for size in (2, 3, 4)
            for seq in itertools.combinations(sorted(views), size)
        )
        strictly_increasing = (
            seq for seq in subsequences if len({ts for ts, _ in seq}) == len(seq)
        )
        expected.update(
            {"".join(category for _, category in seq) for seq in strictly_increasing}
        )
    events = [
        make_event(at=ts, user_id=str(user), category=category)
        for user, views in enumerate(sessions)
        for ts, category in views
    ]
    actual = sequences.frequent_category_sequences(
        make_timed_events(spark, events), min_sessions=1, long_session=0
    )
    assert {
        "".join(row.categories): row.sessions for row in actual.collect()
    } == expected
