"""Compare the graph jobs with single-machine reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptrail.mining import browsing, households, queries
from shoptrail.operators import cleaning, fixed_point, graphs
from shoptrail.operators.communities import detect_communities
from shoptrail.operators.graphs import add_reverse_edges
from shoptrail.sources.scratch import checkpointed, stored
from tests.support import (
    query_duckdb,
    bronze,
    make_event,
    make_dataframe,
    rows,
    make_timed_events,
)


def query_session_steps(
    data_dir, condition: str, tiebreakers: str
) -> list[list[tuple]]:
    sessions = query_duckdb(
        data_dir,
        f"""SELECT list((event_type, product_id) ORDER BY "timestamp", {tiebreakers})
            FROM ${{timed_events}} WHERE {condition} GROUP BY user_id, ip_address, date""",
    )
    return [steps for (steps,) in sessions]


def test_pagerank_matches_stationary_distribution(spark, data_dir):
    view_filter = "event_type = 'page_view' AND product_id IS NOT NULL"
    sessions = query_session_steps(data_dir, view_filter, "product_id")
    index = {
        product: n
        for n, product in enumerate({p for steps in sessions for _, p in steps})
    }
    size = len(index)
    transitions = np.zeros((size, size))
    for steps in sessions:
        for (_, source), (_, target) in itertools.pairwise(steps):
            transitions[index[source], index[target]] += source != target
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15) / size
    )

    scores = dict(queries.product_pagerank(spark, data_dir).collect())
    assert scores == pytest.approx(dict(zip(index, expected)), rel=1e-3)


def test_pagerank_recovers_from_shuffle_and_cache_loss(spark, odd_dir, monkeypatch):
    expected = dict(queries.product_pagerank(spark, odd_dir).collect())
    jsc = spark.sparkContext._jsc

    def checkpoint_and_clear_executor_state(df):
        checkpointed_df = checkpointed(df)
        jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
        for rdd_id in list(jsc.getPersistentRDDs()):
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
        return checkpointed_df

    monkeypatch.setattr(
        fixed_point, "checkpointed", checkpoint_and_clear_executor_state
    )
    assert dict(queries.product_pagerank(spark, odd_dir).collect()) == pytest.approx(
        expected
    )


def test_purchase_chance_matches_markov_chain_solution(spark, data_dir):
    event_filter = (
        "event_type = 'purchase' OR event_type = 'page_view' AND product_id IS NOT NULL"
    )
    transitions = [
        (product, next_step)
        for session in query_session_steps(
            data_dir, event_filter, "event_type, product_id"
        )
        for (event_type, product), next_step in itertools.pairwise(
            [*session, ("left", None)]
        )
        if event_type == "page_view"
    ]
    views = Counter(product for product, _ in transitions)
    index = {product: n for n, product in enumerate(views)}
    matrix = np.diag(np.array(list(views.values()), dtype=float))
    purchases = np.zeros(len(views))
    for product, (event_type, next_product) in transitions:
        purchases[index[product]] += event_type == "purchase"
        if event_type == "page_view":
            matrix[index[product], index[next_product]] -= 1
    expected = dict(zip(index, np.linalg.solve(matrix, purchases)))

    actual = queries.product_purchase_chance(spark, data_dir).collect()
    assert {row.product_id: row.page_views for row in actual} == views
    assert {row.product_id: row.purchase_chance for row in actual} == pytest.approx(
        expected, rel=1e-3
    )


def test_purchase_chance_converges_on_cycles_with_rare_exits(spark):
    cycle = [make_event(at=n, product_id="ab"[n % 2]) for n in range(20_000)]
    unconverted = [
        make_event(at=n, user_id="bob", product_id="xy"[n % 2]) for n in range(6)
    ]
    exits = [
        make_event("purchase", at=30_000),
        make_event(user_id="cy", product_id="b"),
    ]

    result_df = browsing.purchase_chance(
        make_timed_events(spark, cycle + unconverted + exits)
    )
    actual = dict(rows(result_df, "product_id", "purchase_chance"))
    half = pytest.approx(0.5, rel=1e-3)
    assert actual == {"a": half, "b": half, "x": 0, "y": 0}


def test_purchase_chance_converges_on_bidirectional_chain(spark):
    round_trips = [*range(9), *range(9, 0, -1)] * 100
    views = [
        make_event(at=n, product_id=str(product))
        for n, product in enumerate([*round_trips, 0])
    ]
    exits = [
        make_event("purchase", at=9_000),
        make_event(user_id="bob", product_id="0"),
    ]

    actual = browsing.purchase_chance(make_timed_events(spark, views + exits)).collect()
    assert [row.purchase_chance for row in actual] == pytest.approx(
        [0.5] * 10, rel=1e-3
    )


def test_purchase_chance_propagates_along_long_chain(spark):
    chain = [make_event(at=n, product_id=f"p{n}") for n in range(5_000)]
    events = [
        *chain,
        make_event("purchase", at=6_000),
        make_event(user_id="bob", product_id="p4999"),
    ]

    actual = browsing.purchase_chance(make_timed_events(spark, events)).collect()
    assert [row.purchase_chance for row in actual] == pytest.approx(
        [0.5] * 5_000, rel=1e-3
    )


@pytest.fixture
def step_plans(monkeypatch, capsys):
    """Return a callable that reads the query plans captured from all fixed-point iterations."""

    def explain_and_checkpoint(df):
        df.explain()
        return checkpointed(df)

    monkeypatch.setattr(fixed_point, "checkpointed", explain_and_checkpoint)
    return lambda: capsys.readouterr().out


def make_views_converging_on_product(num_users: int) -> list[dict]:
    return [
        make_event(at=at, user_id=f"u{n}", product_id=product)
        for n in range(num_users)
        for at, product in enumerate([f"p{n}", "hit"])
    ]


def test_purchase_chance_iterations_avoid_broadcast_on_large_graph(spark, step_plans):
    purchases = [make_event("purchase", at=5, user_id=f"u{n}") for n in range(3_000)]
    events = make_timed_events(
        spark, make_views_converging_on_product(12_000) + purchases
    )

    actual = browsing.purchase_chance(events).collect()
    assert [row.purchase_chance for row in actual] == pytest.approx(
        [0.25] * 12_001, rel=1e-3
    )
    plans = step_plans()
    assert plans.count("Join") > 0 and plans.count("Broadcast") == 0


def test_pagerank_iterations_avoid_broadcast_on_large_graph(spark, step_plans):
    scores = dict(
        browsing.pagerank(
            make_timed_events(spark, make_views_converging_on_product(12_000))
        ).collect()
    )
    hub_weight = 1 + 0.85 * 12_000
    assert scores.pop("hit") == pytest.approx(
        hub_weight / (hub_weight + 12_000), rel=1e-3
    )
    assert list(scores.values()) == pytest.approx(
        [1 / (hub_weight + 12_000)] * 12_000, rel=1e-3
    )
    plans = step_plans()
    assert plans.count("Join") > 0 and plans.count("Broadcast") == 0


@pytest.mark.parametrize("job", [browsing.pagerank, browsing.purchase_chance])
def test_products_are_not_broadcast_before_or_after_iteration(
    spark, monkeypatch, capsys, job
):
    def execute_and_explain(df):
        # Execute first, since AQE may switch to a broadcast join at runtime.
        df.collect()
        df.explain()
        return df

    for module in (browsing, fixed_point):
        monkeypatch.setattr(
            module, "stored", lambda df: stored(execute_and_explain(df))
        )

    assert (
        execute_and_explain(
            job(make_timed_events(spark, make_views_converging_on_product(12_000)))
        ).count()
        == 12_001
    )
    plans = capsys.readouterr().out
    assert plans.count("Join") > 0 and plans.count("Broadcast") == 0


def test_skewed_hub_edges_are_split_across_partitions_and_sum_correctly(
    spark, monkeypatch
):
    limits = {"MAX_BROADCAST_NODES": 0, "MAX_NODES_PER_TASK": 50, "HUB_EDGES": 100}
    for name, value in limits.items():
        monkeypatch.setattr(graphs, name, value)
    nodes = spark.range(200).selectExpr("id AS node", "id AS value")
    edges = nodes.selectExpr("node AS source", "explode(array(0, node + 1)) AS target")

    with graphs.sending_along(edges, 201) as send:
        hub_messages = (
            send(nodes)
            .selectExpr("target", "spark_partition_id()")
            .filter("target = 0")
        )
        assert max(Counter(rows(hub_messages)).values()) < 100
        sums = rows(send(nodes).groupBy("part", "target").sum("value").drop("part"))
    assert sums == [(0, sum(range(200))), *((n + 1, n) for n in range(200))]


def test_linked_groups_match_breadth_first_search(spark, data_dir):
    user_ips = query_duckdb(
        data_dir, "SELECT DISTINCT user_id, ip_address FROM ${identified_events}"
    )
    edges = [
        (("user", user), ("address", address)) for user, address in user_ips if address
    ]
    degrees = Counter(itertools.chain(*edges))
    adjacency = defaultdict(set)
    for user, address in edges:
        if degrees[user] <= 20 and degrees[address] <= 20:
            adjacency[user].add(address)
            adjacency[address].add(user)
    expected = []
    for user in {user for user, _ in user_ips}:
        visited, frontier = set(), {("user", user)}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        group = [node_id for node_type, node_id in visited if node_type == "user"]
        expected.append((user, min(group), len(group)))

    assert rows(queries.linked_user_groups(spark, data_dir)) == sorted(expected)


def test_long_chain_of_shared_ips_forms_one_group(spark):
    events = [
        make_event(user_id=f"u{n:04d}", ip_address=f"a{n + offset}")
        for n in range(1_500)
        for offset in (0, 1)
    ]
    groups = households.linked_user_groups(
        cleaning.identified_events(bronze(spark, events))
    )
    assert set(rows(groups, "group_id", "group_size")) == {("u0000", 1_500)}


def test_ip_shared_by_more_than_twenty_users_does_not_link_them(spark):
    events = [make_event(user_id=f"flat{n:02d}", ip_address="house") for n in range(20)]
    events += [
        make_event(user_id=f"cafe{n:02d}", ip_address="gateway") for n in range(21)
    ]
    groups = households.linked_user_groups(
        cleaning.identified_events(bronze(spark, events))
    )
    assert Counter(size for (size,) in rows(groups, "group_size")) == {20: 20, 1: 21}


@pytest.mark.parametrize("broadcast_nodes", [1_000, 0], ids=["few nodes", "many nodes"])
def test_communities_recover_planted_groups_despite_noise(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", broadcast_nodes)
    rng = random.Random(1)
    edge_rows = [
        (a, b, 1.0)
        for a, b in itertools.combinations(range(100), 2)
        if rng.random() < (0.6 if a // 20 == b // 20 else 0.02)
    ]
    edges = make_dataframe(
        spark, edge_rows, {"source": "bigint", "target": "bigint", "weight": "double"}
    )

    matches = {
        (node // 20, label)
        for node, label in detect_communities(add_reverse_edges(edges)).collect()
    }
    assert len(matches) == len({label for _, label in matches}) == 5


def test_every_catalog_product_is_in_one_community(spark, data_dir):
    actual = queries.product_communities(spark, data_dir).collect()
    catalog = query_duckdb(data_dir, "SELECT product_id, category FROM product_catalog")
    assert sorted((row.product_id, row.category) for row in actual) == sorted(catalog)
    for row in actual:
        members = [other for other in actual if other.community_id == row.community_id]
        main_category_count = sum(member.category_agrees for member in members)
        assert row.community_id == min(member.product_id for member in members)
        assert row.community_size == len(members)
        assert row.main_category_share == main_category_count / len(members)


def test_communities_recover_categories_without_labels(spark, realistic_dir):
    products = queries.product_communities(spark, realistic_dir)
    clustered = products.filter("community_size > 1").collect()
    assert 10 <= len({row.community_id for row in clustered}) <= 30
    assert np.mean([row.category_agrees for row in clustered]) > 0.9
