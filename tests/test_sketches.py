"""Test that sketch estimates stay within their error bounds of the exact results."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_add,
    explode,
    length,
    lit,
    when,
)

from shoptrail.schemas import CATALOG_COLUMNS
from shoptrail.sketches import audiences, distributions, queries
from tests.support import (
    DAY,
    query_duckdb,
    day,
    make_event,
    make_dataframe,
    rows,
    make_timed_events,
)


def near(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


@pytest.fixture
def crowd(spark):
    """Page views from far more users than a sketch retains.

    Each user views product a, b or both, all within the same week.
    """
    user_index = col("id")
    products = array(when(user_index < 200_000, "a"), when(user_index >= 150_000, "b"))
    return spark.range(300_000).select(
        user_index.cast("string").alias("user_id"),
        (user_index % 70_000).cast("string").alias("ip_address"),
        explode(array_compact(products)).alias("product_id"),
        lit("page_view").alias("event_type"),
        date_add(lit(dt.date(2026, 6, 15)), (user_index % 3).cast("int")).alias("date"),
        date_add(lit(DAY), (user_index % 2).cast("int")).alias("run_date"),
    )


def test_active_users(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """SELECT period, CAST(date_trunc(period, date) AS DATE), count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM ${timed_events})
           GROUP BY ALL ORDER BY ALL""",
    )
    actual = rows(queries.approx_active_users(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(near(estimate[3], exact[3]) for estimate, exact in zip(actual, expected))


def test_high_cardinality_sketches_are_compact_and_mergeable(spark, tmp_path, crowd):
    summaries = audiences.UserSummaries(spark, str(tmp_path))
    summaries.update(crowd)
    assert summaries.table.read().agg(F.max(length("users"))).first()[0] < 17_000
    for period, users in rows(summaries.active_users(), "period", "approx_users"):
        assert near(users, 100_000 if period == "day" else 300_000)


def test_reprocessing_run_date_overwrites_its_summary(spark, tmp_path):
    summaries = audiences.UserSummaries(spark, str(tmp_path))
    summaries.update(
        make_timed_events(
            spark,
            [make_event(), make_event(user_id="bob"), make_event(run_date=day(1))],
        )
    )
    summaries.update(make_timed_events(spark, [make_event(user_id="")]))
    assert ("day", DAY, 2, 2) in rows(summaries.active_users())


def test_product_reach(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """SELECT product_id, count(*), count(DISTINCT user_id), count(DISTINCT ip_address)
           FROM ${identified_events} WHERE event_type = 'page_view' AND product_id IS NOT NULL
           GROUP BY ALL ORDER BY ALL""",
    )
    actual = rows(queries.approx_product_reach(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        all(map(near, estimate[2:], exact[2:]))
        for estimate, exact in zip(actual, expected)
    )


def test_product_reach_at_high_cardinality(crowd):
    (_, _, users_a, addresses_a), (_, _, users_b, _) = rows(
        audiences.product_reach(crowd)
    )
    assert (
        near(users_a, 200_000) and near(users_b, 150_000) and near(addresses_a, 70_000)
    )


def test_category_overlap(spark, data_dir):
    category_rows = query_duckdb(
        data_dir,
        """SELECT c.category, list(DISTINCT user_id)
           FROM ${identified_events} JOIN product_catalog c USING (product_id)
           GROUP BY ALL ORDER BY ALL""",
    )
    users = {category: set(user_ids) for category, user_ids in category_rows}
    actual = rows(queries.approx_category_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(itertools.combinations(users, 2))
    for a, b, union_size, intersection_size in actual:
        exact_union_size = len(users[a] | users[b])
        assert near(union_size, exact_union_size) and near(
            intersection_size, len(users[a] & users[b]), exact_union_size
        )
        assert 0 <= intersection_size <= union_size


def test_category_overlap_at_high_cardinality(spark, crowd):
    catalog = make_dataframe(
        spark, [("a", "toys", 1.0), ("b", "tools", 1.0)], CATALOG_COLUMNS
    )
    [(category_a, category_b, union_size, intersection_size)] = rows(
        audiences.category_overlap(crowd, catalog)
    )
    assert (category_a, category_b) == ("tools", "toys")
    assert near(union_size, 300_000) and near(intersection_size, 50_000, 300_000)


def assert_quantile_ranks(spark, data_dir):
    sessions = query_duckdb(
        data_dir,
        """SELECT date, list((epoch_us(ended_at) - epoch_us(started_at)) / 1e6), list(events)
           FROM ${session_summary} GROUP BY date""",
    )
    values = {
        date: {"seconds": seconds, "events": events}
        for date, seconds, events in sessions
    }
    actual = rows(queries.approx_session_quantiles(spark, data_dir))
    expected_keys = itertools.product(
        sorted(values), ["events", "seconds"], [50, 90, 99]
    )
    assert [row[:3] for row in actual] == list(expected_keys)
    for date, metric, percentile, count, estimate in actual:
        exact_values = values[date][metric]
        assert count == len(exact_values) and estimate in exact_values
        assert (
            100 * sum(value < estimate for value in exact_values)
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(value <= estimate for value in exact_values)
            >= (percentile - 0.5) * count
        )


def test_session_quantiles(spark, data_dir):
    assert_quantile_ranks(spark, data_dir)


def test_session_quantiles_on_high_volume_days(spark, large_sample_dir):
    assert_quantile_ranks(spark, large_sample_dir)


def test_heavy_hitters_have_no_false_positives_from_hash_collisions(spark):
    events = [
        make_event(user_id=f"u{n}", ip_address=None, product_id=f"p{n}")
        for n in range(989)
    ]
    events += [make_event(user_id="edge", ip_address=None, product_id=None)] * 5
    events += [make_event(user_id="under", ip_address="", product_id=None)] * 4
    events += [make_event(user_id="other", ip_address="", product_id=None)] * 2
    actual = distributions.heavy_hitters(make_timed_events(spark, events), counters=4)
    assert rows(actual) == [("ip_address", "", 6), ("user_id", "edge", 5)]
