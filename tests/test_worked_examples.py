"""Test boundary cases of exact queries against hand-computed results rather than reference SQL."""

import math

import pytest

from shoptrail import registry
from tests.support import (
    DAY,
    assert_same_rows,
    day,
    make_event,
    make_timestamp,
    write_tables,
)

MONDAY = day(-4)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name: str, expected: list[tuple], **tables) -> None:
        actual = registry.queries()[query_name](spark, write_tables(tmp_path, **tables))
        assert_same_rows(actual.collect(), expected)

    return assert_query_result


def test_rolling_active_users_uses_7_and_30_day_windows(check):
    offsets = {"a": 0, "b": 6, "c": 7, "d": 29, "e": 30}
    events = [
        make_event(on=day(offset), user_id=user) for user, offset in offsets.items()
    ] * 2
    expected = [
        (day(0), 1, 1, 1, 1.0),
        (day(6), 1, 2, 2, 1 / 2),
        (day(7), 1, 2, 3, 1 / 3),
        (day(29), 1, 1, 4, 1 / 4),
        (day(30), 1, 2, 4, 1 / 4),
    ]
    check("rolling_active_users", expected, bronze_events=events)


def test_cohort_weeks_end_on_sunday_and_allow_activity_gaps(check):
    events = [
        make_event(on=MONDAY, user_id="a"),
        make_event(on=day(17), user_id="a"),
        make_event(at=86_399.999, on=day(2), user_id="b"),
        make_event(on=day(3), user_id="b"),
        make_event(on=day(3), user_id="c"),
    ]
    expected = [
        (MONDAY, 0, 2, 2, 100.0),
        (MONDAY, 1, 1, 2, 50.0),
        (MONDAY, 3, 1, 2, 50.0),
        (day(3), 0, 1, 1, 100.0),
    ]
    check("weekly_cohort_retention", expected, bronze_events=events)


def test_buyers_with_equal_spend_in_cents_get_equal_monetary_scores(check):
    purchases = [
        ("a", 1, 0.1),
        ("a", 2, 0.2),
        ("b", 2, 0.3),
        ("c", 0, math.nan),
        ("d", 9, 5.0),
    ]
    events = [
        make_event("purchase", seconds, user_id=user, price=price)
        for user, seconds, price in purchases
    ]
    expected = [
        ("a", make_timestamp(2), 2, 0.3, 2, 4, 2),
        ("b", make_timestamp(2), 1, 0.3, 2, 1, 2),
        ("c", make_timestamp(0), 1, 0.0, 1, 1, 1),
        ("d", make_timestamp(9), 1, 5.0, 4, 1, 4),
    ]
    check(
        "buyer_rfm_scores",
        expected,
        bronze_events=[*events, make_event(user_id="only looks")],
    )


def test_price_periods_span_gaps_and_reverted_price_starts_new_period(check):
    observed_prices = [(0, 5.0), (0, 7.0), (3, 5.0), (4, 0.0), (4, math.nan)]
    observed_prices += [(5, 9.0), (5, 9.0), (5, 4.0), (6, 5.0)]
    expected = [
        ("kettle", day(0), day(5), 5.0, 2),
        ("kettle", day(5), day(6), 9.0, 1),
        ("kettle", day(6), None, 5.0, 1),
    ]
    events = [
        make_event(on=day(offset), price=price) for offset, price in observed_prices
    ]
    check("product_price_history", expected, bronze_events=events)


def test_abc_classes_end_exactly_at_cumulative_share_thresholds(check):
    revenues = [
        (0, "x", 50.0),
        (1, "x", 30.0),
        (0, "y", 15.0),
        (0, "a", 2.5),
        (0, "B", 2.5),
    ]
    expected = [
        ("x", 80.0, 1, 80.0, "A"),
        ("y", 15.0, 2, 95.0, "B"),
        ("B", 2.5, 3, 97.5, "C"),
        ("a", 2.5, 4, 100.0, "C"),
    ]
    sales = [
        (day(offset), product, "c", 1, revenue) for offset, product, revenue in revenues
    ]
    check("product_abc_classes", expected, wh_product_sales=sales)


def test_sales_at_exactly_twice_or_half_median_are_not_anomalies(check):
    latest_units = {"twice": 8, "more": 9, "half": 2, "none": 0}
    sales = [
        (day(2 * n), name, name, 2 + 4 * (n % 2), 1.0)
        for n in range(28)
        for name in latest_units
    ]
    sales += [
        (day(99), name, name, units, 1.0)
        for name, units in latest_units.items()
        if units
    ]
    sales.append((day(99), "new", "new", 1, 1.0))
    expected = [
        (day(99), "twice", 8, 4.0, "normal"),
        (day(99), "more", 9, 4.0, "high"),
        (day(99), "half", 2, 4.0, "normal"),
        (day(99), "none", 0, 4.0, "low"),
        (day(99), "new", 1, 0.0, "high"),
    ]
    check("category_sales_anomalies", expected, wh_product_sales=sales)


def test_sales_cube_distinguishes_totals_from_null_groups(check):
    purchase = make_event("purchase", category=None)
    events = [purchase, {**purchase, "device": None, "price": None}]
    groups = {
        0: (MONDAY, "unknown"),
        2: (MONDAY, None),
        4: (None, "unknown"),
        6: (None, None),
    }
    expected = [
        row
        for grouping_id, group in groups.items()
        for row in (
            (grouping_id, *group, "desktop", 1, 10.0, 1),
            (grouping_id, *group, None, 1, 0.0, 1),
            (grouping_id + 1, *group, None, 2, 10.0, 1),
        )
    ]
    check("sales_cube", expected, bronze_events=[*events, make_event("click")])


def test_redelivery_diff_compares_distinct_rows_only(check):
    unchanged = make_event(event_id="same", price=math.nan, device=None)
    reformatted = make_event(event_id="respelt")
    original = [
        unchanged,
        reformatted,
        make_event(event_id="gone"),
        make_event(event_id=None),
        make_event(on=day(1)),
    ]
    redelivered = [
        unchanged,
        unchanged,
        {**reformatted, "timestamp": "2026-06-19"},
        *[make_event(event_id="new")] * 2,
    ]
    expected = [
        (DAY, "respelt", "changed", 1, 1),
        (DAY, "gone", "removed", 1, 0),
        (DAY, "new", "added", 0, 2),
    ]
    check(
        "redelivery_diff",
        expected,
        bronze_events=original,
        bronze_redelivered=redelivered,
    )


def test_schema_drift_counts_only_top_level_keys_of_valid_json_objects(check):
    objects = [
        '{"price": null}',
        '{"pr\\u0069ce": 1, "Price": {"device": 1}}',
        "{}",
        "{}",
    ]
    non_objects = ['[{"a": 1}]', '{"b": 1', "7", ""]
    lines = [
        (line_number, DAY, text)
        for line_number, text in enumerate(objects + non_objects)
    ]
    expected = [(DAY, "price", 2, 50.0, True), (DAY, "Price", 1, 25.0, False)]
    check("bronze_schema_drift", expected, bronze_lines=lines)


def test_device_shares_count_only_page_views(check):
    views = [(DAY, "a", 3), (DAY, "A", 1), (DAY, "b", 0), (day(1), "a", 0)]
    expected = [(*row, share) for row, share in zip(views, [75.0, 25.0, 0.0, 0.0])]
    check(
        "device_share",
        expected,
        wh_funnel_metrics=[(*row, 9, 9, 9, 0.5) for row in views],
    )
