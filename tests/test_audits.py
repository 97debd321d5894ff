"""Tests for drift detection, adjusted KPIs and markdown lift."""

import pytest

from shoptrail.analytics.products import markdown_lift
from shoptrail.quality.drift import delivery_drift
from shoptrail.quality.impact import adjusted_kpis
from shoptrail.schemas import CATALOG_COLUMNS
from tests.support import day, make_event, make_dataframe, rows, make_timed_events


def test_detects_drift_when_device_type_disappears(spark):
    def make_delivery(offset: int, tablet_count: int) -> list[dict]:
        return [make_event(on=day(offset))] * 90 + [
            make_event(on=day(offset), device="tablet")
        ] * tablet_count

    drift_df = delivery_drift(
        make_timed_events(
            spark, make_delivery(0, 10) + make_delivery(1, 12) + make_delivery(2, 0)
        )
    )
    assert rows(drift_df.filter("drifted"), "run_date", "field") == [(day(2), "device")]


def test_adjusted_kpis_drop_duplicates_and_bots_but_keep_user_with_duplicates(spark):
    events = [make_event("purchase")] * 30 + [
        make_event(at=n, user_id="spider") for n in range(30)
    ]
    actual = rows(
        adjusted_kpis(make_timed_events(spark, events)),
        "metric",
        "reported",
        "adjusted",
    )
    assert {("active_users", 2, 1), ("purchases", 30, 1), ("revenue", 300, 10)} < set(
        actual
    )


def test_markdown_lift_is_not_confounded_by_product_mix(spark):
    def make_product_events(
        product: str, price: float, views: int, purchases: int
    ) -> list[dict]:
        event_types = ["page_view"] * views + ["purchase"] * purchases
        return [
            make_event(event_type, product_id=product, price=price)
            for event_type in event_types
        ]

    events = make_product_events("hit", 10.0, 10, 5) + make_product_events(
        "hit", 8.0, 100, 50
    )
    events += make_product_events("flop", 10.0, 100, 10) + make_product_events(
        "flop", 8.0, 10, 1
    )
    catalog_df = make_dataframe(
        spark, [("hit", "toys", 10.0), ("flop", "toys", 10.0)], CATALOG_COLUMNS
    )
    assert markdown_lift(
        make_timed_events(spark, events), catalog_df
    ).first().lift == pytest.approx(1)
