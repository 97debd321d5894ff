import hashlib
import math

import pytest

from shoptrail.operators import cleaning
from shoptrail.plans.queries import daily_active_users
from tests.support import (
    DAY,
    bronze,
    day,
    make_event,
    make_timestamp,
    rows,
    write_tables,
)

TIMESTAMP_CASES = {
    "2026-06-19T07:41:09.250Z": make_timestamp(27_669.25),
    "2026-06-19T07:41:09.000001": make_timestamp(27_669.000001),
    "2026-06-19 07:41:09": make_timestamp(27_669),
    "2026-06-19 07:41": make_timestamp(27_660),
    "2026-06-19T05:30:00+05:30": make_timestamp(0),
    "2026-06-19T23:30:00-05:00": make_timestamp(16_200, day(1)),
    "2026-06-19": make_timestamp(0),
    "2026-02-30T00:00:00Z": None,
    "2026-06-19T24:00:00Z": None,
    "19.06.2026 07:41": None,
    "1781627179000": None,
    "86400": None,
    "07:41:09": None,
    "now": None,
    "": None,
}


def test_timestamps_are_parsed_as_utc_or_null(spark):
    events = [make_event(event_id=text, timestamp=text) for text in TIMESTAMP_CASES]
    parsed_df = cleaning.parse_timestamp(bronze(spark, events))
    assert dict(rows(parsed_df, "event_id", "timestamp")) == TIMESTAMP_CASES


def test_dates_are_independent_of_session_time_zone(spark, tmp_path):
    data_dir = write_tables(tmp_path, bronze_events=[make_event(at=86_399)])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert rows(daily_active_users(spark, data_dir)) == [(DAY, 1, 1)]


def test_drops_only_records_with_null_ids(spark):
    ids = [("e", "u"), ("e", "u"), ("", ""), (None, "u"), ("e", None)]
    events = [make_event(None, event_id=e, user_id=u, timestamp=None) for e, u in ids]
    silver_df = cleaning.to_silver(bronze(spark, events))
    assert rows(silver_df, "event_id", "user_id") == [("", ""), ("e", "u"), ("e", "u")]


@pytest.mark.parametrize("price, cleaned", [(None, 0.0), (math.nan, 0.0), (-1.5, -1.5)])
def test_fills_defaults_for_product_category_and_price_only(spark, price, cleaned):
    raw_event = make_event(
        None, product_id=None, category=None, price=price, device=None
    )
    silver_df = cleaning.to_silver(bronze(spark, [raw_event]))
    actual = rows(silver_df, "event_type", "product_id", "category", "price", "device")
    assert actual == [(None, "unknown", "unknown", cleaned, None)]


@pytest.mark.parametrize(
    "fields, hour, hashed",
    [
        ({"at": 86_399}, 23, "ann-192.0.2.1-2026-06-19"),
        ({"ip_address": None, "user_id": "zo\u00eb"}, 0, "zo\u00eb-2026-06-19"),
        ({"timestamp": "soon"}, None, "ann-192.0.2.1"),
    ],
)
def test_derives_hour_and_session_id(spark, fields, hour, hashed):
    silver_df = cleaning.to_silver(bronze(spark, [make_event(**fields)]))
    session_id = hashlib.sha256(hashed.encode()).hexdigest()
    assert rows(silver_df, "hour", "session_id") == [(hour, session_id)]
