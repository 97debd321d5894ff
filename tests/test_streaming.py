"""Test streaming job output and state across micro-batches, failures and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from shoptrail.streaming import behaviour, ingest, metrics
from shoptrail.streaming.job import AppendJob, LateDataError
from tests.support import (
    DAY,
    day,
    write_raw_file,
    make_event,
    make_timestamp,
    line,
    rows,
)

STATEFUL_JOBS = {
    "stream_drop_resent_events": ingest.EventDeduplicator,
    "stream_daily_active_users": metrics.DailyActiveUsers,
    "stream_hourly_funnel": metrics.HourlyFunnel,
    "stream_trending_products": metrics.TrendingProducts,
    "stream_inactivity_sessions": behaviour.Visits,
    "stream_abandoned_carts": behaviour.AbandonedCarts,
}
EVENT_JOBS = {**STATEFUL_JOBS, "stream_sales_upsert": metrics.ProductSales}


@pytest.fixture
def feed(spark, lake, tmp_path):
    """Return a helper that writes a day's events and processes them with a new job instance."""

    def write_and_process(job_class, run_date, events):
        write_raw_file(lake, run_date, events)
        job = job_class(spark, str(tmp_path / "job"), state_partitions=2)
        job.catch_up(job.arrivals(lake))
        return job

    return write_and_process


@pytest.mark.parametrize("kind", STATEFUL_JOBS.values())
def test_state_size_stays_bounded_over_time(feed, kind):
    state_sizes = []
    for offset in (0, 10, 20):
        events = [
            make_event(event_type, on=day(offset))
            for event_type in ("page_view", "add_to_cart")
        ]
        job = feed(kind, day(offset), events)
        state_sizes.append(job.state(job.last_batch()).count())
    assert 0 < state_sizes[2] == state_sizes[1]


def test_far_future_timestamp_does_not_drop_valid_events(feed):
    feed(
        metrics.DailyActiveUsers,
        DAY,
        [make_event(), make_event(on=day(365), user_id="ahead")],
    )
    feed(metrics.DailyActiveUsers, day(1), [make_event(at=86_399, on=day(1))])
    late_events = [
        make_event(),
        make_event(user_id="bob"),
        make_event(at=86_399, on=day(-1), user_id="too late"),
    ]
    job = feed(metrics.DailyActiveUsers, day(2), late_events)
    assert rows(job.read()) == [(DAY, 2, 3), (day(1), 1, 1)]


def test_late_event_merges_two_sessions(feed):
    spaced_events = [
        make_event(at=0),
        make_event("purchase", at=3_600),
        make_event(at=5_400.001),
    ]
    job = feed(behaviour.Visits, DAY, spaced_events)
    assert job.read().count() == 3 and job.written().isEmpty()
    feed(behaviour.Visits, day(2), [make_event(at=1_800)])
    job = feed(behaviour.Visits, day(5), [make_event(on=day(5))])
    last_ts = make_timestamp(5_400.001)
    assert rows(job.written()) == [
        ("ann", make_timestamp(), make_timestamp(3_600), 3, 1),
        ("ann", last_ts, last_ts, 1, 0),
    ]


def test_session_in_both_sink_and_state_is_read_once(feed, monkeypatch):
    job = feed(behaviour.Visits, DAY, [make_event()])
    original_append = AppendJob.append

    def fail_after_nonempty_write(self, visits, batch_id):
        original_append(self, visits, batch_id)
        if not self.written(batch_id).isEmpty():
            raise OSError("simulated outage")

    monkeypatch.setattr(AppendJob, "append", fail_after_nonempty_write)
    with pytest.raises(StreamingQueryException, match="simulated outage"):
        feed(behaviour.Visits, day(5), [make_event(on=day(5))])
    assert rows(job.read(), "started_at") == [
        (make_timestamp(),),
        (make_timestamp(on=day(5)),),
    ]


def test_purchases_match_carts_regardless_of_arrival_order(feed):
    carts = [
        make_event("add_to_cart", at=100, product_id=name)
        for name in ("just in time", "too late")
    ]
    feed(
        behaviour.AbandonedCarts,
        DAY,
        [*carts, make_event("purchase", at=500, product_id="early")],
    )
    feed(
        behaviour.AbandonedCarts,
        day(2),
        [make_event("add_to_cart", at=500, product_id="early")],
    )
    purchases = [
        make_event("purchase", at=100, on=day(1), product_id="just in time"),
        make_event("purchase", at=100.001, on=day(1), product_id="too late"),
    ]
    feed(behaviour.AbandonedCarts, day(3), purchases)
    job = feed(behaviour.AbandonedCarts, day(9), [make_event("purchase", on=day(9))])
    assert (
        rows(job.written())
        == rows(job.read())
        == [("ann", "too late", make_timestamp(100))]
    )


def test_retention_monitor_updates_run_date_as_files_arrive(spark, lake, tmp_path):
    job = ingest.RetentionMonitor(spark, str(tmp_path / "job"))
    folder = tmp_path / lake.bronze.path(DAY)

    def ingest_file(name: str, lines: list[str]) -> list[tuple]:
        folder.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
        (tmp_path / name).rename(folder / name)
        query.processAllAvailable()
        return rows(job.read())

    query = job.start(job.arrivals(lake))
    try:
        assert ingest_file("first.json", ["", line(make_event())]) == [
            (DAY, 2, 1, 1, 50.0, True)
        ]
        assert ingest_file("second.json", [line(make_event())] * 18) == [
            (DAY, 20, 19, 1, 95.0, False)
        ]
    finally:
        query.stop()


@pytest.mark.parametrize("kind", [metrics.HourlyFunnel, behaviour.Visits])
def test_late_data_error_persists_across_restarts(feed, kind):
    feed(kind, day(9), [make_event(on=day(9))])
    feed(kind, day(10), [make_event(on=day(10))])
    for run_date in (DAY, day(11)):
        with pytest.raises(LateDataError, match="before its watermark"):
            feed(kind, run_date, [make_event(on=run_date)])


def test_finish_flushes_pending_carts_idempotently_and_stream_can_resume(spark, feed):
    def read_stored_products(job) -> list[tuple]:
        return rows(spark.read.parquet(job.table_path), "product_id")

    carts = [make_event("add_to_cart", product_id=name) for name in ("kettle", "pan")]
    job = feed(behaviour.AbandonedCarts, DAY, carts)
    for _ in range(2):
        job.finish()
        assert read_stored_products(job) == [("kettle",), ("pan",)]
    feed(behaviour.AbandonedCarts, day(1), [make_event("purchase", at=5)]).finish()
    assert read_stored_products(job) == [("pan",)]
