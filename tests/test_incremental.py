"""Test incremental table updates, including failure recovery and idempotent retries."""

import pytest

from shoptrail.plans.restate import EventDateTables
from shoptrail.plans.user_totals import UserTotals
from shoptrail.sources.deltas import DeltaTable
from shoptrail.sources.journal import Journal
from shoptrail.sources.partitioned import PartitionedTable
from tests.support import (
    DAY,
    bronze,
    list_data_files,
    day,
    make_event,
    fail_once,
    make_timestamp,
    rows,
)

FAILURE_POINTS = {
    "before it is noted": (Journal, "append", False),
    "before it is installed": (PartitionedTable, "overwrite", False),
    "after it is installed": (PartitionedTable, "overwrite", True),
}
DELTA_FAILURE_POINTS = {
    "before it is noted": (Journal, "append", False),
    "after it is noted": (Journal, "append", True),
    "before it is compacted": (DeltaTable, "compact", False),
}


def test_increment_writes_only_affected_users(spark, tmp_path):
    initial_events = [make_event(user_id=f"u{n}") for n in range(50)]
    events = bronze(spark, [*initial_events, make_event(on=day(1), user_id="u7")])
    totals = UserTotals(spark, str(tmp_path))
    totals.apply(events, [DAY])
    files_before = list_data_files(tmp_path)
    totals.apply(events, [day(1)])
    new_files = map(str, list_data_files(tmp_path) - files_before)
    assert files_before < list_data_files(tmp_path)
    assert rows(spark.read.parquet(*new_files), "user_id") == [("u7",)]
    assert rows(totals.read("u7"), "events") == [(2,)] and totals.read().count() == 50


@pytest.mark.parametrize(
    "owner, step, afterwards", DELTA_FAILURE_POINTS.values(), ids=DELTA_FAILURE_POINTS
)
def test_interrupted_increment_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, owner, step, afterwards
):
    events = bronze(
        spark, [make_event("purchase", on=day(n), device=f"d{n}") for n in range(3)]
    )
    path = str(tmp_path / "totals")
    UserTotals(spark, path).apply(events, [DAY])
    fail_once(monkeypatch, owner, step, afterwards=afterwards)
    with pytest.raises(OSError, match="simulated outage"):
        UserTotals(spark, path, max_deltas=0).apply(events, [day(1)])

    restarted = UserTotals(spark, path, max_deltas=1)
    restarted.apply(events, [DAY, day(1), day(2)])
    assert restarted.apply(events, [day(1)]) == []
    assert rows(restarted.read("ann")) == [
        ("ann", make_timestamp(), make_timestamp(on=day(2)), 3, 3, 30.0, "d2")
    ]


def test_increment_can_be_retried_without_reopening_table(spark, tmp_path, monkeypatch):
    events = bronze(spark, [make_event()])
    totals = UserTotals(spark, str(tmp_path / "totals"))
    fail_once(monkeypatch, Journal, "append")
    with pytest.raises(OSError, match="simulated outage"):
        totals.apply(events, [DAY])
    totals.apply(events, [DAY])
    assert rows(totals.read(), "user_id", "events") == [("ann", 1)]


def test_journal_rejects_concurrent_append(spark, tmp_path):
    first = Journal(spark, str(tmp_path))
    second = Journal(spark, str(tmp_path))
    first.append({"by": "first"})
    with pytest.raises(FileExistsError):
        second.append({"by": "second"})
    assert Journal(spark, str(tmp_path)).entries() == [{"by": "first"}]


def test_restatement_rewrites_only_affected_partitions(spark, tmp_path, monkeypatch):
    tables = EventDateTables(spark, str(tmp_path))
    initial = [
        make_event(on=day(-5)),
        make_event(on=day(-1)),
        make_event(on=day(-1), run_date=DAY, user_id="bob"),
    ]
    retracted = [make_event(on=day(-3), run_date=DAY), make_event(timestamp=None)]
    tables.take_in(bronze(spark, initial + retracted))
    unaffected_files = list_data_files(tmp_path, "/date=2026-06-14")

    invalid_event = make_event(on=day(-5), user_id=None)
    redelivery = bronze(
        spark, [make_event(), make_event(on=day(-1), run_date=DAY), invalid_event]
    )
    fail_once(monkeypatch, tables.daily_users, "overwrite")
    with pytest.raises(OSError, match="simulated outage"):
        tables.take_in(redelivery)
    for _ in range(2):
        tables.take_in(redelivery)
        restated = rows(tables.daily_users.read())
        assert restated == [(day(-5), 1, 1, 1), (day(-1), 1, 2, 2), (DAY, 1, 1, 1)]
    assert (
        unaffected_files
        and list_data_files(tmp_path, "/date=2026-06-14") == unaffected_files
    )
