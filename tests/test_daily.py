"""Tests for the daily run and backfill, covering failed quality checks, errors and restarts."""

import datetime as dt
from pathlib import Path

import pytest

from shoptrail.plans import daily
from shoptrail.plans.backfill import RunLog, backfill
from shoptrail.schemas import USERS
from shoptrail.sources import files
from shoptrail.sources.lake import Lake
from tests.days import (
    DIRTY_DAY,
    PAST_MIDNIGHT,
    SOCKS_WITHOUT_CATEGORY,
    clean_day,
    clean_gold,
)
from tests.support import (
    DAY,
    list_data_files,
    day,
    write_raw_file,
    fail_once,
    gold_rows,
    rows,
    read_warehouse_rows,
)

NO_RETRY_DELAY = daily.RunOptions(retry_delay=dt.timedelta(0))
NO_RETRY = daily.RunOptions(retries=0)


def get_run_statuses(spark, lake) -> list[str]:
    return [
        outcome.status
        for outcome in RunLog(spark, lake.run_log_path).outcomes().values()
    ]


def test_daily_run_is_idempotent(spark, lake, warehouse):
    write_raw_file(lake, DAY, [*clean_day(), PAST_MIDNIGHT])
    first, second = (daily.run_day(lake, warehouse, DAY, NO_RETRY) for _ in range(2))
    assert first.stages == second.stages and (second.status, second.late_rows) == (
        "published",
        2,
    )
    assert (
        read_warehouse_rows(warehouse) == clean_gold()
        and lake.silver.read().count() == 10
    )
    assert [row[2:] for row in rows(daily.stage_report(spark, [second]))] == [
        ("silver", "succeeded", 1, "10 rows from 10 lines"),
        ("gate", "succeeded", 1, "ok"),
        ("gold", "succeeded", 1, "9 rows"),
        ("publish", "succeeded", 1, "2 late rows left out"),
    ]


def test_failed_quality_gate_leaves_gold_and_warehouse_unchanged(lake, warehouse):
    for lines in (clean_day(), DIRTY_DAY):
        write_raw_file(lake, DAY, lines)
        report = daily.run_day(lake, warehouse, DAY, NO_RETRY)
    outcomes = [stage.outcome for stage in report.stages]
    assert outcomes == ["succeeded", "failed", "blocked", "blocked"]
    assert gold_rows(lake) == read_warehouse_rows(warehouse) == clean_gold()


def test_stage_is_retried_after_partial_failure(lake, warehouse, monkeypatch):
    write_raw_file(lake, DAY, clean_day())
    fail_once(monkeypatch, warehouse, "replace_dates")
    report = daily.run_day(lake, warehouse, DAY, NO_RETRY_DELAY)
    assert [stage.attempts for stage in report.stages] == [1, 1, 1, 2]
    assert read_warehouse_rows(warehouse) == clean_gold()


def test_run_fails_when_retries_are_exhausted(lake, warehouse, monkeypatch):
    write_raw_file(lake, DAY, clean_day())
    for _ in range(2):
        fail_once(monkeypatch, daily, "build_gold")
    with pytest.raises(OSError, match="simulated outage"):
        daily.run_day(lake, warehouse, DAY, NO_RETRY_DELAY)
    assert read_warehouse_rows(warehouse) == [[], [], []]


def test_restart_skips_completed_dates_and_reprocesses_incomplete_ones(
    spark, lake, warehouse, tmp_path
):
    deliveries = [
        clean_day(),
        DIRTY_DAY,
        [*clean_day(), SOCKS_WITHOUT_CATEGORY],
        clean_day(day(3)),
    ]
    for offset, lines in [*enumerate(deliveries), (9, clean_day(day(9)))]:
        write_raw_file(lake, day(offset), lines)

    def run_backfill(should_stop=None) -> bool:
        run_log = RunLog(spark, lake.run_log_path)
        options = daily.RunOptions(retries=0, should_stop=should_stop)
        return backfill(
            lake, warehouse, run_log, day(-5), day(5), options, dates_per_step=2
        )

    assert not run_backfill(
        should_stop=lambda stage, days: stage == "publish" and day(3) in days
    )
    assert get_run_statuses(spark, lake) == [
        "published",
        "gate_failed",
        "started",
        "started",
    ]
    completed_files = list_data_files(tmp_path, "day=19")
    incomplete_files = list_data_files(tmp_path, "day=22")

    assert run_backfill()
    assert get_run_statuses(spark, lake) == [
        "published",
        "gate_failed",
        "rejected",
        "published",
    ]
    assert completed_files == list_data_files(tmp_path, "day=19")
    assert incomplete_files and not incomplete_files & list_data_files(
        tmp_path, "day=22"
    )
    assert rows(warehouse.read(USERS)) == [(DAY, 3, 9), (day(3), 3, 9)]


def test_unreadable_partition_does_not_block_other_dates(spark, lake, warehouse):
    for offset in range(2):
        write_raw_file(lake, day(offset), clean_day(day(offset)))
    # This file is corrupted on purpose.
    Path(lake.bronze.path(DAY), "more.json.gz").write_text("this is not gzip")

    result = backfill(
        lake, warehouse, RunLog(spark, lake.run_log_path), DAY, day(1), NO_RETRY
    )
    assert not result and result == (False, [DAY])
    assert get_run_statuses(spark, lake) == ["error", "published"]


def test_quality_gate_retries_transient_read_error(lake, warehouse, monkeypatch):
    write_raw_file(lake, DAY, clean_day())
    fail_once(monkeypatch, lake.bronze_lines, "read")
    report = daily.run_day(lake, warehouse, DAY, NO_RETRY_DELAY)
    assert (report.status, report.attempts["gate"]) == ("published", 2)


def test_restart_reprocesses_date_after_persistent_read_error(
    spark, lake, warehouse, monkeypatch
):
    write_raw_file(lake, DAY, clean_day())
    for _ in range(2):
        fail_once(monkeypatch, lake.silver, "read")
    for status, expected_rows in [("error", [[], [], []]), ("published", clean_gold())]:
        backfill(
            lake, warehouse, RunLog(spark, lake.run_log_path), DAY, DAY, NO_RETRY_DELAY
        )
        assert (
            get_run_statuses(spark, lake) == [status]
            and read_warehouse_rows(warehouse) == expected_rows
        )


def test_scheme_only_lake_uri_uses_three_buckets(spark, monkeypatch):
    opened_uris = []
    monkeypatch.setattr(files, "Folder", lambda spark, uri: opened_uris.append(uri))
    lake = Lake(spark, "s3a://")
    paths = [*opened_uris, lake.run_log_path, lake.rewrites_path]
    assert {path.split("/")[2] for path in paths} == {"bronze", "silver", "gold"}
