"""The run log for daily runs, and restartable backfills over a date range."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans.daily import DayReport, RunOptions, RunStopped, run_days
from shoptrail.sources.journal import Journal
from shoptrail.sources.lake import Lake
from shoptrail.sources.scratch import create_local_dataframe
from shoptrail.sources.warehouse import WritableWarehouse

log = logging.getLogger(__name__)

TERMINAL_STATUSES = ("published", "rejected", "gate_failed")
DATES_PER_BATCH = 7

OUTCOME_COLUMNS = {
    "run_date": "date",
    "status": "string",
    "bronze_count": "bigint",
    "silver_count": "bigint",
    "check_attempts": "int",
}


class Outcome(NamedTuple):
    """The state of a run date: a terminal status, ``started`` or ``error``."""

    run_date: dt.date
    status: str
    bronze_count: int | None = None
    silver_count: int | None = None
    check_attempts: int | None = None


class BackfillResult(NamedTuple):
    """The result of a backfill. Truthy if it was not stopped and no date ended in error."""

    stopped: bool
    in_error: list[dt.date]

    def __bool__(self) -> bool:
        return not self.stopped and not self.in_error


class RunLog:
    """A persistent log of each run date's outcome."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._journal = Journal(spark, path)

    def record(self, outcomes: Iterable[Outcome]) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        self._journal.append(
            {"at": now, "outcomes": [outcome._asdict() for outcome in outcomes]}
        )

    def history(self) -> list[Outcome]:
        """Return all outcomes in the order they were recorded."""
        return [
            Outcome(**{**fields, "run_date": dt.date.fromisoformat(fields["run_date"])})
            for entry in self._journal.entries()
            for fields in entry["outcomes"]
        ]

    def outcomes(self) -> dict[dt.date, Outcome]:
        """Return the latest outcome for each run date, oldest date first."""
        return dict(
            sorted({outcome.run_date: outcome for outcome in self.history()}.items())
        )

    def report(self) -> DataFrame:
        return create_local_dataframe(
            self.spark, self.outcomes().values(), OUTCOME_COLUMNS
        )


def run_and_record(
    lake: Lake,
    warehouse: WritableWarehouse,
    run_log: RunLog,
    days: Sequence[dt.date],
    options: RunOptions = RunOptions(),
) -> list[DayReport]:
    """Run the daily pipeline for the given dates, recording the start and outcome of each."""
    run_log.record(Outcome(day, "started") for day in days)
    try:
        reports = run_days(lake, warehouse, days, options)
    except RunStopped:
        raise
    except Exception:
        run_log.record(Outcome(day, "error") for day in days)
        raise
    run_log.record(map(_outcome_from_report, reports))
    return reports


def _outcome_from_report(report: DayReport) -> Outcome:
    counts = report.gate.bronze_count, report.gate.silver_count
    return Outcome(report.run_date, report.status, *counts, report.attempts["gate"])


def undelivered(lake: Lake, start_date: dt.date, end_date: dt.date) -> list[dt.date]:
    """Return the dates from ``start_date`` to ``end_date`` inclusive that have no raw files."""
    days = (
        start_date + dt.timedelta(days=i)
        for i in range((end_date - start_date).days + 1)
    )
    return sorted(set(days) - set(lake.bronze.days()))


def backfill(
    lake: Lake,
    warehouse: WritableWarehouse,
    run_log: RunLog,
    start_date: dt.date,
    end_date: dt.date,
    options: RunOptions = RunOptions(),
    dates_per_step: int = DATES_PER_BATCH,
) -> BackfillResult:
    """Run each date in the inclusive range that has raw files and no terminal status in the log.

    Dates are processed in batches, so Spark runs a few large jobs and an interruption loses at most
    one batch. Every stage overwrites its output, so a partially processed date is safe to rerun.
    If a batch fails, its dates are retried individually so that one cannot block the others.
    Dates that end in error are listed in the result and retried by the next backfill.
    """

    def run_batch(days: Sequence[dt.date]) -> None:
        try:
            run_and_record(lake, warehouse, run_log, days, options)
        except RunStopped:
            raise
        except Exception:
            log.exception("the run of %s to %s failed", days[0], days[-1])
            if len(days) > 1:
                for day in days:
                    run_batch([day])

    finished = {
        day
        for day, outcome in run_log.outcomes().items()
        if outcome.status in TERMINAL_STATUSES
    }
    pending = [
        day
        for day in lake.bronze.days()
        if start_date <= day <= end_date and day not in finished
    ]
    stopped = False
    try:
        for offset in range(0, len(pending), dates_per_step):
            run_batch(pending[offset : offset + dates_per_step])
    except RunStopped:
        stopped = True
    outcomes = run_log.outcomes()
    error_days = [
        day for day in pending if day in outcomes and outcomes[day].status == "error"
    ]
    if error_days:
        log.error("left in error: %s", ", ".join(map(str, error_days)))
    return BackfillResult(stopped, error_days)
