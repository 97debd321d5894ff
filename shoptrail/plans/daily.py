"""The daily pipeline: silver, quality gate, gold and publish, with a report for each stage."""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans.gate import MIN_RETENTION_PCT, GateResult, check_retention
from shoptrail.plans.publish import TableLoad, publish
from shoptrail.plans.transform import build_gold, build_silver
from shoptrail.sources.lake import Lake
from shoptrail.sources.scratch import create_local_dataframe
from shoptrail.sources.warehouse import WritableWarehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")

STAGE_COLUMNS = {
    "run_date": "date",
    "stage_order": "int",
    "stage": "string",
    "outcome": "string",
    "attempts": "int",
    "detail": "string",
}


class RunStopped(Exception):
    """Raised when ``RunOptions.should_stop`` ends the run early."""


@dataclass(frozen=True)
class RunOptions:
    """The quality gate threshold, retry policy for stages and checks, and stop condition.

    ``should_stop`` is called before each stage with the stage's name and dates, for example to stay
    within a maintenance window.
    """

    min_retention_pct: float = MIN_RETENTION_PCT
    retries: int = 1
    retry_delay: dt.timedelta = dt.timedelta(minutes=2)
    should_stop: Callable[[str, Sequence[dt.date]], bool] | None = None


class StageOutcome(NamedTuple):
    """The outcome of a stage for one run date: ``succeeded``, ``failed`` or ``blocked``."""

    stage: str
    outcome: str
    attempts: int
    detail: str | None = None


@dataclass(frozen=True)
class DayReport:
    """The pipeline results for one run date."""

    gate: GateResult
    loads: Sequence[TableLoad]
    attempts: dict[str, int] = field(compare=False)

    @property
    def run_date(self) -> dt.date:
        return self.gate.run_date

    @property
    def status(self) -> str:
        if not self.gate.passed:
            return "error" if self.gate.unreadable else "gate_failed"
        return (
            "rejected"
            if any(load.status == "rejected" for load in self.loads)
            else "published"
        )

    @property
    def late_rows(self) -> int:
        """The number of gold rows not published because their date differs from the run date."""
        return sum(load.rows_off_date for load in self.loads)

    @property
    def stages(self) -> list[StageOutcome]:
        def make_outcome(stage: str, succeeded: bool, detail: str) -> StageOutcome:
            outcome = "succeeded" if succeeded else "failed"
            return StageOutcome(stage, outcome, self.attempts[stage], detail)

        silver_detail = (
            f"{self.gate.silver_count} rows from {self.gate.bronze_count} lines"
        )
        upstream = [
            make_outcome("silver", True, silver_detail),
            make_outcome("gate", self.gate.passed, self.gate.reason),
        ]
        if not self.gate.passed:
            return [
                *upstream,
                *(StageOutcome(name, "blocked", 0) for name in ("gold", "publish")),
            ]
        gold = make_outcome(
            "gold", True, f"{sum(load.gold_rows for load in self.loads)} rows"
        )
        if self.status == "rejected":
            return [
                *upstream,
                gold,
                make_outcome("publish", False, "a warehouse rule is broken"),
            ]
        return [
            *upstream,
            gold,
            make_outcome("publish", True, f"{self.late_rows} late rows left out"),
        ]


def run_days(
    lake: Lake,
    warehouse: WritableWarehouse,
    days: Sequence[dt.date],
    options: RunOptions = RunOptions(),
) -> list[DayReport]:
    """Run the pipeline for a batch of dates and return one report per date.

    The gate runs before gold, so bad input overwrites neither gold nor the warehouse. A failed
    check is retried, then reported rather than raised. If a date is unreadable in every check,
    only that date gets the ``error`` status. Other errors are raised once retries are exhausted.
    """
    attempts: dict[str, int] = {}

    def run_stage(name: str, stage_fn: Callable[[], Result]) -> Result:
        if options.should_stop and options.should_stop(name, days):
            raise RunStopped(f"stopped before stage {name}")
        while True:
            attempts[name] = attempts.get(name, 0) + 1
            try:
                return stage_fn()
            except Exception:
                if attempts[name] > options.retries:
                    raise
                log.exception(
                    "stage %s failed; trying again in %s", name, options.retry_delay
                )
                time.sleep(options.retry_delay.total_seconds())

    run_stage("silver", lambda: build_silver(lake, days))
    gate_results = run_stage(
        "gate", lambda: check_retention(lake, days, options.min_retention_pct)
    )
    gate_results, retry_counts = _retry_failed_checks(lake, gate_results, options)
    passed_days = [result.run_date for result in gate_results if result.passed]
    loads: list[TableLoad] = []
    if passed_days:
        run_stage("gold", lambda: build_gold(lake, passed_days))
        loads = run_stage("publish", lambda: publish(lake, warehouse, passed_days))
    reports = [
        DayReport(
            result,
            [load for load in loads if load.run_date == result.run_date],
            {**attempts, "gate": attempts["gate"] + retry_counts[result.run_date]},
        )
        for result in gate_results
    ]
    for report in reports:
        for outcome in report.stages:
            level = logging.WARNING if outcome.outcome == "failed" else logging.INFO
            log.log(
                level, "%s %s: %s after %d attempt(s): %s", report.run_date, *outcome
            )
    return reports


def _retry_failed_checks(
    lake: Lake, gate_results: Sequence[GateResult], options: RunOptions
) -> tuple[list[GateResult], Counter]:
    """Retry failed checks and count retries per date. A read error never replaces a prior result."""
    latest, retry_counts = {
        result.run_date: result for result in gate_results
    }, Counter()
    for _ in range(options.retries):
        failed_days = [day for day, result in latest.items() if not result.passed]
        if not failed_days:
            break
        days_str = ", ".join(map(str, failed_days))
        log.warning(
            "the check of %s failed; trying again in %s", days_str, options.retry_delay
        )
        time.sleep(options.retry_delay.total_seconds())
        retry_counts.update(failed_days)
        retry_results = check_retention(lake, failed_days, options.min_retention_pct)
        latest |= {
            result.run_date: result for result in retry_results if not result.unreadable
        }
    return list(latest.values()), retry_counts


def run_day(
    lake: Lake,
    warehouse: WritableWarehouse,
    day: dt.date,
    options: RunOptions = RunOptions(),
) -> DayReport:
    """Run one date end to end. Reruns are idempotent in every layer."""
    return run_days(lake, warehouse, [day], options)[0]


def stage_report(spark: SparkSession, reports: Sequence[DayReport]) -> DataFrame:
    """Return one row per run date and stage."""
    rows = (
        (report.run_date, order, *outcome)
        for report in reports
        for order, outcome in enumerate(report.stages, start=1)
    )
    return create_local_dataframe(spark, rows, STAGE_COLUMNS)
