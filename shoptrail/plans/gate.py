"""The quality gate: a day is published only if bronze-to-silver retention meets the threshold."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import map_concurrently
from shoptrail.sources.lake import DailyTable, Lake
from shoptrail.sources.scratch import create_local_dataframe

log = logging.getLogger(__name__)

MIN_RETENTION_PCT = 95.0

REPORT_COLUMNS = {
    "run_date": "date",
    "bronze_count": "bigint",
    "silver_count": "bigint",
    "match_pct": "double",
    "passed": "boolean",
    "reason": "string",
}


class GateResult(NamedTuple):
    """The gate result for one run date. The count is ``None`` for a missing or unreadable layer."""

    run_date: dt.date
    bronze_count: int | None
    silver_count: int | None
    match_pct: float | None
    passed: bool
    reason: str

    @property
    def unreadable(self) -> bool:
        """Whether a read error prevented the check from being evaluated."""
        return self.reason.startswith("unreadable")


class _Count(NamedTuple):
    rows: int | None = None
    problem: str | None = None


def is_below_threshold(silver_count, bronze_count, min_pct: float = MIN_RETENTION_PCT):
    """Return whether retention is below ``min_pct``. Accepts numbers or columns.

    The comparison avoids division, so retention exactly at the threshold always passes.
    """
    return silver_count * 100 < bronze_count * min_pct


def check_retention(
    lake: Lake, days: Sequence[dt.date], min_pct: float = MIN_RETENTION_PCT
) -> list[GateResult]:
    """Compare each day's bronze and silver counts, including blank and malformed bronze lines."""
    layers = [lake.bronze_lines, lake.silver]
    bronze, silver = map_concurrently(
        lake.spark, lambda layer: _count_days(layer, days), layers
    )
    return [_evaluate_gate(day, bronze[day], silver[day], min_pct) for day in days]


def retention_report(spark: SparkSession, results: Iterable[GateResult]) -> DataFrame:
    return create_local_dataframe(spark, results, REPORT_COLUMNS)


def _count_days(layer: DailyTable, days: Sequence[dt.date]) -> dict[dt.date, _Count]:
    counts = dict.fromkeys(days, _Count(problem="missing"))
    return counts | _count_present_days(layer, list(filter(layer.has, days)))


def _count_present_days(
    layer: DailyTable, days: Sequence[dt.date]
) -> dict[dt.date, _Count]:
    """Count rows per day in one job. On failure, bisect the days to isolate the unreadable ones."""
    try:
        row_counts = dict(layer.read(days).groupBy("run_date").count().collect())
        return {day: _Count(row_counts.get(day, 0)) for day in days}
    except (PySparkException, Py4JJavaError, OSError) as error:
        if len(days) > 1:
            mid = len(days) // 2
            return _count_present_days(layer, days[:mid]) | _count_present_days(
                layer, days[mid:]
            )
        log.warning("cannot read %s: %s", ", ".join(map(layer.path, days)), error)
        return dict.fromkeys(days, _Count(problem="unreadable"))


def _evaluate_gate(
    day: dt.date, bronze: _Count, silver: _Count, min_pct: float
) -> GateResult:
    if bronze.problem:
        reason = f"{bronze.problem}_bronze"
    elif silver.problem:
        reason = f"{silver.problem}_silver"
    elif not bronze.rows:
        reason = "empty_bronze"
    elif not silver.rows:
        reason = "empty_silver"
    else:
        reason = (
            "below_threshold"
            if is_below_threshold(silver.rows, bronze.rows, min_pct)
            else "ok"
        )
    match_pct = (
        100 * silver.rows / bronze.rows if bronze.rows and not silver.problem else None
    )
    return GateResult(day, bronze.rows, silver.rows, match_pct, reason == "ok", reason)
