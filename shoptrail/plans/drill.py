"""Fault injection to verify that a backfill recovers from read errors."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from shoptrail.plans.backfill import RunLog, backfill
from shoptrail.plans.daily import RunOptions
from shoptrail.sources.lake import DailyTable, Lake
from shoptrail.sources.scratch import create_local_dataframe
from shoptrail.sources.warehouse import WritableWarehouse

DRILL_COLUMNS = {
    "run_date": "date",
    "check_attempts": "int",
    "first_status": "string",
    "redone": "boolean",
    "final_status": "string",
}


class ReadFault(NamedTuple):
    """A read failure in a ``bronze`` or ``silver`` partition for ``times`` checks (default: all)."""

    layer: str
    day: dt.date
    times: float = math.inf


class _FaultyTable(DailyTable):
    """Fails any read that includes a faulty day. Only single-day reads count towards ``times``."""

    def __init__(
        self, table: DailyTable, layer: str, faults: Iterable[ReadFault]
    ) -> None:
        folders = table.folders
        super().__init__(
            folders.spark, folders.path, table.columns, folders.file_format
        )
        self._failures_left = {
            fault.day: fault.times for fault in faults if fault.layer == layer
        }

    def read(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        days = self.days() if days is None else list(days)
        for day in filter(self._failures_left.get, days):
            self._failures_left[day] -= len(days) == 1
            raise OSError(f"drill: {self.path(day)} cannot be read")
        return super().read(days)


def fault_drill(
    roots: Mapping[str, str],
    warehouse: WritableWarehouse,
    faults: Sequence[ReadFault],
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Backfill a new lake with injected faults, restart without them, and summarize the run log."""
    spark = warehouse.spark
    lake = Lake(spark, **roots)
    faulty_lake = Lake(spark, **roots)
    faulty_lake.bronze_lines = _FaultyTable(lake.bronze_lines, "bronze", faults)
    faulty_lake.silver = _FaultyTable(lake.silver, "silver", faults)
    batch_size = max(1, len(lake.bronze.days()))

    def run_backfill(target_lake: Lake) -> RunLog:
        run_log = RunLog(spark, target_lake.run_log_path)
        backfill(
            target_lake,
            warehouse,
            run_log,
            dt.date.min,
            dt.date.max,
            options,
            batch_size,
        )
        return run_log

    first_log = run_backfill(faulty_lake)
    final_log = run_backfill(lake)
    rerun_days = {
        outcome.run_date for outcome in final_log.history()[len(first_log.history()) :]
    }
    final_outcomes = final_log.outcomes()
    rows = (
        (
            day,
            outcome.check_attempts,
            outcome.status,
            day in rerun_days,
            final_outcomes[day].status,
        )
        for day, outcome in first_log.outcomes().items()
    )
    return create_local_dataframe(spark, rows, DRILL_COLUMNS)
