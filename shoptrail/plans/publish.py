"""Publishing gold tables to the warehouse."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from shoptrail.operators.constraints import inspect_batches
from shoptrail.operators.frames import union_by_name
from shoptrail.plans.sales import load_dates
from shoptrail.schemas import WAREHOUSE_TABLES, WarehouseTable
from shoptrail.session import map_concurrently, run_concurrently
from shoptrail.sources.lake import Lake
from shoptrail.sources.scratch import create_local_dataframe
from shoptrail.sources.warehouse import Warehouse, WritableWarehouse

log = logging.getLogger(__name__)

LOAD_COLUMNS = {
    "run_date": "date",
    "table_name": "string",
    "status": "string",
    "gold_rows": "bigint",
    "rows_off_date": "bigint",
    "rows_deleted": "bigint",
    "rows_inserted": "bigint",
}


class TableLoad(NamedTuple):
    """The load result for one run date and table: ``loaded``, ``skipped`` or ``rejected``."""

    run_date: dt.date
    table_name: str
    status: str
    gold_rows: int
    rows_off_date: int
    rows_deleted: int = 0
    rows_inserted: int = 0


def publish(
    lake: Lake, warehouse: WritableWarehouse, days: Sequence[dt.date]
) -> list[TableLoad]:
    """Overwrite the given dates in the warehouse with the gold rows for the same run dates.

    All three tables are validated before any is written, and one invalid gold row rejects its run
    date for all of them. Only rows whose date equals the run date are loaded: the others come from
    late-arriving events and would overwrite a complete day with partial data. A table with no rows
    to load is skipped.
    """
    warehouse.create_tables()
    loads = _plan_loads(lake, warehouse, days)

    def load_table(table: WarehouseTable) -> None:
        accepted_days = [
            load.run_date
            for load in loads
            if load.table_name == table.name and load.status == "loaded"
        ]
        if accepted_days:
            gold_df = (
                lake.gold[table]
                .read(accepted_days)
                .filter(col("date") == col("run_date"))
            )
            rejected = load_dates(warehouse, table, gold_df)
            if rejected:
                raise ValueError(
                    f"{table.name} refused rows that passed every check: {rejected}"
                )

    map_concurrently(lake.spark, load_table, WAREHOUSE_TABLES)
    for load in loads:
        log.info("%s %s: %s, %d gold rows, %d of them dated another day", *load[:5])
    return loads


def load_report(warehouse: Warehouse, loads: Sequence[TableLoad]) -> DataFrame:
    """Return the loads as a DataFrame, with each table's current row count for the date."""
    row_counts = _count_warehouse_rows(
        warehouse, sorted({load.run_date for load in loads})
    )
    report = create_local_dataframe(warehouse.spark, loads, LOAD_COLUMNS)
    return report.join(row_counts, ["run_date", "table_name"], "left").select(
        *LOAD_COLUMNS, coalesce("rows", lit(0)).alias("rows_after")
    )


def _count_warehouse_rows(warehouse: Warehouse, days: Sequence[dt.date]) -> DataFrame:
    df = union_by_name(
        warehouse.read(table, days).select(
            col("date").alias("run_date"), lit(table.name).alias("table_name")
        )
        for table in WAREHOUSE_TABLES
    )
    return df.groupBy("run_date", "table_name").agg(count("*").alias("rows"))


def _plan_loads(
    lake: Lake, warehouse: Warehouse, days: Sequence[dt.date]
) -> list[TableLoad]:
    """Plan all loads from one summary row per run date and table."""
    batch_summaries = union_by_name(
        inspect_batches(gold.read(filter(gold.has, days)), table).withColumn(
            "table_name", lit(table.name)
        )
        for table, gold in lake.gold.items()
    )
    batches, warehouse_counts = run_concurrently(
        lake.spark,
        batch_summaries.collect,
        _count_warehouse_rows(warehouse, days).collect,
    )
    rejected_days = {batch.run_date for batch in batches if batch.refused}
    gold_counts = {
        (row.run_date, row.table_name): (row.rows, row.rows_off_date) for row in batches
    }
    existing_counts = {
        (row.run_date, row.table_name): row.rows for row in warehouse_counts
    }

    def plan_load(day: dt.date, name: str) -> TableLoad:
        gold_rows, rows_off_date = gold_counts.get((day, name), (0, 0))
        if day in rejected_days:
            return TableLoad(day, name, "rejected", gold_rows, rows_off_date)
        if gold_rows == rows_off_date:
            return TableLoad(day, name, "skipped", gold_rows, rows_off_date)
        rows_deleted = existing_counts.get((day, name), 0)
        return TableLoad(
            day,
            name,
            "loaded",
            gold_rows,
            rows_off_date,
            rows_deleted,
            gold_rows - rows_off_date,
        )

    return [plan_load(day, table.name) for day in days for table in WAREHOUSE_TABLES]
