"""Bronze to silver to gold transforms. Each step batches its run dates in one set of Spark jobs."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoptrail.operators import cleaning
from shoptrail.operators.deliveries import partition_by_run_date
from shoptrail.operators.gold import gold_tables
from shoptrail.schemas import SALES, USERS, WarehouseTable
from shoptrail.session import map_concurrently
from shoptrail.sources.lake import Lake

log = logging.getLogger(__name__)


def build_silver(lake: Lake, days: Sequence[dt.date]) -> None:
    """Overwrite silver for the given days with cleaned bronze data. Fails if a day has no files.

    Silver uses the same partition layout as bronze, so no shuffle is needed.
    """
    lake.silver.replace(cleaning.to_silver(lake.records(days)), days, clustered=True)


def build_gold(lake: Lake, days: Sequence[dt.date]) -> list[dt.date]:
    """Rebuild the three gold tables from silver for the given days and return the days built.

    A day with empty silver keeps its existing gold, so a broken delivery cannot wipe valid metrics.
    A day with events but no purchases does have its previous sales cleared.
    """
    tables = gold_tables(cleaning.add_event_date(lake.silver.read(days)))

    def write_table(table: WarehouseTable) -> set[dt.date]:
        return lake.gold[table].overwrite(tables[table], days)

    unwritten_days = dict(
        zip(tables, map_concurrently(lake.spark, write_table, tables))
    )
    empty_days = unwritten_days[USERS]
    lake.gold[SALES].clear(
        filter(lake.gold[SALES].has, unwritten_days[SALES] - empty_days)
    )
    for day in sorted(empty_days):
        log.info("%s has no silver rows; its gold stays as it was", day)
    return [day for day in days if day not in empty_days]


def transform(lake: Lake, days: Sequence[dt.date]) -> None:
    """Build silver and gold from the bronze files for the given run dates."""
    build_silver(lake, days)
    build_gold(lake, days)


def transform_delivery(lake: Lake, bronze: DataFrame) -> None:
    """Build silver and gold from parsed bronze events, overwriting only their run dates."""
    partitioned, days = partition_by_run_date(bronze, lake.silver.folders.open_files)
    lake.silver.replace(cleaning.to_silver(partitioned), days, clustered=True)
    build_gold(lake, days)
