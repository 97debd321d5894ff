"""Warehouse status checks that tolerate unreadable tables."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from shoptrail.schemas import USERS, WAREHOUSE_TABLES, WarehouseTable
from shoptrail.session import map_concurrently
from shoptrail.sources.scratch import create_local_dataframe
from shoptrail.sources.warehouse import Warehouse

PREVIEW_ROWS = 5
READ_ERRORS = (PySparkException, Py4JJavaError, OSError)
STATUS_COLUMNS = {"table_name": "string", "row_count": "bigint", "error": "string"}


def table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, or an error message if it cannot be read."""

    def count_rows(table: WarehouseTable) -> tuple:
        try:
            return table.name, warehouse.read(table).count(), None
        except READ_ERRORS as error:
            cause = error.java_exception if isinstance(error, Py4JJavaError) else error
            return (
                table.name,
                None,
                str(cause).partition("\n")[0] or type(error).__name__,
            )

    row_counts = map_concurrently(warehouse.spark, count_rows, WAREHOUSE_TABLES)
    return create_local_dataframe(warehouse.spark, row_counts, STATUS_COLUMNS)


def preview_users(warehouse: Warehouse, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the earliest rows of the daily users table, or an empty DataFrame on a read error."""
    try:
        rows = warehouse.read(USERS).orderBy("date").take(limit)
    except READ_ERRORS:
        rows = []
    return create_local_dataframe(warehouse.spark, rows, USERS.columns)
