"""The warehouse: three tables keyed by event date and loaded by overwriting individual dates."""

from __future__ import annotations

import datetime as dt
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.schemas import WAREHOUSE_TABLES, WarehouseTable, ddl
from shoptrail.session import map_concurrently, apply_required_settings
from shoptrail.sources import files
from shoptrail.sources.partitioned import PartitionedTable

SCHEMA_FILE = "_schema.ddl"


def conform_to_schema(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Select, order and cast columns to match the table schema. This narrows counts to 32 bits."""
    return df.select(*(col(name).cast(dtype) for name, dtype in table.columns.items()))


def filter_by_dates(df: DataFrame, dates: Sequence[dt.date] | None) -> DataFrame:
    """Filter to the given dates with a predicate that can be pushed down. ``None`` keeps all rows."""
    return df if dates is None else df.filter(col("date").isin(list(dates)))


class Warehouse(ABC):
    """Read-only warehouse interface used by reports."""

    def __init__(self, spark: SparkSession) -> None:
        apply_required_settings(spark)
        self.spark = spark

    @abstractmethod
    def read(
        self, table: WarehouseTable, dates: Sequence[dt.date] | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered to the given dates."""

    def query(
        self, sql: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a Spark SQL query on the warehouse, binding ``parameters`` to ``:name`` markers.

        Only tables named in the query are read, and the session's existing views are unaffected.
        """
        tokens = set(re.findall(r"\w+", sql.lower()))
        dfs = {
            table.name: self.read(table)
            for table in WAREHOUSE_TABLES
            if table.name in tokens
        }
        if dfs:
            ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in dfs)
            escaped_sql = sql.rstrip().rstrip(";").replace("{", "{{").replace("}", "}}")
            sql = f"WITH {ctes} ({escaped_sql}\n)"
        return self.spark.sql(sql, args=dict(parameters or {}), **dfs)


class WritableWarehouse(Warehouse):
    """Writable warehouse interface used by load jobs."""

    @abstractmethod
    def create_tables(self) -> None:
        """Create any warehouse tables that do not exist yet."""

    @abstractmethod
    def replace_dates(self, table: WarehouseTable, df: DataFrame) -> dict[dt.date, str]:
        """Overwrite the table's rows for every date present in ``df``.

        Returns a mapping of rejected dates to rejection reasons. Those dates are left unchanged.
        """

    def copy_from(
        self, source: Warehouse, tables: Sequence[WarehouseTable] = WAREHOUSE_TABLES
    ) -> None:
        """Copy all dates from another warehouse's tables, e.g. to create a working copy."""

        def copy_table(table: WarehouseTable) -> None:
            rejected_dates = self.replace_dates(table, source.read(table))
            if rejected_dates:
                raise ValueError(f"{table.name} refused some dates: {rejected_dates}")

        self.create_tables()
        map_concurrently(self.spark, copy_table, tables)


class ParquetWarehouse(WritableWarehouse):
    """A warehouse of Parquet tables partitioned by date.

    Parquet enforces no constraints, so load jobs validate their rows first. Overwriting a date is
    idempotent but not transactional: rerun an interrupted load to recover.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark)
        self._tables = {
            table: PartitionedTable(
                spark, files.join(root, table.name), table.columns, ["date"]
            )
            for table in WAREHOUSE_TABLES
        }

    def path(self, table: WarehouseTable) -> str:
        return self._tables[table].path

    def create_tables(self) -> None:
        for table, dataset in self._tables.items():
            if not dataset.folder.exists(SCHEMA_FILE):
                dataset.folder.add_text(SCHEMA_FILE, ddl(table.columns))
            elif dataset.folder.read_text(SCHEMA_FILE) != ddl(table.columns):
                raise ValueError(f"{dataset.path} holds a table with other columns")

    def read(
        self, table: WarehouseTable, dates: Sequence[dt.date] | None = None
    ) -> DataFrame:
        dataset = self._tables[table]
        if not dataset.folder.exists():
            raise FileNotFoundError(f"the warehouse has no table at {dataset.path}")
        return dataset.read(
            None if dates is None else dataset.existing(map(dataset.partition, dates))
        )

    def replace_dates(self, table: WarehouseTable, df: DataFrame) -> dict[dt.date, str]:
        self._tables[table].overwrite(conform_to_schema(df, table))
        return {}
