"""Readers for the shop's input tables, stored in a directory as one ``<name>.parquet`` per table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import cleaning
from shoptrail.schemas import (
    CATALOG_COLUMNS,
    DELIVERY_COLUMNS,
    ERASURE_COLUMNS,
    LINE_COLUMNS,
    Columns,
    WarehouseTable,
    ddl,
)
from shoptrail.session import apply_required_settings
from shoptrail.sources import files
from shoptrail.sources.warehouse import Warehouse, filter_by_dates


def _read(spark: SparkSession, data_dir: str, name: str, columns: Columns) -> DataFrame:
    return spark.read.schema(ddl(columns)).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


class WarehouseExport(Warehouse):
    """A read-only copy of the warehouse, with each table stored as ``wh_<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark)
        self.data_dir = data_dir

    def read(
        self, table: WarehouseTable, dates: Sequence[dt.date] | None = None
    ) -> DataFrame:
        df = _read(self.spark, self.data_dir, f"wh_{table.name}", table.columns)
        return filter_by_dates(df, dates)


class ShopTables:
    """Reads the input tables with explicit schemas to avoid schema inference."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        apply_required_settings(spark)
        self.spark = spark
        self.data_dir = str(data_dir)

    def bronze_events(self) -> DataFrame:
        """Read the raw events from the initial deliveries, each with its ingestion run date."""
        return _read(self.spark, self.data_dir, "bronze_events", DELIVERY_COLUMNS)

    def bronze_redelivered(self) -> DataFrame:
        """Read the full redeliveries, which exist for only some run dates."""
        return _read(self.spark, self.data_dir, "bronze_redelivered", DELIVERY_COLUMNS)

    def bronze_lines(self) -> DataFrame:
        """Read the unparsed lines of the daily JSON files."""
        return _read(self.spark, self.data_dir, "bronze_lines", LINE_COLUMNS)

    def catalog(self) -> DataFrame:
        """Read the product catalog, with each product's category and list price."""
        return _read(self.spark, self.data_dir, "product_catalog", CATALOG_COLUMNS)

    def erasure_requests(self) -> DataFrame:
        """Read the data erasure requests. User IDs are as entered, without normalization."""
        return _read(self.spark, self.data_dir, "erasure_requests", ERASURE_COLUMNS)

    def warehouse(self) -> Warehouse:
        return WarehouseExport(self.spark, self.data_dir)

    def events(self) -> DataFrame:
        """Return events from the initial deliveries, with or without a parseable timestamp."""
        return cleaning.identified_events(self.bronze_events())

    def timed_events(self) -> DataFrame:
        """Return events from the initial deliveries that have a parseable timestamp."""
        return cleaning.timed_events(self.bronze_events())
