"""Warehouse backed by Spark catalog tables, which other jobs and SQL tools can query by name."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import WAREHOUSE_TABLES, WarehouseTable, ddl
from shoptrail.session import overriding
from shoptrail.sources.partitioned import WRITE_SETTINGS
from shoptrail.sources.warehouse import (
    WritableWarehouse,
    conform_to_schema,
    filter_by_dates,
)


class CatalogWarehouse(WritableWarehouse):
    """Stores the three warehouse tables, partitioned by date, in an existing catalog database.

    ``provider`` is the table format. Partition overwrites are atomic if it is transactional.
    """

    def __init__(
        self, spark: SparkSession, database: str, provider: str = "parquet"
    ) -> None:
        super().__init__(spark)
        self.database = database
        self.provider = provider

    def _name(self, table: WarehouseTable) -> str:
        return f"{self.database}.{table.name}"

    def create_tables(self) -> None:
        for table in WAREHOUSE_TABLES:
            varchar_types = {
                name: f"varchar({limit})" for name, limit in table.max_lengths.items()
            }
            columns = ddl({**table.columns, **varchar_types})
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns})"
                f" USING {self.provider} PARTITIONED BY (date)",
                args={"name": self._name(table)},
            )

    def read(
        self, table: WarehouseTable, dates: Sequence[dt.date] | None = None
    ) -> DataFrame:
        return filter_by_dates(
            self.spark.table(self._name(table)).select(*table.columns), dates
        )

    def replace_dates(self, table: WarehouseTable, df: DataFrame) -> dict[dt.date, str]:
        target_columns = self.spark.table(self._name(table)).columns
        output_df = (
            conform_to_schema(df, table)
            .select(*target_columns)
            .hint("rebalance", "date")
        )
        settings = {
            **WRITE_SETTINGS,
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
        }
        with overriding(self.spark, settings):
            output_df.write.insertInto(self._name(table), overwrite=True)
        return {}
