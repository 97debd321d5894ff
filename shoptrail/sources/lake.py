"""Data lake with raw (bronze), cleaned (silver) and aggregated (gold) layers, stored by run date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.clock import date_partition_columns, run_date_from_partition
from shoptrail.operators.cleaning import nullify_non_finite_prices
from shoptrail.operators.deliveries import partition_by_run_date
from shoptrail.schemas import (
    DAY_FOLDER_COLUMNS,
    EVENT_COLUMNS,
    SILVER_COLUMNS,
    WAREHOUSE_TABLES,
    Columns,
    ddl,
)
from shoptrail.session import apply_required_settings
from shoptrail.sources import files
from shoptrail.sources.partitioned import PartitionedTable

QUARANTINE_COLUMNS = {
    "line_id": "bigint",
    "reason": "string",
    "line": "string",
    "file": "string",
}

# A file's modification time is unrelated to its run date, so streams must not skip old files.
ANY_FILE_AGE = "36500d"


def _parse_partition_date(partition: str) -> dt.date:
    return dt.date(
        *(int(segment.partition("=")[2]) for segment in partition.split("/"))
    )


class DailyTable:
    """A lake dataset partitioned into zero-padded ``year=/month=/day=`` directories.

    Input and output DataFrames represent the partition as a ``run_date`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        file_format: str = "parquet",
    ) -> None:
        self.columns = columns
        self.folders = PartitionedTable(
            spark,
            path,
            {**columns, **DAY_FOLDER_COLUMNS},
            list(DAY_FOLDER_COLUMNS),
            file_format,
        )

    def _partition(self, day: dt.date) -> str:
        return self.folders.partition(*day.isoformat().split("-"))

    def path(self, day: dt.date) -> str:
        return files.join(self.folders.path, self._partition(day))

    def has(self, day: dt.date) -> bool:
        return self.folders.folder.exists(self._partition(day))

    def days(self) -> list[dt.date]:
        """Return the run dates that have a partition directory, in ascending order."""
        return sorted(map(_parse_partition_date, self.folders.partitions()))

    def read(self, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Read the given run dates (default: all). Raises if a requested partition is missing."""
        partitions = None if days is None else map(self._partition, days)
        return self._with_run_date(self.folders.read(partitions))

    def arrivals(self, days: Sequence[dt.date] = (), **options: str) -> DataFrame:
        """Return a streaming DataFrame over the files of the given run dates (default: all).

        ``options`` go to Spark's file source, which orders files by modification time, not run date.
        """
        self.folders.folder.create()
        root = self.folders.path
        path = (
            files.join(root, f"{{{','.join(map(self._partition, days))}}}")
            if days
            else root
        )
        reader = self.folders.spark.readStream.format(self.folders.file_format)
        reader = reader.schema(ddl(self.folders.columns)).options(
            maxFileAge=ANY_FILE_AGE
        )
        return self._with_run_date(reader.load(path, basePath=root, **options))

    def _with_run_date(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.columns, run_date_from_partition().alias("run_date"))

    def overwrite(
        self,
        rows: DataFrame,
        days: Iterable[dt.date] = (),
        *,
        clustered: bool = False,
        order_by: Sequence[str] = (),
        max_file_rows: int = 0,
        compression: str | None = None,
    ) -> set[dt.date]:
        """Overwrite the run dates present in ``rows`` and return the ``days`` that had no rows."""
        output_df = rows.withColumns(date_partition_columns("run_date"))
        expected_partitions = map(self._partition, days)
        unwritten_partitions = self.folders.overwrite(
            output_df,
            expected_partitions,
            clustered=clustered,
            order_by=order_by,
            max_file_rows=max_file_rows,
            compression=compression,
        )
        return set(map(_parse_partition_date, unwritten_partitions))

    def replace(self, rows: DataFrame, days: Iterable[dt.date], **layout) -> None:
        """Like ``overwrite``, but also clear stale data from any ``days`` that have no new rows."""
        self.clear(self.overwrite(rows, days, **layout))

    def clear(self, days: Iterable[dt.date]) -> None:
        self.folders.clear(map(self._partition, days))


class Lake:
    """The ``bronze``, ``silver`` and ``gold`` datasets, by default in subdirectories of ``root``.

    Each path may be any Hadoop URI. The quarantine and staged rewrites are stored under silver,
    hidden from its readers. The run log is stored under gold.

    ``bronze`` and ``bronze_lines`` are two views of the same JSON Lines files: records parsed with
    the fixed nine-field schema, and raw text lines, including blank and malformed ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        bronze: str | None = None,
        silver: str | None = None,
        gold: str | None = None,
    ) -> None:
        if not root and not (bronze and silver and gold):
            raise ValueError(
                "a lake needs a root, or one each for bronze, silver and gold"
            )
        apply_required_settings(spark)
        self.spark = spark
        bronze = files.join(bronze or files.join(root, "bronze"))
        silver = files.join(silver or files.join(root, "silver"))
        gold = gold or files.join(root, "gold")
        self.run_log_path = files.join(gold, "runs")
        self.rewrites_path = files.join(silver, "_rewrites")
        self.bronze = DailyTable(spark, bronze, EVENT_COLUMNS, "json")
        self.bronze_lines = DailyTable(spark, bronze, {"line": "string"}, "text")
        self.silver = DailyTable(spark, silver, SILVER_COLUMNS)
        quarantine_path = files.join(silver, "_quarantine", "lines")
        self.quarantine = DailyTable(spark, quarantine_path, QUARANTINE_COLUMNS)
        self.gold = {
            table: DailyTable(spark, files.join(gold, table.name), table.gold_columns)
            for table in WAREHOUSE_TABLES
        }

    def records(self, days: Iterable[dt.date]) -> DataFrame:
        """Read the given days' bronze records for cleaning, with non-finite prices set to null."""
        return nullify_non_finite_prices(self.bronze.read(days))

    def arriving_records(
        self, days: Sequence[dt.date] = (), **options: str
    ) -> DataFrame:
        """Stream bronze records, with non-finite prices set to null."""
        return nullify_non_finite_prices(self.bronze.arrivals(days, **options))

    def land_events(self, events_df: DataFrame, days: Iterable[dt.date] = ()) -> None:
        """Write raw events to bronze as JSON Lines, overwriting each run date's partition."""
        partitioned_df, _ = partition_by_run_date(
            events_df, self.bronze.folders.open_files
        )
        self.bronze.replace(partitioned_df, days, clustered=True)

    def land_lines(self, lines_df: DataFrame, days: Iterable[dt.date] = ()) -> None:
        """Write unparsed lines to bronze verbatim. Any ``days`` without lines get an empty file."""
        partitioned_df, _ = partition_by_run_date(
            lines_df, self.bronze_lines.folders.open_files
        )
        self.bronze_lines.replace(
            partitioned_df, days, clustered=True, order_by=["line_id"]
        )
