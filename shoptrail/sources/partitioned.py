"""Tables with Hive-style ``column=value`` partitions, written with dynamic partition overwrite."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit

from shoptrail.schemas import Columns, ddl
from shoptrail.session import map_concurrently, overriding
from shoptrail.sources import files
from shoptrail.sources.scratch import create_local_dataframe

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each open Parquet file holds a row group in memory; JSON and text files need only a small buffer.
OPEN_PARQUET_FILES = 8
OPEN_LINE_FILES = 128

WRITE_SETTINGS = {
    # Opening a file has a fixed cost, so avoid coalescing tiny partitions into a single task
    # that then writes hundreds of directories sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


class PartitionedTable:
    """A table with a fixed schema, partitioned by date or numeric columns.

    A partition is identified by its relative path, such as ``year=2026/month=06/day=19``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition_by: Sequence[str],
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.columns = columns
        self.partition_by = list(partition_by)
        self.file_format = file_format
        self.folder = files.Folder(spark, path)
        self.open_files = (
            OPEN_LINE_FILES if file_format in ("json", "text") else OPEN_PARQUET_FILES
        )

    def partition(self, *values: object) -> str:
        """Return the relative partition path for the given partition column values."""
        return "/".join(
            f"{name}={NULL_PARTITION if value is None else value}"
            for name, value in zip(self.partition_by, values, strict=True)
        )

    def partition_of_row(self) -> Column:
        """Return a column expression for each row's relative partition path."""
        segments = (
            concat(
                lit(f"{name}="), coalesce(col(name).cast("string"), lit(NULL_PARTITION))
            )
            for name in self.partition_by
        )
        return concat_ws("/", *segments)

    def partitions(self) -> list[str]:
        """List all partitions that have a directory, including empty ones."""
        return self.folder.glob(self.partition(*["*"] * len(self.partition_by)))

    def existing(self, partitions: Iterable[str]) -> list[str]:
        return [partition for partition in partitions if self.folder.exists(partition)]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others.

        A table that was never written reads as empty, but requesting a missing partition raises.
        """
        if partitions is None:
            paths = [self.path] if self.folder.exists() else []
        else:
            paths = [
                files.join(self.path, partition)
                for partition in sorted(set(partitions))
            ]
        if not paths:
            return create_local_dataframe(self.spark, [], self.columns)
        reader = self.spark.read.format(self.file_format).schema(ddl(self.columns))
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with overriding(self.spark, settings):
            return (
                reader.option("basePath", self.path).load(paths).select(*self.columns)
            )

    def overwrite(
        self,
        rows: DataFrame,
        expected_partitions: Iterable[str] = (),
        *,
        clustered: bool = False,
        order_by: Sequence[str] = (),
        max_file_rows: int = 0,
        compression: str | None = None,
    ) -> set[str]:
        """Overwrite the partitions present in ``rows`` and return the expected ones left unwritten.

        Rows are first rebalanced, so a small partition gets one file and a large one is split
        across tasks. ``clustered`` skips that shuffle for input read with the same partition
        layout. Every write generates new file names, so an unchanged name marks an unwritten partition.
        """
        expected_partitions = list(expected_partitions)
        before = map_concurrently(
            self.spark, self.folder.first_file, expected_partitions
        )
        if not clustered:
            rows = rows.hint("rebalance", *self.partition_by)
        if order_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *order_by)
        writer = rows.select(*self.columns).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        if max_file_rows:
            writer = writer.option("maxRecordsPerFile", max_file_rows)
        if compression:
            writer = writer.option("compression", compression)
        # A task that writes to fewer partitions than this limit can skip the pre-write sort.
        writer_settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(self.open_files)
        }
        with overriding(self.spark, WRITE_SETTINGS | writer_settings):
            writer.save(self.path, self.file_format, "overwrite", self.partition_by)
        after = map_concurrently(
            self.spark, self.folder.first_file, expected_partitions
        )
        return {
            name
            for name, old, new in zip(expected_partitions, before, after)
            if old == new
        }

    def clear(self, partitions: Iterable[str]) -> None:
        """Truncate the given partitions, which dynamic partition overwrite cannot do."""
        empty_df = create_local_dataframe(self.spark, [], self.columns).drop(
            *self.partition_by
        )

        def truncate_partition(partition: str) -> None:
            writer = empty_df.write.format(self.file_format).mode("overwrite")
            writer.save(files.join(self.path, partition))

        map_concurrently(self.spark, truncate_partition, partitions)
