"""Compaction of the small files that repeated appends leave in silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, isnull, xxhash64

from shoptrail.plans.rewrite import Rewrite, full_file_write_options, in_full_files
from shoptrail.session import map_concurrently
from shoptrail.sources.lake import Lake

MAX_FILE_ROWS = 1_000_000


def file_counts(lake: Lake) -> DataFrame:
    """Return silver's non-empty ``files``, ``largest_file_rows`` and ``silver_count`` by run date."""
    rows_per_file = (
        lake.silver.read().groupBy("run_date", "_metadata.file_path").count()
    )
    return rows_per_file.groupBy("run_date").agg(
        count("*").alias("files"),
        F.max("count").alias("largest_file_rows"),
        F.sum("count").alias("silver_count"),
    )


def compact_silver(lake: Lake, max_file_rows: int = MAX_FILE_ROWS) -> list[dt.date]:
    """Compact partitions into the fewest files the row limit allows, and return their run dates.

    A partition with at most one extra file and no oversized files is skipped. The original files
    are deleted only after the new ones are verified to have the same row count and checksum.
    """
    rewrite = Rewrite(lake)
    is_fragmented = col("files") > ceil(col("silver_count") / max_file_rows) + 1
    to_compact = file_counts(lake).filter(
        is_fragmented | (col("largest_file_rows") > max_file_rows)
    )
    days = sorted(row.run_date for row in to_compact.collect())
    if days:
        rewrite.begin({"silver": days})
        original = lake.silver.read(days)
        compacted = in_full_files(original, max_file_rows)
        staged = rewrite.stage(
            "silver", compacted, days, **full_file_write_options(max_file_rows)
        )
        expected, actual = map_concurrently(lake.spark, _checksums, [original, staged])
        if actual != expected:
            raise OSError(
                "the compacted files do not hold silver's rows; silver stays as it was"
            )
        rewrite.commit(file_rows=max_file_rows)
    return days


def _checksums(silver: DataFrame) -> set[tuple]:
    null_flags = (isnull(name) for name in silver.columns)
    row_hash = xxhash64(*silver.columns, *null_flags).cast("decimal(20)")
    return set(
        map(
            tuple, silver.groupBy("run_date").agg(count("*"), F.sum(row_hash)).collect()
        )
    )
