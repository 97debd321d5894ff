"""Crash-safe rewrites of run date partitions with rows derived from those same partitions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    sort_array,
    struct,
)

from shoptrail.functions.windows import sum_preceding
from shoptrail.operators.frames import union_by_name
from shoptrail.plans.transform import build_gold, build_silver
from shoptrail.session import map_concurrently, overriding
from shoptrail.sources import files
from shoptrail.sources.journal import Journal
from shoptrail.sources.lake import Lake
from shoptrail.sources.scratch import stored

# Above this limit, the extra scans cost more than the shuffle they avoid.
MAX_SCANS = 400

# Spark would otherwise run a union of single-partition scans as a single task.
SEPARATE_SCAN_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}

# Most of silver's bytes are hexadecimal ids, which Snappy does not compress.
DENSE_COMPRESSION = "zstd"


def in_full_files(source_df: DataFrame, file_rows: int) -> DataFrame:
    """Split each run date of a direct Parquet scan into chunks of ``file_rows`` rows.

    Row numbers come from cumulative file row counts, so rows are not sorted and duplicates cause
    no skew. One task per chunk reads only the files containing its rows. Falls back to a shuffle
    when there are too many chunks or many of them would read the same file.
    """
    rows = source_df.select("*", "_metadata.file_path", "_metadata.row_index")
    row_counts = rows.groupBy("run_date", "file_path").agg(count("*").alias("size"))
    largest_first = Window.partitionBy("run_date").orderBy(desc("size"), "file_path")
    offsets = stored(
        row_counts.withColumn("start", sum_preceding("size", largest_first))
    )
    chunk_ids = expr(
        f"sequence(start DIV {file_rows}, (start + size - 1) DIV {file_rows})"
    )
    chunks = (
        offsets.withColumn("piece", explode(chunk_ids))
        .groupBy("run_date", "piece")
        .agg(
            sort_array(collect_list(struct("start", "size", "file_path"))).alias(
                "sources"
            )
        )
        .orderBy("piece", "run_date")
        .take(MAX_SCANS + 1)
    )

    def scan_chunk(chunk_id: int, source_files: list[Row]) -> DataFrame:
        path = col("file_path")
        index = col("row_index")
        start = chunk_id * file_rows
        chunk_df = rows.filter(path.isin([file.file_path for file in source_files]))
        for file in source_files:
            lower = start - file.start
            upper = start + file_rows - file.start
            if lower > 0 or upper < file.size:
                chunk_df = chunk_df.filter(
                    (path != file.file_path) | index.between(lower, upper - 1)
                )
        return chunk_df.select(*source_df.columns).coalesce(1)

    max_source_rows = max(
        (file.size for chunk in chunks for file in chunk.sources), default=0
    )
    if 0 < len(chunks) <= MAX_SCANS and max_source_rows <= 2 * file_rows:
        return union_by_name(scan_chunk(chunk.piece, chunk.sources) for chunk in chunks)
    with_offsets = rows.join(offsets.select("file_path", "start"), "file_path")
    chunk_id = expr(f"(start + row_index) DIV {file_rows}")
    return with_offsets.repartition("run_date", chunk_id).select(*source_df.columns)


def full_file_write_options(file_rows: int) -> dict:
    """Return the write options for the chunks produced by ``in_full_files``."""
    return {"max_file_rows": file_rows, "compression": DENSE_COMPRESSION}


class Rewrite:
    """Stages new rows and records them in a write-ahead journal before replacing existing data.

    Applying staged rows is idempotent. Creating a rewrite first completes any interrupted one and
    exposes its ``note`` as ``resumed``. The staging area is cleared on completion.
    """

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.staging = Lake(lake.spark, lake.rewrites_path)
        self._journal = Journal(lake.spark, files.join(lake.rewrites_path, "journal"))
        self.resumed = self._finish()

    def stage(
        self, layer: str, rows: DataFrame, days: Sequence[dt.date], **layout
    ) -> DataFrame:
        """Stage new rows for ``bronze_lines``, ``silver`` or ``quarantine`` and read them back."""
        staging_table = getattr(self.staging, layer)
        with overriding(self.lake.spark, SEPARATE_SCAN_SETTINGS):
            staging_table.replace(rows, days, **{"clustered": True, **layout})
        return staging_table.read(days)

    def begin(self, days: Mapping[str, Sequence[dt.date]]) -> None:
        """Record in the journal which run dates are about to be staged for each layer."""
        self._journal.append({"state": "staging", "days": days})

    def commit(
        self,
        silver_days: Sequence[dt.date] = (),
        gold_days: Sequence[dt.date] = (),
        file_rows: int = 0,
        note: Mapping | None = None,
    ) -> None:
        """Apply the staged partitions, then rebuild silver and gold for the given days."""
        plan = {
            "silver": silver_days,
            "gold": gold_days,
            "file_rows": file_rows,
            "note": note,
        }
        self._journal.append({**self._journal.last(), "state": "staged", **plan})
        self._finish()

    def _finish(self) -> Mapping:
        entry = self._journal.last()
        if not entry or entry["state"] == "done":
            return {}
        days = {
            layer: _parse_dates(dates)
            for layer, dates in entry["days"].items()
            if dates
        }
        if entry["state"] == "staged":
            self._install(days, entry)
            self._journal.append({**entry, "state": "installed"})
        for layer in days:
            getattr(self.staging, layer).clear(days[layer])
        self._journal.append({"state": "done"})
        return entry.get("note") or {}

    def _install(self, days: Mapping[str, Sequence[dt.date]], entry: Mapping) -> None:
        file_rows = entry["file_rows"]
        gold_days = _parse_dates(entry["gold"])

        def replace_partitions(layer: str) -> None:
            rows = getattr(self.staging, layer).read(days[layer])
            rows = in_full_files(rows, file_rows) if file_rows else rows
            write_options = full_file_write_options(file_rows) if file_rows else {}
            getattr(self.lake, layer).replace(
                rows, days[layer], clustered=True, **write_options
            )

        with overriding(self.lake.spark, SEPARATE_SCAN_SETTINGS):
            map_concurrently(self.lake.spark, replace_partitions, days)
        if entry["silver"]:
            build_silver(self.lake, _parse_dates(entry["silver"]))
        if gold_days:
            empty_days = set(gold_days) - set(build_gold(self.lake, gold_days))
            for table in self.lake.gold.values():
                table.clear(filter(table.has, empty_days))


def _parse_dates(iso_dates: Sequence[str]) -> list[dt.date]:
    return list(map(dt.date.fromisoformat, iso_dates))
