"""Streaming jobs over bronze data: cleaning, row retention monitoring and deduplication."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, trunc
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.clock import date_partition_columns
from shoptrail.functions.measures import percent
from shoptrail.functions.records import has_both_ids, parse_record_ids
from shoptrail.operators import cleaning
from shoptrail.plans.gate import is_below_threshold
from shoptrail.schemas import CLEAN_EVENT_COLUMNS, DAY_FOLDER_COLUMNS, SILVER_COLUMNS
from shoptrail.sources.lake import DailyTable, Lake
from shoptrail.streaming.job import (
    AppendJob,
    StreamJob,
    UpsertJob,
    filter_on_time_events,
    running_key_counts,
)


class SilverStream(StreamJob):
    """Appends cleaned records to silver. The file sink's metadata log ensures exactly-once output."""

    has_watermark = False

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        silver_df = cleaning.to_silver(stream_df)
        output_df = silver_df.withColumns(date_partition_columns("run_date")).drop(
            "run_date"
        )
        writer = output_df.writeStream.format("parquet").partitionBy(
            *DAY_FOLDER_COLUMNS
        )
        return writer.option("path", self.table_path)

    def read(self) -> DataFrame:
        return DailyTable(self.spark, self.table_path, SILVER_COLUMNS).folders.read()


class RetentionMonitor(UpsertJob):
    """Updates each run date's bronze-to-silver retention rate as raw lines arrive."""

    counts = ("bronze_count", "silver_count", "lost_lines")
    columns = {
        "run_date": "date",
        **dict.fromkeys(counts, "bigint"),
        "match_pct": "double",
        "alert": "boolean",
    }
    partitioning = {"month": "date"}
    has_watermark = False

    def arrivals(
        self, lake: Lake, days: Sequence[dt.date] = (), **options: str
    ) -> DataFrame:
        return lake.bronze_lines.arrivals(days, **options)

    def updates(self, stream_df: DataFrame) -> DataFrame:
        valid_record_count = size(F.filter(parse_record_ids("line"), has_both_ids))
        return stream_df.select("run_date", valid_record_count.alias("kept"))

    def changes(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(trunc("run_date", "month").alias("month"), "run_date").agg(
            count("*").alias("bronze_count"),
            F.sum("kept").alias("silver_count"),
            count_if(col("kept") == 0).alias("lost_lines"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        totals_df = df.groupBy("month", "run_date").agg(
            *(F.sum(c).alias(c) for c in self.counts)
        )
        silver = col("silver_count")
        bronze = col("bronze_count")
        return totals_df.withColumns(
            {
                "match_pct": percent(silver, bronze),
                "alert": is_below_threshold(silver, bronze),
            }
        )


class EventDeduplicator(AppendJob):
    """Deduplicates cleaned events. Rows are duplicates only if all their fields match."""

    columns = CLEAN_EVENT_COLUMNS

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        events_df = filter_on_time_events(cleaning.fill_defaults(stream_df))
        new_events_df = running_key_counts(events_df, list(self.columns)).filter(
            "is_new"
        )
        return new_events_df.writeStream.outputMode("update").foreachBatch(self.append)
