"""Inspect raw bronze lines to explain why rows were dropped for a run date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    btrim,
    col,
    count,
    exists,
    explode,
    json_object_keys,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from shoptrail.functions.evaluation import evaluate_once
from shoptrail.functions.measures import percent
from shoptrail.functions.records import has_both_ids, parse_record_ids
from shoptrail.functions.windows import sum_preceding
from shoptrail.operators.deliveries import run_dates
from shoptrail.schemas import EVENT_COLUMNS
from shoptrail.sources.lake import Lake
from shoptrail.sources.scratch import checkpointed, stored


def lost_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that produce no silver row, each with the first matching ``reason``."""
    parsed = lines.withColumn("records", evaluate_once(parse_record_ids("line")))
    has_event_id = exists("records", lambda record: record["event_id"].isNotNull())
    reason = (
        when(btrim("line", lit(" \t")) == "", "blank")
        .when(size("records") == 0, "no_record")
        .when(~has_event_id, "missing_event_id")
        .otherwise("missing_user_id")
    )
    rejected = parsed.filter(~exists("records", has_both_ids))
    return rejected.withColumn("reason", reason).drop("records")


def numbered_lines(lake: Lake, days: Sequence[dt.date]) -> DataFrame:
    """Return the given days' bronze lines with their ``file`` and 1-based ``line_id`` within it."""
    lines = lake.bronze_lines.read(days).withColumns(
        {
            "file": col("_metadata.file_name"),
            "split": col("_metadata.file_block_start"),
            "place": monotonically_increasing_id(),
        }
    )
    keys = ["run_date", "file", "split"]
    splits = lines.groupBy(*keys).agg(
        count("*").alias("lines"), F.min("place").alias("first")
    )
    lines_before = sum_preceding(
        "lines", Window.partitionBy("run_date", "file").orderBy("split")
    )
    offsets = stored(
        splits.select(*keys, (lines_before + 1 - col("first")).alias("shift"))
    )
    numbered = lines.join(offsets, keys).withColumn(
        "line_id", col("place") + col("shift")
    )
    return numbered.select("run_date", "file", "line_id", "line")


def quarantine(lake: Lake, lines: DataFrame) -> None:
    """Quarantine rejected lines for complete run dates, clearing dates that no longer have any."""
    if "file" not in lines.columns:
        lines = lines.withColumn("file", lit(None).cast("string"))
    unwritten_days = lake.quarantine.overwrite(
        lost_lines(lines), lake.quarantine.days()
    )
    if unwritten_days:
        lake.quarantine.clear(unwritten_days.intersection(run_dates(lines)))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Count the JSON objects that contain each top-level key, per run date.

    A null sentinel key is added to every object so the same pass also yields the object count.
    """
    keys = array_append(
        array_distinct(json_object_keys("line")), lit(None).cast("string")
    )
    exploded = lines.select("run_date", explode(keys).alias("json_key"))
    counts = checkpointed(exploded.groupBy("run_date", "json_key").count())
    totals = counts.filter("json_key IS NULL").select(
        "run_date", col("count").alias("objects")
    )
    return (
        counts.filter("json_key IS NOT NULL")
        .join(totals, "run_date")
        .select(
            "run_date",
            "json_key",
            col("count").alias("line_count"),
            percent("count", "objects").alias("share_pct"),
            col("json_key").isin(*EVENT_COLUMNS).alias("expected"),
        )
    )
