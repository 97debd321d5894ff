"""Erasure of user data from every layer of the lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    expr,
    from_json,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    unhex,
    when,
)

from shoptrail.functions.evaluation import evaluate_once
from shoptrail.operators.deliveries import run_dates
from shoptrail.plans.rewrite import Rewrite
from shoptrail.session import run_concurrently
from shoptrail.sources.lake import Lake
from shoptrail.sources.scratch import create_local_dataframe, stored

CHANGE_COLUMNS = {
    "run_date": "date",
    "lines_removed": "bigint",
    "lines_rewritten": "bigint",
    "silver_removed": "bigint",
}


def erase_users(lake: Lake, requests: DataFrame) -> DataFrame:
    """Erase each requested ``user_id`` and return change counts for the affected run dates.

    The users' records are deleted from bronze and quarantine, and silver and gold are rebuilt from
    the remaining data. Other run dates are not rewritten. Null, empty, duplicate and unknown ids
    have no effect. An interrupted erasure is resumed by the next, which also reports its changes.
    """
    rewrite = Rewrite(lake)
    erased_ids = stored(requests.filter("user_id != ''").select("user_id").distinct())
    raw_tables = {"bronze_lines": lake.bronze_lines, "quarantine": lake.quarantine}
    silver_counts = (
        lake.silver.read()
        .join(erased_ids, "user_id", "left_semi")
        .groupBy("run_date")
        .count()
    )
    silver_removed, *edits = run_concurrently(
        lake.spark,
        lambda: dict(silver_counts.collect()),
        lambda: stored(_find_line_edits(lake.bronze_lines.read(), erased_ids)),
        lambda: stored(_find_line_edits(lake.quarantine.read(), erased_ids)),
    )
    aggs = expr("sum(IF(stays, 0, copies))"), expr("sum(IF(stays, copies, 0))")
    bronze_changes = {
        day: counts
        for day, *counts in edits[0].groupBy("run_date").agg(*aggs).collect()
    }
    days = sorted({*bronze_changes, *silver_removed})
    changes = [
        (day, *bronze_changes.get(day, (0, 0)), silver_removed.get(day, 0))
        for day in days
    ]

    edited_days = {
        "bronze_lines": sorted(bronze_changes),
        "quarantine": run_dates(edits[1]),
    }
    # Silver partitions whose raw files have expired cannot be rebuilt, so filter them instead.
    expired_days = [day for day in silver_removed if not lake.bronze.has(day)]
    if days or edited_days["quarantine"]:
        rewrite.begin({**edited_days, "silver": expired_days})
        for (layer, table), layer_edits in zip(raw_tables.items(), edits):
            rewrite.stage(
                layer,
                _apply_line_edits(table.read(edited_days[layer]), layer_edits),
                edited_days[layer],
            )
        if expired_days:
            filtered_silver = lake.silver.read(expired_days).join(
                erased_ids, "user_id", "left_anti"
            )
            rewrite.stage("silver", filtered_silver, expired_days)
        rewrite.commit(
            sorted(set(days) - set(expired_days)), days, note={"erased": changes}
        )

    for day, *resumed_counts in rewrite.resumed.get("erased", []):
        changes.append((dt.date.fromisoformat(day), *resumed_counts))
    report = create_local_dataframe(lake.spark, changes, CHANGE_COLUMNS)
    return report.groupBy("run_date").sum().toDF(*CHANGE_COLUMNS)


def _line_digest() -> Column:
    return unhex(sha2("line", 256)).alias("digest")


def _find_line_edits(lines: DataFrame, erased_ids: DataFrame) -> DataFrame:
    """Return one edit per run date and distinct line that references an erased user.

    ``places`` holds the indices of the records to delete, and ``stays`` is true if any remain.
    If no user id can be parsed from a line, its double-quoted strings are matched against the ids.
    Only line digests are kept, so that erased events are never copied to the scratch directory.
    """
    user_ids = from_json("line", "array<struct<user_id: string>>")["user_id"]
    is_parsed = coalesce(exists("users", isnotnull), lit(False))
    quoted = regexp_extract_all("line", lit('"([^"]*)(?=")'))
    candidates = lines.withColumn(
        "users", evaluate_once(coalesce(user_ids, array()))
    ).select(
        "run_date",
        _line_digest(),
        when(is_parsed, size("users")).otherwise(0).alias("records"),
        posexplode(when(is_parsed, col("users")).otherwise(quoted)).alias(
            "at", "user_id"
        ),
    )
    matches = candidates.join(erased_ids, "user_id", "left_semi").groupBy(
        "run_date", "digest", "records"
    )
    return matches.agg(
        collect_set("at").alias("places"), count("*").alias("hits")
    ).selectExpr(
        *("run_date", "digest", "places"),
        "size(places) < records AS stays",
        "hits DIV size(places) AS copies",
    )


def _apply_line_edits(lines: DataFrame, edits: DataFrame) -> DataFrame:
    records = from_json("line", "array<string>")
    retained_records = F.filter(
        records, lambda _, index: ~array_contains("places", index)
    )
    rewritten_line = concat(lit("["), array_join(retained_records, ","), lit("]"))
    return (
        lines.select("*", _line_digest())
        .join(edits, ["run_date", "digest"], "left")
        .filter("stays IS NOT FALSE")
        .withColumn("line", when(col("stays"), rewritten_line).otherwise(col("line")))
    )
