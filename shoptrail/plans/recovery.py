"""Reprocess quarantined lines using aliases for JSON keys that were renamed upstream."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    inline,
    size,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, StructType

from shoptrail.functions.evaluation import evaluate_once
from shoptrail.functions.records import has_both_ids
from shoptrail.operators import cleaning
from shoptrail.plans.rewrite import Rewrite
from shoptrail.schemas import EVENT_COLUMNS, ddl
from shoptrail.sources.lake import Lake

KEY_ALIASES = {"user_id": "userId"}


def replay_quarantine(
    lake: Lake, aliases: Mapping[str, str] = KEY_ALIASES
) -> dict[dt.date, int]:
    """Move recoverable lines from quarantine to silver and return their count per run date.

    A missing or null field falls back to its alias. Silver, gold and quarantine are rewritten,
    all or nothing, only for run dates with recoverable lines; bronze is unchanged. Rebuilding a
    day's silver from bronze reverts the recovery until its lines are re-quarantined and replayed.
    """
    rewrite = Rewrite(lake)
    has_events = size("events") > 0
    recoverable = _reparse_lines(lake.quarantine.read(), aliases).filter(has_events)
    recovered_counts = dict(sorted(recoverable.groupBy("run_date").count().collect()))
    if days := list(recovered_counts):
        rewrite.begin({"silver": days, "quarantine": days})
        lines = _reparse_lines(lake.quarantine.read(days), aliases)
        records = cleaning.nullify_non_finite_prices(
            lines.select(inline("events"), "run_date")
        )
        silver = lake.silver.read(filter(lake.silver.has, days))
        rewrite.stage("silver", silver.unionByName(cleaning.to_silver(records)), days)
        rewrite.stage("quarantine", lines.filter(~has_events), days)
        rewrite.commit(
            gold_days=days, note={"recovered": list(recovered_counts.items())}
        )
    resumed_counts = rewrite.resumed.get("recovered", [])
    return {
        dt.date.fromisoformat(day): count for day, count in resumed_counts
    } | recovered_counts


def _reparse_lines(lines: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Add an ``events`` array of each line's records that have both an event id and a user id."""
    schema = StructType.fromDDL(ddl(EVENT_COLUMNS))
    for field, alias in aliases.items():
        schema.add(alias, schema[field].dataType)

    def resolve_aliases(record: Column) -> Column:
        keys = {name: aliases.get(name, name) for name in EVENT_COLUMNS}.items()
        return struct(
            *(coalesce(record[name], record[key]).alias(name) for name, key in keys)
        )

    events = F.filter(
        transform(from_json("line", ArrayType(schema)), resolve_aliases), has_both_ids
    )
    return lines.withColumn("events", evaluate_once(coalesce(events, array())))
