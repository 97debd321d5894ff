"""Silver and daily active users by event date, restated when a delivery affects a past day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from shoptrail.operators import cleaning, gold
from shoptrail.operators.deliveries import run_dates
from shoptrail.operators.frames import union_by_name
from shoptrail.schemas import SILVER_COLUMNS, USERS
from shoptrail.session import apply_required_settings
from shoptrail.sources import files
from shoptrail.sources.partitioned import PartitionedTable


class EventDateTables:
    """Tables that attribute each event to its event date, regardless of how late it arrives.

    Silver is partitioned by event date, then run date. Late events therefore add a small partition
    instead of rewriting a large one, and a redelivery replaces only its own run date's rows.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        apply_required_settings(spark)
        self.silver = PartitionedTable(
            spark,
            files.join(root, "silver_by_event_date"),
            {**SILVER_COLUMNS, "date": "date", "run_date": "date"},
            ["date", "run_date"],
        )
        self.daily_users = PartitionedTable(
            spark,
            files.join(root, "daily_users_by_event_date"),
            {**USERS.gold_columns, "run_dates": "bigint"},
            ["date"],
        )

    def take_in(self, bronze: DataFrame) -> list[str]:
        """Ingest complete run dates and return the event date partitions that were restated.

        A run date with at least one event replaces all of its previous rows; one with no events is
        a no-op. The operation is idempotent, so an interrupted increment can be retried.
        """
        days = run_dates(bronze)
        events = cleaning.identified_events(bronze).hint(
            "rebalance", *self.silver.partition_by
        )
        silver = cleaning.enrich(events)
        unwritten = self.silver.overwrite(
            silver, self._brought_by(days), clustered=True
        )
        written_days = {
            path.rpartition("=")[2] for path in self._brought_by(days) - unwritten
        }
        replaced = self._brought_by(written_days)
        self.silver.clear(replaced & unwritten)

        affected = {path.partition("/")[0] for path in replaced}
        stale = self.daily_users.overwrite(
            _daily_users(self.silver.read(affected)), affected
        )
        self.daily_users.clear(self.daily_users.existing(stale))
        return sorted(affected)

    def _brought_by(self, days: Collection[dt.date | str]) -> set[str]:
        """Return the silver partitions for the given run dates, across all event dates."""
        if not days:
            return set()
        run_date_glob = "{" + ",".join(map(str, days)) + "}"
        return set(self.silver.folder.glob(self.silver.partition("*", run_date_glob)))


def _daily_users(silver: DataFrame) -> DataFrame:
    """Compute daily active users, counting run dates separately from partition values alone.
    A second distinct count in the same aggregation would process every event three times.
    """
    run_date_counts = silver.groupBy("date").agg(
        count_distinct("run_date").alias("run_dates")
    )
    metrics = union_by_name([gold.daily_active_users(silver), run_date_counts])
    return metrics.groupBy("date").agg(
        *(F.max(name).alias(name) for name in metrics.columns[1:])
    )
