"""Merge-on-read upserts whose cost scales with batch size, for updates scattered across a table."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import Columns
from shoptrail.sources import files
from shoptrail.sources.journal import Journal
from shoptrail.sources.partitioned import PartitionedTable

MAX_DELTAS = 14


class DeltaTable:
    """A merge-on-read table with a base and deltas, each a partition with at most one row per key.

    ``combine`` merges the rows for each key into one and is applied on read. A journal tracks the
    active partitions, so an interrupted write is never visible. Once ``max_deltas`` is exceeded,
    the table is compacted into a new base and the old partition slots are reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
        max_deltas: int = MAX_DELTAS,
    ) -> None:
        self.columns = columns
        self.key = key
        self.combine = combine
        self.max_deltas = max_deltas
        self._folders = PartitionedTable(
            spark, path, {**columns, "slot": "int"}, ["slot"]
        )
        self._journal = Journal(spark, files.join(path, "_journal"))

    def _live(self) -> list[int]:
        return (self._journal.last() or {}).get("live", [])

    def applied(self) -> set[str]:
        """Return the labels of all batches merged so far."""
        return {label for entry in self._journal.entries() for label in entry["labels"]}

    def read(self) -> DataFrame:
        active_slots = self._live()
        df = self._folders.read(map(self._folders.partition, active_slots))
        return (self.combine(df) if len(active_slots) > 1 else df).select(*self.columns)

    def merge(self, labels: Sequence[str], changes: DataFrame) -> None:
        """Write a batch as a new delta. Existing rows are only read or rewritten on compaction."""
        self._add(self.combine(changes), labels, keep=self._live())
        if len(self._live()) > self.max_deltas + 1:
            self.compact()

    def compact(self) -> None:
        self._add(self.read(), [], keep=[])

    def _add(self, df: DataFrame, labels: Sequence[str], keep: list[int]) -> None:
        active_slots = self._live()
        free_slot = next(slot for slot in itertools.count() if slot not in active_slots)
        path = files.join(self._folders.path, self._folders.partition(free_slot))
        df.select(*self.columns).sortWithinPartitions(self.key).write.parquet(
            path, "overwrite"
        )
        self._journal.append({"labels": list(labels), "live": [*keep, free_slot]})
