"""Base classes for streaming jobs: checkpoint recovery, late data handling and exactly-once sinks."""

from __future__ import annotations

import datetime as dt
import json
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    datediff,
    lit,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.operators import cleaning
from shoptrail.schemas import Columns
from shoptrail.session import overriding, apply_required_settings
from shoptrail.sources import files
from shoptrail.sources.journal import Journal
from shoptrail.sources.lake import Lake
from shoptrail.sources.partitioned import WRITE_SETTINGS, PartitionedTable
from shoptrail.sources.upserts import UpsertTable

MAX_LATE_DAYS = 2
LOSS_FILE = "lost_rows.txt"
POLL_SECONDS = 2

# Keep state off-heap, and merge high-volume users' sessions within each task before the shuffle.
STREAM_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class LateDataError(RuntimeError):
    """Events arrived behind the watermark, so the job's output table may be incomplete."""


def filter_on_time_events(bronze_df: DataFrame) -> DataFrame:
    """Keep events dated on their run date or up to two days earlier, and apply a watermark.

    Lateness is checked against each row's run date before watermarking, so a far-future timestamp
    from a skewed clock cannot advance the watermark past valid events. As long as run dates
    arrive in order, the watermark never drops rows; it only evicts old state.
    """
    events_df = cleaning.timed_events(bronze_df)
    on_time_df = events_df.filter(
        datediff("run_date", "date").between(0, MAX_LATE_DAYS)
    )
    observed_df = on_time_df.observe(
        "punctual", F.min(unix_millis("timestamp")).alias("earliest")
    )
    return observed_df.withWatermark("timestamp", f"{MAX_LATE_DAYS + 1} days")


def running_key_counts(df: DataFrame, key_columns: Sequence[Column | str]) -> DataFrame:
    """Return a running count (``rows``) and an ``is_new`` flag per key, for use in update mode.

    Unlike ``dropDuplicates``, this pre-aggregates each key's rows before the shuffle. New keys are
    detected using the batch timestamp, which stays the same when a batch is replayed.
    """
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    return timestamped_df.groupBy(*key_columns).agg(
        count("*").alias("rows"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output table under one root directory.

    ``state_partitions`` defaults to one per core and cannot be changed after the first run.
    """

    # Whether results are emitted when the watermark advances rather than when input rows arrive.
    emits_on_watermark = False
    has_watermark = True

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ) -> None:
        apply_required_settings(spark)
        self.spark = spark
        self.root = root
        self.checkpoint = files.join(root, "checkpoint")
        self.table_path = files.join(root, "table")
        self.state_partitions = state_partitions

    def arrivals(
        self, lake: Lake, days: Sequence[dt.date] = (), **options: str
    ) -> DataFrame:
        """Return the job's input stream from the lake, passing ``options`` to the file source."""
        return lake.arriving_records(days, **options)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's query and sink from its input stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all input processed so far."""

    def finish(self) -> DataFrame:
        """Flush pending results once no more input is expected, and return the output table."""
        return self.read()

    def start(
        self, stream_df: DataFrame, *, settle: bool = True, **trigger
    ) -> StreamingQuery:
        """Start or resume the job with the given trigger. By default, process files as they arrive.

        If ``settle`` is false, results finalized by the watermark wait for the next batch with data.
        """
        root = files.Folder(self.spark, self.root)
        if root.exists(LOSS_FILE):
            raise LateDataError(root.read_text(LOSS_FILE))
        run_no_data_batches = settle and self.emits_on_watermark
        num_partitions = (
            self.state_partitions or self.spark.sparkContext.defaultParallelism
        )
        settings = {
            **{
                key: self.spark.conf.get(key, value)
                for key, value in STREAM_SETTINGS.items()
            },
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                run_no_data_batches
            ).lower(),
        }
        writer = self.writer(stream_df).option("checkpointLocation", self.checkpoint)
        with overriding(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame, *, settle: bool = True) -> None:
        """Resume the job, process all available input, and stop."""
        self.watch(self.start(stream_df, settle=settle, availableNow=True))

    def follow(self, lake: Lake, max_files: int | None = None) -> None:
        """Process the lake's backlog in one batch, or in batches of at most ``max_files`` files.

        Small batches could process run dates out of order, so a watermarked job's input is extended
        by one run date at a time. Files within a run date can be processed in any order.
        """
        options = {"maxFilesPerTrigger": max_files} if max_files else {}
        days = lake.bronze.days()
        if not (max_files and self.has_watermark and days):
            self.catch_up(self.arrivals(lake, **options))
            return
        journal = Journal(self.spark, files.join(self.root, "released"))
        last_run_date = (journal.last() or {}).get("run_date", "")
        for num_days, day in enumerate(days, start=1):
            if day.isoformat() >= last_run_date or day == days[-1]:
                self.catch_up(
                    self.arrivals(lake, days[:num_days], **options),
                    settle=day == days[-1],
                )
            if day.isoformat() > last_run_date:
                journal.append({"run_date": day})

    def watch(self, query: StreamingQuery) -> None:
        """Await query termination. Fail the job permanently if events arrive behind the watermark."""
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(POLL_SECONDS)
            batches = (json.loads(progress.json) for progress in query.recentProgress)
            for batch in filter(_has_dropped_rows, batches):
                query.stop()
                message = (
                    f"batch {batch['batchId']} had events from before its watermark "
                    f"{batch['eventTime']['watermark']}, as their run date came after a later one; "
                    f"the table in {self.root} may lack them, so build it anew in another root"
                )
                files.Folder(self.spark, self.root).add_text(LOSS_FILE, message)
                raise LateDataError(message)

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        commits = files.Folder(self.spark, files.join(self.checkpoint, "commits")).glob(
            "*"
        )
        return max((int(name) for name in commits if name.isdigit()), default=-1)

    def state(self, batch: int) -> DataFrame:
        """Read the state store's ``key`` and ``value`` pairs as of a recent batch."""
        return (
            self.spark.read.format("statestore")
            .option("batchId", batch)
            .load(self.checkpoint)
        )


def _has_dropped_rows(batch: dict) -> bool:
    """Return whether a batch's progress report indicates rows dropped by the watermark.

    Session windows do not report dropped rows, so the earliest event time is checked as well.
    """
    if any(
        operator["numRowsDroppedByWatermark"] for operator in batch["stateOperators"]
    ):
        return True
    min_event_time_ms = (
        batch.get("observedMetrics", {}).get("punctual", {}).get("earliest")
    )
    if min_event_time_ms is None:
        return False
    watermark = dt.datetime.strptime(
        batch["eventTime"]["watermark"], "%Y-%m-%dT%H:%M:%S.%f%z"
    )
    return min_event_time_ms < 1_000 * watermark.timestamp()


class UpsertJob(StreamJob):
    """A job that upserts each micro-batch into a table exactly once, even if it is replayed."""

    columns: Columns
    partitioning: Columns

    @abstractmethod
    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming query, which runs in update mode."""

    @abstractmethod
    def changes(self, batch: DataFrame) -> DataFrame:
        """Convert a micro-batch to rows of the target table, including the partition column."""

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce the union of existing rows and changes to the table's updated rows."""

    def _table(self) -> PartitionedTable:
        columns = {**self.columns, **self.partitioning}
        return PartitionedTable(
            self.spark, self.table_path, columns, list(self.partitioning)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        table = UpsertTable(self._table())

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            labels = [f"batch {batch_id}"]
            if table.last_applied() == labels:
                # Already merged, but the batch must still be evaluated to update the state store.
                batch.write.format("noop").mode("append").save()
            else:
                table.merge(labels, self.changes(batch), self.combine)

        return (
            self.updates(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        )

    def read(self) -> DataFrame:
        return self._table().read().select(*self.columns)


class AppendJob(StreamJob):
    """A job that writes each micro-batch to its own partition, which a replay safely overwrites."""

    columns: Columns

    def _table(self) -> PartitionedTable:
        columns = {**self.columns, "batch": "bigint"}
        return PartitionedTable(self.spark, self.table_path, columns, ["batch"])

    def append(self, df: DataFrame, batch_id: int) -> None:
        table = self._table()
        output_df = df.withColumn("batch", lit(batch_id))
        existing_partitions = table.existing([table.partition(batch_id)])
        if stale_partitions := table.overwrite(
            output_df, existing_partitions, clustered=True
        ):
            table.clear(stale_partitions)

    def written(self, max_batch_id: int | None = None) -> DataFrame:
        """Read the finalized rows up to ``max_batch_id`` (default: the latest committed batch)."""
        last_batch_id = self.last_batch() if max_batch_id is None else max_batch_id
        return (
            self._table()
            .read()
            .filter(col("batch") <= last_batch_id)
            .select(*self.columns)
        )

    def read(self) -> DataFrame:
        return self.written()


class WatermarkedJob(AppendJob):
    """A job that writes results only after the watermark has finalized them.

    ``read`` also includes pending results from the checkpointed state, and ``finish`` writes them.
    """

    emits_on_watermark = True

    @abstractmethod
    def still_open(self, state_df: DataFrame) -> DataFrame:
        """Return the pending rows that the state would emit if no more input arrived."""

    def read(self) -> DataFrame:
        batch_id = self.last_batch()
        written_df = self.written(batch_id)
        return (
            written_df
            if batch_id < 0
            else written_df.unionByName(self.still_open(self.state(batch_id)))
        )

    def finish(self) -> DataFrame:
        """Flush pending results under the next batch ID so the table is complete without the state.

        This is idempotent. If more input arrives, the next batch overwrites these rows.
        """
        batch_id = self.last_batch()
        if batch_id >= 0:
            self.append(self.still_open(self.state(batch_id)), batch_id + 1)
        return self.written(batch_id + 1)
