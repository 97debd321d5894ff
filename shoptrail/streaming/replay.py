"""Replay historical data through a streaming job to backfill a new table or test the job.

The data is replayed unchanged, in batches of whole run dates, oldest first. The job is stopped
after each batch and restarted from its checkpoint for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptrail.operators.deliveries import filter_by_run_dates, run_dates, split_evenly
from shoptrail.session import map_concurrently
from shoptrail.sources import files
from shoptrail.sources.lake import Lake
from shoptrail.sources.scratch import create_scratch_folder
from shoptrail.streaming.job import StreamJob

REPLAY_BATCHES = 3


def _split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    return [
        filter_by_run_dates(df, dates)
        for dates in split_evenly(run_dates(df), num_batches)
    ]


def replay_events(
    job: StreamJob, bronze: DataFrame, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay decoded raw events through a Parquet file source and return the job's result."""
    input_dir = create_scratch_folder(job.spark, "inbox")
    batches = _split_into_batches(bronze, num_batches)

    def stage_batch(index: int) -> None:
        batches[index].write.parquet(files.join(input_dir, f"waiting-{index}"))

    map_concurrently(job.spark, stage_batch, range(len(batches)))
    for index, batch in enumerate(batches):
        files.Folder(job.spark, input_dir).move(f"waiting-{index}", f"arrived-{index}")
        reader = job.spark.readStream.schema(bronze.schema)
        job.catch_up(
            reader.parquet(files.join(input_dir, "arrived-*")),
            settle=batch is batches[-1],
        )
    return job.finish()


def replay_lines(
    job: StreamJob, lines: DataFrame, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay raw lines as daily files in a scratch data lake and return the job's result."""
    lake = Lake(job.spark, create_scratch_folder(job.spark, "lake"))
    batches = _split_into_batches(lines, num_batches)
    for batch in batches:
        lake.land_lines(batch)
        job.catch_up(job.arrivals(lake), settle=batch is batches[-1])
    return job.finish()
