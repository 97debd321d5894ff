"""Create and configure the Spark session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# UTC keeps dates, hours and session IDs consistent across hosts. Forcing skew join optimisation
# makes AQE split skewed partitions even when that introduces an extra shuffle.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
SESSION_OPTIONS = {
    **REQUIRED_SETTINGS,
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and restarted streams repeat their plans, so they can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def start_session(
    app_name: str, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the project defaults. The caller configures the master and resources."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_OPTIONS, **(options or {})}).getOrCreate()


def apply_required_settings(spark: SparkSession) -> None:
    """Apply the required settings to an externally created session."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)


def choose_task_count(
    spark: SparkSession, row_count: int, min_rows_per_task: int
) -> int:
    """Return the default parallelism, reduced when there would be too few rows per task."""
    return max(
        1, min(spark.sparkContext.defaultParallelism, row_count // min_rows_per_task)
    )


def object_store_options(
    endpoint: str | None, access_key: str | None = None, secret_key: str | None = None
) -> dict[str, str]:
    """Build session options that point ``s3a://`` paths at an S3-compatible store.

    No defaults are set. Omitted credentials fall back to Hadoop's credential provider chain.
    """
    if bool(access_key) != bool(secret_key):
        raise ValueError("an access key and a secret key must be given together")
    options = {}
    if endpoint:
        options["endpoint"] = endpoint
        options["path.style.access"] = "true"
        options["connection.ssl.enabled"] = (
            "false" if endpoint.startswith("http://") else "true"
        )
    if access_key:
        options["access.key"] = access_key
        options["secret.key"] = secret_key
    return {f"spark.hadoop.fs.s3a.{key}": value for key, value in options.items()}


_override_lock = threading.Lock()
_override_ref_counts: Counter = Counter()
_overridden_values: dict = {}


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block.

    Overrides are reference-counted across threads: the last to exit restores the original value.
    """
    with _override_lock:
        for key, value in settings.items():
            if not _override_ref_counts[spark, key]:
                _overridden_values[spark, key] = spark.conf.get(key, None)
            _override_ref_counts[spark, key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _override_lock:
            for key in settings:
                _override_ref_counts[spark, key] -= 1
                if _override_ref_counts[spark, key]:
                    continue
                del _override_ref_counts[spark, key]
                original = _overridden_values.pop((spark, key))
                if original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle.

    Actions inherit the caller's job group and tags. All of them finish before an error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
