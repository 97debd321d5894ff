"""Readers for the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import apply_required_settings
from shoptrail.sources import files

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}
TASK_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's documented columns, preserving their stored types."""
    apply_required_settings(spark)
    return spark.read.parquet(files.join(str(data_dir), f"{name}.parquet")).select(
        *TABLE_COLUMNS[name]
    )


def read_table_rebalanced(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but for expensive per-row transformations that do not shuffle.

    Repartition only if the table consists of a few small files, which would leave most cores idle.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    needs_repartition = (
        size_bytes < parallelism * TASK_BYTES
        and 2 * len(df.inputFiles()) <= parallelism
    )
    return df.repartition(parallelism) if needs_repartition else df
