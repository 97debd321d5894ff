"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoptrail.schemas import Columns, ddl
from shoptrail.sources import files


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shoptrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that exists for the lifetime of the application."""
    uri = files.join(get_scratch_root(spark), f"shoptrail-{purpose}-{uuid.uuid4().hex}")
    files.Folder(spark, uri).create_temporary()
    return uri


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and preserving its partitioning."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table and read it back.

    Unlike a checkpoint, the table has size statistics and supports column pruning, so Spark
    broadcasts it based on its actual size. Materialize an aggregate before joining it back to its
    source: Spark's skew join optimization only applies when both sides are shuffled for the join.
    """
    path = files.join(create_scratch_folder(rows.sparkSession, "rows"), "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. one per run date) without Python workers."""
    rows = list(rows)
    if not rows:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)
    arrow_table = pa.table(dict(zip(columns, map(list, zip(*rows)))))
    return spark.createDataFrame(arrow_table, ddl(columns))
