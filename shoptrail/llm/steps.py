"""Fingerprint, join and shuffle helpers shared by corpus-wide jobs."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, sha2, struct, substring, unhex

from shoptrail.llm.expressions import null_to_empty
from shoptrail.operators.skew import salted_join
from shoptrail.session import overriding
from shoptrail.sources.scratch import stored

MAX_BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 64


def fingerprint() -> Column:
    """Return a 128-bit hash of ``text``, used to find duplicates without shuffling the text."""
    return unhex(substring(sha2(null_to_empty("text"), 256), 1, 32))


def freeing_shuffles(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark cleans up shuffle files after each action."""
    return overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _fits_broadcast_limit(rows: DataFrame, row_bytes: Column | int) -> bool:
    estimated_bytes = (
        rows.agg(F.sum(lit(row_bytes) + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return estimated_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of narrow rows if it fits the size limit."""
    return broadcast(rows) if _fits_broadcast_limit(rows, 0) else rows


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    key: list[str],
    size: str,
    how: str = "inner",
    row_bytes: Column | int = 0,
) -> DataFrame:
    """Join a materialized summary, broadcasting it if small enough or else salting its hot keys."""
    if _fits_broadcast_limit(summary, row_bytes):
        return rows.join(broadcast(summary), key, how)
    return salted_join(rows, summary, key, size, how)


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``doc_keys`` on ``doc_id`` (null-safe) and ``fingerprint``.

    The join key includes the id, so a large group of duplicates does not cause skew.
    """
    return _join_on_document_key(docs, doc_keys, "left_anti")


def only(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents that match ``doc_keys``, the complement of ``exclude_documents``."""
    return _join_on_document_key(docs, doc_keys, "left_semi")


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(stored(doc_keys.select("doc_id", "fingerprint"))).alias(
        "listed"
    )
    keyed = docs.select(
        struct("*").alias("row"), "doc_id", fingerprint().alias("fingerprint")
    )
    join_condition = expr(
        "own.doc_id <=> listed.doc_id AND own.fingerprint = listed.fingerprint"
    )
    return keyed.alias("own").join(keys, join_condition, how).select("row.*")
