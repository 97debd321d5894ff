"""From raw documents to token ids: filter, deduplicate, decontaminate, mask secrets and encode.

Each stage consumes the full output of the previous one. Its result is written to shared storage
and read back, so losing an executor only triggers recomputation within the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from shoptrail.llm import bpe, decontamination, jaccard, quality, secrets
from shoptrail.llm.tables import TABLE_COLUMNS, read_table_rebalanced, read_table
from shoptrail.session import apply_required_settings
from shoptrail.sources.scratch import stored


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Select only the document schema's columns, to avoid collisions with those a stage adds."""
    apply_required_settings(docs.sparkSession)
    return docs.select(
        *(name for name in TABLE_COLUMNS["documents"] if name in docs.columns)
    )


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return _select_document_columns(
        quality.apply_rules(_select_document_columns(docs)).filter("kept")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group of exact and near duplicates, and all texts without words."""
    return jaccard.drop_near_duplicates(_select_document_columns(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(_select_document_columns(docs), benchmark)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in each document. Documents without secrets pass through unchanged."""
    masked = secrets.mask_secrets(_select_document_columns(docs))
    length = when(size("secrets") > 0, F.length("text")).otherwise(col("n_chars"))
    return _select_document_columns(
        masked.withColumn("n_chars", length) if "n_chars" in docs.columns else masked
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` and their decoded ``text``. Null text has no ids."""
    return bpe.round_trip(docs).select(
        "doc_id", col("decoded").alias("text"), "n_tokens", "ids"
    )


STAGES = [
    ("quality_rules", keep_good_prose),
    ("jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. An empty table gives an empty result."""
    docs = read_table_rebalanced(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
