"""Queries that run each corpus operator on a full table, replacing large outputs with hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    sort_array,
    transform,
)

from shoptrail.llm import (
    backoff,
    bpe,
    decontamination,
    jaccard,
    language,
    quality,
    secrets,
    templates,
    token_files,
)
from shoptrail.llm.tables import read_table_rebalanced, read_table
from shoptrail.sources.scratch import create_scratch_folder


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given holdout fold. False if ``doc_id`` is null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, rule violations and ``kept`` flag."""
    evaluated = quality.apply_rules(read_table_rebalanced(spark, data_dir, "documents"))
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four of five folds."""
    docs = read_table_rebalanced(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = language.identify_languages(
        docs, language.learn_prototypes(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, training on six of seven folds."""
    scores = backoff.score_texts(
        read_table(spark, data_dir, "documents"), train=~_in_fold(2, 7)
    )
    return scores.select(
        "doc_id", (~col("trained")).alias("held_out"), *scores.columns[2:]
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and hash of the matched item ids."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(*tables).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return templates.extract_main_text(read_table_rebalanced(spark, data_dir, "pages"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return bpe.round_trip(read_table_rebalanced(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a hash of the known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", *(span[name] for name in fields))
            ),
            ",",
        )

    known_kinds = [pattern.kind for pattern in secrets.KNOWN_PATTERNS]
    return secrets.find_secrets(
        read_table_rebalanced(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    clusters = jaccard.cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id")


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back their offsets, lengths and checksums."""
    output_dir = create_scratch_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), output_dir)
    return token_files.read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
