"""Cluster near-duplicate documents using an exact Jaccard self-join on word shingles.

Exact duplicates are removed first. PartEnum signatures are generated for each distinct text and
counted across the corpus, and each text keeps only its rarest. Texts that share one of these
signatures become candidate pairs and are then verified.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnull,
    monotonically_increasing_id,
    size,
    struct,
)

from shoptrail.llm import batches, tiles
from shoptrail.llm.partenum import Signatures, Similarity
from shoptrail.llm.steps import (
    fingerprint,
    freeing_shuffles,
    join_summary,
    only,
    exclude_documents,
)
from shoptrail.llm.tally import with_corpus_totals
from shoptrail.operators.skew import salted_join
from shoptrail.sources.scratch import stored

_CANDIDATE_COLUMNS = ["node", "n_shingles", "prefix", "text"]


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster documents into connected components by the similarity of their full texts.

    For each row, return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id),
    the text's ``fingerprint``, and ``leads`` (whether it is the cluster's canonical document).
    ASCII letters are lowercased, a text shorter than the shingle size forms a single shingle, and
    shingles are compared by 64-bit hash. The similarity threshold is inclusive.

    Null texts and texts without words never match, even each other. Duplicate rows are preserved,
    and matching depends only on text, not ids. Null ids sort last, and ties on id are broken by the
    lowest fingerprint. Empty input produces empty output. Extra columns are ignored.
    """
    with freeing_shuffles(docs.sparkSession):
        doc_keys = stored(docs.select("doc_id", fingerprint().alias("fingerprint")))
        agg_exprs = F.min("doc_id").alias("first_id"), count("*").alias("copies")
        text_stats = stored(doc_keys.groupBy("fingerprint").agg(*agg_exprs))
        duplicates = join_summary(
            doc_keys, text_stats.where("copies > 1"), ["fingerprint"], "copies"
        )
        deduped = exclude_documents(
            docs.select("doc_id", "text"), duplicates.where("NOT doc_id <=> first_id")
        )
        prefixed_sets = stored(_build_prefixed_sets(deduped, similarity))

        labels = tiles.components(
            stored(_find_candidates(prefixed_sets, similarity)), similarity
        )
        texts = stored(
            prefixed_sets.select("node", "fingerprint", "n_shingles")
            .join(labels, "node", "left")
            .join(text_stats, "fingerprint")
        )
        sort_key = struct(
            isnull("first_id").alias("has_no_id"), "first_id", "fingerprint"
        )
        clusters = texts.where("label IS NOT NULL").groupBy("label")
        clusters = stored(
            clusters.agg(F.min(sort_key).alias("leader"), count("*").alias("size"))
        )
        texts = texts.withColumn("label", coalesce("label", "node"))
        texts = join_summary(texts, clusters, ["label"], "size", "left")
        texts = stored(texts.withColumn("leader", coalesce("leader", sort_key)))

    return salted_join(doc_keys, texts, ["fingerprint"], "copies").selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_shingles > 0, leader.first_id, doc_id) AS component_id",
        "fingerprint",
        "n_shingles = 0 OR doc_id <=> component_id AND fingerprint = leader.fingerprint AS leads",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the canonical documents from ``cluster_near_duplicates``, preserving all columns.

    Canonical rows are deduplicated on id and text. Texts without words are always kept.
    """
    clusters = cluster_near_duplicates(docs, similarity).where("n_shingles > 0")
    key_counts = stored(clusters.groupBy("doc_id", "fingerprint", "leads").count())
    unique_docs = exclude_documents(docs, key_counts.where("NOT leads OR count > 1"))
    duplicate_keys = key_counts.where("count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        only(docs, duplicate_keys.where("leads")).dropDuplicates(["doc_id", "text"])
    )


class _SignatureBlock:
    """Batch of distinct texts and their signatures. Texts that cannot match are output as null."""

    weights = None

    def __init__(self, similarity: Similarity, rows: pa.RecordBatch) -> None:
        self.rows = rows.filter(
            ~pd.Index(rows["fingerprint"].to_numpy(False)).duplicated()
        )
        self.signatures = Signatures(*similarity.sets_of(self.rows["text"]), similarity)
        self.keys = self.signatures.values

    def finish(self, key_indices: np.ndarray, totals: np.ndarray) -> list:
        prefixes, offsets = self.signatures.prefixes(totals[key_indices])
        return [
            self.rows["fingerprint"],
            self.signatures.sizes,
            batches.to_list_array(prefixes.view(np.int64), offsets),
            pc.if_else(np.diff(offsets) > 0, self.rows["text"], None),
        ]


def _build_prefixed_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    # 32-bit keys are safe: frequencies only rank signatures, and collisions never undercount.
    prefixed_sets = with_corpus_totals(
        docs.select(fingerprint().alias("fingerprint"), "text"),
        partial(_SignatureBlock, similarity),
        "fingerprint binary, n_shingles long, prefix array<long>, text string",
        key_type=np.uint32,
    )
    return prefixed_sets.withColumn("node", monotonically_increasing_id())


class _ShingleBlock:
    """Batch of candidates and their shingles. Drops candidates with too few shared shingles."""

    weights = None

    def __init__(self, similarity: Similarity, rows: pa.RecordBatch) -> None:
        self.similarity, self.rows = similarity, rows
        self.keys, self.bounds = similarity.sets_of(rows["text"])

    def finish(self, key_indices: np.ndarray, totals: np.ndarray) -> list:
        max_overlap = batches.segment_sums(totals[key_indices] > 1, self.bounds)
        can_match = self.similarity.links(
            max_overlap, np.diff(self.bounds), max_overlap
        )
        return [
            *self.rows.select(_CANDIDATE_COLUMNS).filter(can_match).columns,
            max_overlap[can_match],
        ]


def _find_candidates(prefixed_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return bucketed candidate texts with ``shareable``, an upper bound on their shingle overlap.

    Texts that quote the same passage share buckets even if they are otherwise unrelated. Pruning on
    this bound avoids comparing all of them pairwise.
    """
    candidates = prefixed_sets.where(size("prefix") > 0).select(_CANDIDATE_COLUMNS)
    schema = f"{batches.columns_to_ddl(candidates, '*')}, shareable long"
    return with_corpus_totals(
        candidates, partial(_ShingleBlock, similarity), schema, np.uint32
    )
