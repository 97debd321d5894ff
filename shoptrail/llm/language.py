"""Language identification with hyperdimensional vectors (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram vector is the element-wise product
of its letter vectors, each rotated by its position. Trigram vectors are summed into a text profile,
and text profiles into a language prototype. The predicted language is the one with the highest
cosine similarity.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    posexplode,
    sort_array,
    struct,
)

from shoptrail.llm.batches import as_binary, columns_to_ddl, to_list_array, map_chunks

DIMENSIONS = 2_048
MAX_LANGUAGES = 1_000
UNDETERMINED = "und"
_TRIGRAM_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class Prototypes:
    """Language prototypes, with one row of ``vectors`` per language in alphabetical order."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def learn_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> Prototypes:
    """Build one prototype per ``lang`` by summing the profile of each full ``text``.

    Tasks pre-aggregate their rows, so a dominant language does not cause skew. Sums are integers
    and do not depend on partitioning. Rows with a null language or no letters are ignored, and
    duplicate rows are counted each time.
    """

    def compute_partial_sums(batch: pa.RecordBatch) -> list:
        languages = batch["lang"].dictionary_encode()
        vectors = sum_trigram_vectors(
            batch["text"], languages.indices.to_numpy(), dimensions, np.float64
        )
        offsets = np.arange(len(vectors) + 1) * dimensions
        return [
            languages.dictionary,
            to_list_array(vectors.astype(np.int64).ravel(), offsets),
        ]

    labelled_docs = docs.select("lang", "text").filter(col("lang").isNotNull())
    prototype_rows = (
        map_chunks(
            labelled_docs, compute_partial_sums, "lang string, vector array<long>"
        )
        .select("lang", posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("place", "value")))["value"].alias("vector")
        )
        .filter(exists("vector", lambda value: value != 0))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it is no column of languages"
        )
    vectors = np.array([row.vector for row in prototype_rows], np.float64).reshape(
        -1, dimensions
    )
    return Prototypes(tuple(row.lang for row in prototype_rows), vectors)


def identify_languages(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Predict the language of each full ``text``, returning ``doc_id``, ``lang_pred``, ``score``.

    ``score`` is the cosine similarity to the nearest prototype, floored at 0. Ties resolve to the
    first language. The result is ``und`` with score 0 if the text is null or has no letters, or if
    there are no prototypes. Duplicate rows and null ids are preserved, empty input produces empty
    output, and no other columns are read.
    """
    labels = np.array([*prototypes.languages, UNDETERMINED], object)
    prototypes_bc = docs.sparkSession.sparkContext.broadcast(
        _l2_normalize(prototypes.vectors)
    )

    def predict_batch(batch: pa.RecordBatch) -> list:
        text_idx = np.arange(len(batch))
        profiles = sum_trigram_vectors(
            batch["text"], text_idx, prototypes_bc.value.shape[1], np.float32
        )
        similarities = (
            _l2_normalize(profiles.astype(np.float64)) @ prototypes_bc.value.T
        )
        undetermined_scores = np.where(profiles.any(axis=1), -np.inf, np.inf)
        best_idx = np.column_stack([similarities, undetermined_scores]).argmax(axis=1)
        return [
            batch["doc_id"],
            labels[best_idx],
            similarities.max(axis=1, initial=0).round(12),
        ]

    doc_texts = docs.select("doc_id", "text")
    schema = f"{columns_to_ddl(doc_texts, 'doc_id')}, lang_pred string, score double"
    return map_chunks(doc_texts, predict_batch, schema)


def letter_vector(letter: str, dimensions: int) -> np.ndarray:
    """Hash a letter to a +1/-1 vector, which supports any script without a shared lookup table."""
    digest = hashlib.shake_128(letter.encode()).digest(-(-dimensions // 8))
    return (
        np.unpackbits(np.frombuffer(digest, np.uint8), count=dimensions).astype(np.int8)
        * 2
        - 1
    )


def sum_trigram_vectors(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int, dtype
) -> np.ndarray:
    """Sum the vectors of the trigrams centred on each letter, returning one vector per group.

    Case is ignored and non-letters are treated as spaces. Trigrams are counted first, so the sum
    reduces to multiplying count matrices by bounded-size batches of trigram vectors.
    """
    alphabet, trigrams, trigram_groups, counts = _trigram_counts(texts, group_ids)
    letter_vectors = np.stack(
        [letter_vector(letter, dimensions) for letter in alphabet]
    )
    left_vectors = np.roll(letter_vectors, 2, axis=1)
    middle_vectors = np.roll(letter_vectors, 1, axis=1)
    unique_trigrams, trigram_idx = np.unique(trigrams, return_inverse=True)

    sums = np.zeros((group_ids.max() + 1, dimensions), dtype)
    for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
        batch = unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE]
        left, middle, right = np.unravel_index(batch, (len(alphabet),) * 3)
        batch_slice = slice(*np.searchsorted(trigram_idx, [start, start + len(batch)]))
        weights = np.zeros((len(sums), len(batch)), dtype)
        weights[trigram_groups[batch_slice], trigram_idx[batch_slice] - start] = counts[
            batch_slice
        ]
        sums += weights @ (
            left_vectors[left] * middle_vectors[middle] * letter_vectors[right]
        ).astype(dtype)
    return sums


def _trigram_counts(texts: pa.Array, group_ids: np.ndarray) -> tuple:
    """Return the alphabet and arrays of trigrams, group ids and counts, sorted by trigram."""
    padded = [
        f" {text.decode(errors='replace').lower()} "
        for text in as_binary(texts).to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    alphabet = [
        " ",
        *filter(str.isalpha, map(chr, np.flatnonzero(np.bincount(code_points)))),
    ]
    symbol_lookup = np.zeros(code_points.max() + 1, np.int64)
    symbol_lookup[list(map(ord, alphabet))] = range(len(alphabet))
    symbols = symbol_lookup[code_points]
    alphabet_size = len(alphabet)
    n_groups = int(group_ids.max()) + 1

    trigrams = (symbols[:-2] * alphabet_size + symbols[1:-1]) * alphabet_size + symbols[
        2:
    ]
    packed_keys = (
        trigrams * n_groups + np.repeat(group_ids, list(map(len, padded)))[1:-1]
    )
    packed_keys, counts = np.unique(packed_keys[symbols[1:-1] > 0], return_counts=True)
    return alphabet, *np.divmod(packed_keys, n_groups), counts


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
