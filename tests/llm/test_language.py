import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import language, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    read_rows,
    with_clashing_columns,
)
from tests.support import rows

LABELLED = [
    (1, "the cat sat on the mat with the other cats", "en"),
    (2, "der Hund schläft unter dem großen Küchentisch", "de"),
    (3, "кошка спит на тёплом окне", "ru"),
    (4, "no language is given here", None),
    (5, "1234", "zxx"),
    (6, None, "en"),
]


def reference_bundled_vector(text, dimensions):
    letters = [char if char.isalpha() else " " for char in f" {(text or '').lower()} "]
    vectors = {
        char: language.letter_vector(char, dimensions).astype(int)
        for char in set(letters)
    }
    total = np.zeros(dimensions, int)
    for first, second, third in zip(letters, letters[1:], letters[2:]):
        if second != " ":
            total += (
                np.roll(vectors[first], 2)
                * np.roll(vectors[second], 1)
                * vectors[third]
            )
    return total


def test_trigram_vector_sums_match_reference():
    actual = language.sum_trigram_vectors(
        pa.array(EDGE_CASE_TEXTS), np.arange(len(EDGE_CASE_TEXTS)), 64, np.float32
    )
    assert np.array_equal(
        actual, [reference_bundled_vector(text, 64) for text in EDGE_CASE_TEXTS]
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.language_id(spark, sample_dir).collect()
    correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and len(correct) > 150
    assert sum(correct) >= 0.98 * len(correct)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    prototypes = language.learn_prototypes(
        with_clashing_columns(documents(spark, LABELLED))
    )
    assert prototypes.languages == ("de", "en", "ru")
    docs = with_clashing_columns(
        documents(spark, [*edge_case_rows(), (200, "ТЁПЛАЯ КОШКА")])
    )
    predictions = rows(language.identify_languages(docs, prototypes))
    assert len(predictions) == len(edge_case_rows()) + 1
    undetermined = [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ]
    assert undetermined == [(doc_id, 0) for doc_id in (0, 1, 2, 9, None)]
    assert [row[1] for row in predictions if row[0] == 200] == ["ru"]


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    predictions = language.identify_languages(docs, language.learn_prototypes(docs))
    assert rows(predictions) == [(1, "a", 1.0), (2, "a", 1.0)]


def test_prototypes_do_not_depend_on_partitioning(spark):
    docs = documents(spark, LABELLED * 3)
    single_partition, multi_partition = (
        language.learn_prototypes(docs.repartition(count)) for count in (1, 5)
    )
    assert np.array_equal(single_partition.vectors, multi_partition.vectors)


def test_language_is_undetermined_without_labels(
    spark, odd_corpus_dir, empty_corpus_dir
):
    assert set(rows(queries.language_id(spark, odd_corpus_dir), "lang_pred")) == {
        ("und",)
    }
    assert queries.language_id(spark, empty_corpus_dir).isEmpty()


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="no column of languages"):
        language.learn_prototypes(documents(spark, LABELLED))
