import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptrail.llm import queries, tally
from shoptrail.llm.backoff import score_texts
from tests.llm.support import (
    documents,
    edge_case_rows,
    get_executed_plan,
    read_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, rows

START, END = object(), object()


class ReferenceModel:
    """Interpolated n-gram model computed directly from its formula, without an automaton."""

    def __init__(self, texts, order, prior):
        self.order, self.prior = order, prior
        self.counts, self.contexts = Counter(), Counter()
        for text in texts:
            for history, token in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], token] += 1
                    self.contexts[history[start:]] += 1
        self.vocabulary = [token for history, token in self.counts if not history]

    def events(self, text):
        tokens = [START, *split_words(text), END]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def chance(self, history, token):
        if not history:
            return (self.counts[(), token] + 1) / (
                self.contexts[()] + len(self.vocabulary) + 1
            )
        pseudo_count = self.prior * self.chance(history[1:], token)
        return (self.counts[history, token] + pseudo_count) / (
            self.contexts[history] + self.prior
        )

    def scored(self, text):
        ngrams = self.events(text)
        return (
            len(ngrams),
            sum(self.counts[(), token] > 0 for _, token in ngrams),
            self.contexts[()],
            math.fsum(math.log10(self.chance((), token)) for _, token in ngrams),
            math.fsum(math.log10(self.chance(*ngram)) for ngram in ngrams),
        )


def test_scores_match_reference_model(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents", "doc_id", "text")
    held_out_mask = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in docs
    ]
    model = ReferenceModel(
        [text for (_, text), held_out in zip(docs, held_out_mask) if not held_out],
        2,
        2_000,
    )
    expected = [
        (doc_id, held_out, *model.scored(text))
        for (doc_id, text), held_out in zip(docs, held_out_mask)
    ]
    assert_same_rows(queries.lm_scoring(spark, corpus_dir).collect(), expected)


@pytest.mark.parametrize("order", [2, 3, 5])
def test_higher_orders_match_reference_across_small_blocks(spark, monkeypatch, order):
    monkeypatch.setattr(tally, "BLOCK_BYTES", 20_000)
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices("abcd", k=rng.randrange(400) // 3)) for _ in range(60)
    ]
    docs = [*edge_case_rows(), *enumerate(texts, 200)]
    train_mask = [doc_id is not None and doc_id % 3 > 0 for doc_id, _ in docs]
    model = ReferenceModel(
        [text for (_, text), is_train in zip(docs, train_mask) if is_train], order, 1.5
    )
    df = with_clashing_columns(documents(spark, docs))
    assert_same_rows(
        score_texts(df, col("doc_id") % 3 > 0, order, 1.5).collect(),
        [
            (doc_id, is_train, *model.scored(text))
            for (doc_id, text), is_train in zip(docs, train_mask)
        ],
    )


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(["a b a", "b b c", ""], 3, 2.0)
    for history in [(START,), (START, "a"), ("b", "b"), ("c", "new")]:
        probabilities = (
            model.chance(history, token) for token in [*model.vocabulary, "unknown"]
        )
        assert sum(probabilities) == pytest.approx(1)


def test_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    held_out = queries.lm_scoring(spark, sample_dir).filter("held_out")
    assert held_out.agg(F.sum("score") > F.sum("base_score")).first()[0]


def test_scores_are_zero_without_training_rows(spark):
    scored = score_texts(documents(spark, [(1, "a b"), (2, None)]), lit(False))
    assert rows(scored) == [
        (1, False, 3, 0, 0, 0.0, 0.0),
        (2, False, 1, 0, 0, 0.0, 0.0),
    ]


def test_plan_shuffles_texts_once_without_broadcast(spark, odd_corpus_dir):
    scored = queries.lm_scoring(spark, odd_corpus_dir)
    scored.collect()
    final_plan = get_executed_plan(scored).partition("== Initial Plan ==")[0]
    assert (final_plan.count("- Exchange"), final_plan.count("- ReusedExchange")) == (
        3,
        1,
    )
    assert "Broadcast" not in final_plan
