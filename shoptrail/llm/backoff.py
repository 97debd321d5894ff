"""Text scoring with an n-gram model represented as a weighted backoff automaton.

The model interpolates each order with the next lower one under a Dirichlet prior (MacKay and Peto,
1995): P(w | h) = (c(h w) + prior * P(w | h without its first word)) / (c(h) + prior). The base case
is a unigram model with add-one smoothing and one extra class for all out-of-vocabulary (OOV) words.

The automaton for a large corpus does not fit on a single machine. Each block of documents therefore
looks up the corpus counts of its own n-grams and builds only the states and arcs it can reach.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, lit, zeroifnull

from shoptrail.llm.batches import (
    sizes_to_offsets,
    columns_to_ddl,
    map_chunks,
    concat_ranges,
    segment_sums,
)
from shoptrail.llm.steps import freeing_shuffles
from shoptrail.llm.tally import with_corpus_totals
from shoptrail.llm.words import TokenizedTexts, extend_ngram_hashes

# The boundary token marks the end of one text and is the initial context of the next.
BOUNDARY_HASH = np.uint64(0x5851F42D4C957F2D)
LANE_TOKENS = 128


@dataclass(frozen=True)
class BackoffModel:
    order: int
    prior: float
    train_tokens: int
    vocabulary: int

    def word_chance(self, count):
        return (count + 1) / (self.train_tokens + self.vocabulary + 1)


def score_texts(
    docs_df: DataFrame, train: Column, order: int = 2, prior: float = 2_000
) -> DataFrame:
    """Fit the model on the rows where ``train`` is true, and score every ``text`` in full.

    Tokens are the ASCII-lowercased words plus one end-of-text token. Each output row has ``doc_id``,
    ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and the
    log10 probabilities ``base_score`` (unigram model) and ``score`` (backoff automaton).
    All n-grams in the training rows are counted. N-grams are identified by 64-bit hashes.

    A null text is treated as empty, so it has only the end-of-text token. A null ``train`` is
    treated as false. Duplicate rows are counted and scored separately, and ids are passed through
    unchanged, including nulls. With no training rows every score is 0. Empty input produces empty
    output, and extra columns are ignored.
    """
    if order < 2 or prior <= 0:
        raise ValueError("the order must be at least 2, and the prior positive")
    rows = docs_df.select(
        "doc_id", "text", coalesce(train, lit(False)).alias("trained")
    )
    model = BackoffModel(
        order, prior, *_count_tokens(rows.where("trained").select("text"))
    )
    ddl = (
        f"{columns_to_ddl(rows, 'doc_id', 'trained')}, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double"
    )
    return with_corpus_totals(rows, partial(_NgramBlock, model), ddl)


def _count_tokens(texts_df: DataFrame) -> tuple[int, int]:
    """Return the total and distinct token counts."""

    def count_chunk_tokens(chunk: pa.RecordBatch) -> list:
        tokens = np.append(
            TokenizedTexts(chunk["text"]).hashes, np.full(len(chunk), BOUNDARY_HASH)
        )
        return list(np.unique(tokens.view(np.int64), return_counts=True))

    counts_df = map_chunks(texts_df, count_chunk_tokens, "token long, n long")
    with freeing_shuffles(texts_df.sparkSession):
        [totals] = counts_df.agg(
            zeroifnull(F.sum("n")), count_distinct("token")
        ).collect()
    return tuple(totals)


@dataclass(frozen=True)
class NgramAutomaton:
    """Automaton whose states are histories, indexed by n-gram id. The last is the empty history."""

    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @property
    def root(self) -> int:
        return len(self.failure_targets) - 1

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by one token and return the transition weights.

        Failure arcs are followed until an arc matches. The root's failure arc consumes the token
        as an OOV word.
        """
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(states[pending] * self.root + tokens[pending])
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            unmatched = pending[arcs < 0]
            weights[matched] += self.arc_weights[matched_arcs]
            states[matched] = self.arc_targets[matched_arcs]
            pending = unmatched[states[unmatched] != self.root]
            weights[unmatched] += self.failure_weights[states[unmatched]]
            states[unmatched] = self.failure_targets[states[unmatched]]
        return weights

    def traverse(self, tokens: np.ndarray, context_size: int) -> np.ndarray:
        """Return the log10 probability of each token after the leading boundary token.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        ``context_size`` tokens, so each lane reads those first to recover its exact initial state.
        """
        lane_starts = np.arange(1, len(tokens), LANE_TOKENS)
        states = np.full(len(lane_starts), self.root)
        step_weights = [
            self.step(states, tokens.take(lane_starts + offset, mode="clip"))
            for offset in range(-context_size, LANE_TOKENS)
        ]
        return np.stack(step_weights[context_size:], axis=1).ravel()[: len(tokens) - 1]


class _NgramBlock:
    """Documents concatenated into a token stream, with the n-grams of every order ending at each token."""

    def __init__(self, model: BackoffModel, rows: pa.RecordBatch) -> None:
        self.model, self.rows = model, rows
        words = TokenizedTexts(rows["text"])
        self.lengths = words.counts + 1
        token_hashes = np.insert(words.hashes, words.bounds, BOUNDARY_HASH)
        is_train_doc = rows["trained"].to_numpy(zero_copy_only=False)
        is_train_token = np.append(False, np.repeat(is_train_doc, self.lengths))
        context_sizes = np.append(
            0, concat_ranges(np.ones_like(self.lengths), self.lengths)
        )
        self.ends = [context_sizes >= size for size in range(model.order)]

        ngram_hashes = [token_hashes]
        while len(ngram_hashes) < model.order:
            ngram_hashes.append(
                extend_ngram_hashes(np.roll(ngram_hashes[-1], 1), token_hashes)
            )
        self.keys = np.concatenate(
            [hashes[mask] for hashes, mask in zip(ngram_hashes, self.ends)]
        )
        self.weights = np.concatenate([is_train_token[mask] for mask in self.ends])

    def finish(self, key_ids: np.ndarray, totals: np.ndarray) -> list:
        tokens = key_ids[: len(self.ends[0])]
        log_probs = self._automaton(key_ids, totals).traverse(
            tokens, self.model.order - 1
        )
        counts = totals[tokens[1:]]
        offsets = sizes_to_offsets(self.lengths)
        return [
            self.rows["doc_id"],
            self.rows["trained"],
            self.lengths,
            segment_sums(counts > 0, offsets),
            np.full(len(self.rows), self.model.train_tokens),
            np.add.reduceat(np.log10(self.model.word_chance(counts)), offsets[:-1]),
            np.add.reduceat(log_probs, offsets[:-1]),
        ]

    def _automaton(self, key_ids: np.ndarray, totals: np.ndarray) -> NgramAutomaton:
        """Build the automaton by smoothing counts order by order. Each training n-gram becomes an arc."""
        prior, root = self.model.prior, len(totals)
        tokens, *higher_orders = np.split(
            key_ids, np.cumsum([mask.sum() for mask in self.ends[:-1]])
        )
        sources = np.full(root, root)
        failure_targets = np.full(root + 1, root)
        labels, targets = np.arange(root), np.arange(root)
        probs = self.model.word_chance(totals)

        lower_order_ids = tokens.copy()
        for order, (ngrams, mask) in enumerate(
            zip(higher_orders, self.ends[1:]), start=2
        ):
            positions = np.flatnonzero(mask)
            history = lower_order_ids[positions - 1]
            suffix = lower_order_ids[positions]
            sources[ngrams], failure_targets[ngrams], labels[ngrams] = (
                history,
                suffix,
                tokens[positions],
            )
            probs[ngrams] = (totals[ngrams] + prior * probs[suffix]) / (
                totals[history] + prior
            )
            is_state = (order < self.model.order) & (tokens[positions] != tokens[0])
            targets[ngrams] = np.where(is_state, ngrams, targets[suffix])
            lower_order_ids[positions] = ngrams

        seen = np.flatnonzero(totals)
        oov_prob = self.model.word_chance(0)
        return NgramAutomaton(
            arcs=pd.Index(sources[seen] * root + labels[seen]),
            arc_weights=np.log10(probs[seen]),
            arc_targets=targets[seen],
            failure_weights=np.log10(np.append(prior / (totals + prior), oov_prob)),
            failure_targets=failure_targets,
        )
