"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair encodes to
itself in isolation (van Antwerpen and Neubeck, 2024). A cheap greedy tokenization can therefore be
verified pairwise, and only words with an invalid pair fall back to sequential merging.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from shoptrail.llm.batches import sizes_to_offsets, offsets_to_segment_ids

_NEVER = np.iinfo(np.int64).max
_SYMBOL_BITS = 21


class SpeculativeBpe:
    """Batch BPE encoder. Words and tokens use the vocabulary's alphabet, one character per byte."""

    def __init__(self, vocab: dict[str, int], merges: list) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self.vocab = vocab
        self.size = max(vocab.values()) + 1
        self.merged = [vocab[left + right] for left, right in pairs]
        self.ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }

        self.born = np.full(self.size, -1)
        self.born[self.merged] = range(len(pairs))
        left_ids, right_ids = np.array(list(self.ranks), np.int64).reshape(-1, 2).T
        if len(set(self.merged)) < len(pairs) or np.any(
            np.maximum(self.born[left_ids], self.born[right_ids])
            >= np.arange(len(pairs))
        ):
            raise ValueError("each merge must make a new token from earlier ones")
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        self.left[self.merged], self.right[self.merged] = left_ids, right_ids
        self.pairs = pd.Index(left_ids * self.size + right_ids)
        self._build_trie(self._self_encoding(left_ids, right_ids))

    def _self_encoding(self, left_ids: np.ndarray, right_ids: np.ndarray) -> set[int]:
        """Return the token ids reachable by BPE merging. Only these may be proposed."""
        reachable_ids = {
            token_id for token, token_id in self.vocab.items() if len(token) == 1
        }
        valid_merges = self.compatible(left_ids, right_ids, np.arange(len(left_ids)))
        for token_id, (left, right), is_valid in zip(
            self.merged, self.ranks, valid_merges
        ):
            if is_valid and left in reachable_ids and right in reachable_ids:
                reachable_ids.add(token_id)
        return reachable_ids

    def _build_trie(self, reachable_ids: set[int]) -> None:
        edges: dict[int, int] = {}
        terminals = {}
        for token, token_id in self.vocab.items():
            if token_id in reachable_ids:
                node = -1
                for symbol in token:
                    node = edges.setdefault(
                        node << _SYMBOL_BITS | ord(symbol), len(edges)
                    )
                terminals[node] = token_id
        self.edges, self.token_at = pd.Index(list(edges)), np.full(len(edges), -1)
        self.token_at[list(terminals)] = list(terminals.values())

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words into a flat array of token ids and per-word offsets into it."""
        tokens, word_ids = self.propose(words)
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        is_valid = self.compatible(
            tokens[pairs], tokens[pairs + 1], np.full(len(pairs), _NEVER)
        )
        failed_words = np.unique(word_ids[pairs[~is_valid]])

        reencoded = [
            self.merge_exactly(words[word_id]) for word_id in failed_words.tolist()
        ]
        verified = ~np.isin(word_ids, failed_words)
        tokens = np.append(
            tokens[verified], [token for ids in reencoded for token in ids]
        )
        word_ids = np.append(
            word_ids[verified], np.repeat(failed_words, list(map(len, reencoded)))
        )
        ordered_tokens = tokens[np.argsort(word_ids, kind="stable")].astype(np.int64)
        return ordered_tokens, sizes_to_offsets(
            np.bincount(word_ids, minlength=len(words))
        )

    def propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest-prefix match, returning token ids and their word indices."""
        symbols = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = sizes_to_offsets(list(map(len, words)))
        word_ids = offsets_to_segment_ids(offsets)
        word_ends = offsets[1:][word_ids]

        longest_match = np.zeros(len(symbols), np.int64)
        match_ends = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        nodes = np.full(len(symbols), -1)
        depth = 0
        while len(starts):
            nodes = self.edges.get_indexer(
                nodes << _SYMBOL_BITS | symbols[starts + depth]
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            depth = depth + 1
            is_terminal = self.token_at[nodes] >= 0
            longest_match[starts[is_terminal]] = self.token_at[nodes[is_terminal]]
            match_ends[starts[is_terminal]] = starts[is_terminal] + depth
            has_next = starts + depth < word_ends[starts]
            starts, nodes = starts[has_next], nodes[has_next]

        is_token_start = np.zeros(len(symbols), bool)
        cursors = offsets[:-1]
        while len(cursors):
            is_token_start[cursors] = True
            cursors = match_ends[cursors][match_ends[cursors] < word_ends[cursors]]
        return longest_match[is_token_start], word_ids[is_token_start]

    def compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs whose boundary no merge ranked below ``rank_limits`` would cross.

        Undo the merges that produced both tokens in reverse order. At each step, the two boundary
        tokens must not have a merge that precedes the one just undone.
        """
        is_valid = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        while len(pending):
            boundary_ranks = self.pairs.get_indexer(left_ids * self.size + right_ids)
            has_conflict = (boundary_ranks >= 0) & (boundary_ranks < rank_limits)
            is_valid[pending[has_conflict]] = False
            active = ~has_conflict & (
                np.maximum(self.born[left_ids], self.born[right_ids]) >= 0
            )
            pending = pending[active]
            left_ids = left_ids[active]
            right_ids = right_ids[active]
            # Merges of equal rank are applied left to right.
            undo_left = self.born[left_ids] > self.born[right_ids]
            rank_limits = np.where(
                undo_left, self.born[left_ids], self.born[right_ids] + 1
            )
            left_ids = np.where(undo_left, self.right[left_ids], left_ids)
            right_ids = np.where(undo_left, right_ids, self.left[right_ids])
        return is_valid

    def merge_exactly(self, word: str) -> list[int]:
        """Merge the lowest-ranked pair until none remain. A heap keeps this fast for long words."""
        tokens: list = [*map(self.vocab.__getitem__, word), None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens)))
        get_rank = self.ranks.get
        ranks = map(get_rank, zip(tokens, tokens[1:]))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((tokens[pos], tokens[right_pos])) != rank:
                continue
            tokens[pos], tokens[right_pos] = self.merged[rank], None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                rank = get_rank((tokens[left], tokens[right]))
                if rank is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token is not None]
