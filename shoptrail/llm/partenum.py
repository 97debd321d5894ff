"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for shingle sets.

Two sets with a Jaccard similarity of at least t differ in at most k = a (1 - t) / t elements, where
a is the size of the smaller set. Sizes are bucketed into power-of-two bands, and each pair is
matched in the band of its smaller set. A band partitions the shingle domain into more than k / 2
groups of three cells. By the pigeonhole principle, some group contains at most one difference, so
two of its cells are identical in both sets. Each pair of cells in a group forms a signature, so
similar sets always share a signature.

Prefix filtering keeps most signatures out of the join. In ascending frequency order, a set's first
shared signature appears within the budget of k differences, so only that prefix is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from shoptrail.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from shoptrail.llm.words import TokenizedTexts, extend_ngram_hashes, mix64

CELLS_PER_GROUP = 3

# Groups per allowed difference. Correctness needs more than 0.5, and the headroom lets a prefix end
# before it reaches empty or boilerplate signatures.
GROUPS_PER_DIFFERENCE = 0.675


@dataclass(frozen=True)
class Similarity:
    """Match criterion: shingle sets must have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
        shingles, offsets = TokenizedTexts(texts).shingles(self.shingle_words)
        is_first = ~pd.Index(
            extend_ngram_hashes(
                offsets_to_segment_ids(offsets).view(np.uint64), shingles
            )
        ).duplicated()
        return shingles[is_first], sizes_to_offsets(is_first)[offsets]

    def max_differences(self, smaller_size: np.ndarray) -> np.ndarray:
        return smaller_size * (100 - self.percent) // self.percent

    def links(self, overlap: np.ndarray, size, other_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_sizes - overlap)


class Signatures:
    """Signatures for a batch of sets, in each band that could hold a smaller or equal-size match."""

    def __init__(
        self, shingles: np.ndarray, offsets: np.ndarray, similarity: Similarity
    ) -> None:
        self.sizes = np.diff(offsets)
        min_band = _size_band(-(-self.sizes * similarity.percent // 100))
        max_band = _size_band(self.sizes)
        band_counts = (max_band - min_band + 1) * (self.sizes > 0)
        # Each entry is a (set, band) pair.
        self._set_of_entry = offsets_to_segment_ids(sizes_to_offsets(band_counts))
        bands = concat_ranges(min_band, band_counts)
        sizes = self.sizes[self._set_of_entry]
        band_max_sizes = (2 << bands) - 1
        self._allowed = similarity.max_differences(np.minimum(sizes, band_max_sizes))
        n_groups = (
            similarity.max_differences(band_max_sizes) * GROUPS_PER_DIFFERENCE
        ).astype(np.int64) + 1
        n_cells = n_groups * CELLS_PER_GROUP
        self._bounds = sizes_to_offsets(n_cells)

        elements = shingles[concat_ranges(offsets[self._set_of_entry], sizes)]
        cell_idx = (elements >> np.uint64(33)).view(np.int64) * np.repeat(
            n_cells, sizes
        ) >> 31
        cell_hashes = np.zeros(self._bounds[-1], np.uint64)
        np.add.at(
            cell_hashes, cell_idx + np.repeat(self._bounds[:-1], sizes), mix64(elements)
        )
        group_hashes = sum(
            cell_hashes[i::CELLS_PER_GROUP] for i in range(CELLS_PER_GROUP)
        )
        pair_hashes = np.repeat(group_hashes, CELLS_PER_GROUP) - cell_hashes
        self.values = extend_ngram_hashes(
            concat_ranges(bands << 40, n_cells).view(np.uint64), pair_hashes
        )

    def prefixes(self, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's prefix signatures that also occur in another set, with offsets.

        One difference changes up to two of a group's signatures. Changing all three takes two.
        """
        n_unique = (frequencies == 1).reshape(-1, CELLS_PER_GROUP).sum(axis=1)
        group_differences = np.sign(n_unique) + (n_unique == CELLS_PER_GROUP)
        min_differences = segment_sums(
            group_differences, self._bounds // CELLS_PER_GROUP
        )
        candidate_entries = np.flatnonzero(min_differences <= self._allowed)

        n_cells = np.diff(self._bounds)[candidate_entries]
        sig_idx = concat_ranges(self._bounds[candidate_entries], n_cells)
        entry_idx = np.repeat(candidate_entries, n_cells)
        order = np.lexsort((self.values[sig_idx], frequencies[sig_idx], entry_idx))
        ranks = np.argsort(order).reshape(-1, CELLS_PER_GROUP)
        costs = np.zeros(len(sig_idx), np.int64)
        costs[ranks.min(axis=1)] = costs[ranks.max(axis=1)] = 1
        cum_costs = sizes_to_offsets(costs)
        prior_costs = cum_costs[:-1] - np.repeat(
            cum_costs[sizes_to_offsets(n_cells)[:-1]], n_cells
        )

        keep_mask = (prior_costs <= self._allowed[entry_idx]) & (
            frequencies[sig_idx[order]] > 1
        )
        prefix_sizes = np.bincount(
            self._set_of_entry[entry_idx[keep_mask]], minlength=len(self.sizes)
        )
        return self.values[sig_idx[order[keep_mask]]], sizes_to_offsets(prefix_sizes)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1
