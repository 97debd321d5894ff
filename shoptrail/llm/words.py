"""Vectorised 64-bit hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash

from shoptrail.llm.batches import as_binary, sizes_to_offsets, concat_ranges

SPACE = rb"[\x20\x09-\x0D]"
SPACE_OR_PUNCTUATION = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function for 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Return the hash of each n-gram after appending one word."""
    return mix64(ngram_hashes * _STRIDE + word_hashes)


class TokenizedTexts:
    """A batch of texts split into words, with ASCII letters lowercased. Null texts have no words.

    Separators are single ASCII bytes. The words of text ``i`` start at index ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = SPACE) -> None:
        raw_texts = as_binary(texts).to_pylist()
        self.data = b" ".join([b"", *raw_texts, b" " * 8]).lower()
        table = bytes(not re.match(separators, bytes([byte])) for byte in range(256))
        is_word_byte = np.frombuffer(self.data.translate(table), bool)
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(
            self.starts, sizes_to_offsets([len(text) + 1 for text in raw_texts])
        )
        self.counts = np.diff(self.bounds)
        self.hashes = self._hashed()

    def _hashed(self) -> np.ndarray:
        """Hash words in vectorised 8-byte blocks, and the few very long words individually."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts

        def read_blocks(word_indices, offset: int) -> np.ndarray:
            byte_masks = _PREFIX_BYTE_MASKS[(sizes[word_indices] - offset).clip(0, 8)]
            return blocks[self.starts[word_indices] + offset] & byte_masks

        hashes = extend_ngram_hashes(
            sizes.astype(np.uint64), read_blocks(slice(None), 0)
        )
        remaining = np.flatnonzero(sizes > 8)
        for offset in range(8, _MAX_VECTORISED_BYTES, 8):
            hashes[remaining] = extend_ngram_hashes(
                hashes[remaining], read_blocks(remaining, offset)
            )
            remaining = remaining[sizes[remaining] > offset + 8]
        hashes[remaining] = [
            xxhash.xxh3_64_intdigest(word)
            for word in self.passages(remaining, remaining)
        ]
        return hashes

    def passages(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> list[bytes]:
        """Return the text spanning each pair of first and last word indices, inclusive."""
        spans = zip(
            self.starts[first_indices].tolist(), self.ends[last_indices].tolist()
        )
        return [self.data[start:end] for start, end in spans]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``size``-word shingles in order, and per-text offsets.

        A text with at least one but fewer than ``size`` words has one shingle of all its words.
        """
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        offsets = sizes_to_offsets(counts)
        shingles = np.empty(offsets[-1], np.uint64)
        ngram_hashes = self.hashes
        for n_words in range(1, size):
            short_texts = np.flatnonzero(self.counts == n_words)
            shingles[offsets[short_texts]] = ngram_hashes[self.bounds[short_texts]]
            ngram_hashes = extend_ngram_hashes(ngram_hashes[:-1], self.hashes[n_words:])
        is_full_size = np.repeat(self.counts >= size, counts)
        shingles[is_full_size] = ngram_hashes[
            concat_ranges(self.bounds[:-1], counts)[is_full_size]
        ]
        return shingles, offsets
