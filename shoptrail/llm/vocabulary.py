"""Byte-level BPE vocabularies and batch encoding, with a cache to avoid re-tokenising words."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from shoptrail.llm.batches import to_byte_buffer, pack_binary

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_REMEMBERED_BYTES = 16 << 20
NEW_CHUNKS_AT_ONCE = 40_000

# All cached chunks are rehashed for every batch of texts, so avoid small batches.
ENCODING_PIECE_BYTES = 4 << 20

# Possible leading bytes of a UTF-8 whitespace character.
_ASCII_SPACE = b" \t\n\r"
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_SENTENCE_PUNCTUATION = b".,;:!?"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Validate a ``tokenizers`` JSON file and broadcast its contents to the executors.

    The path defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_json = file.read_text(encoding="utf-8")
    if not _is_plain_byte_bpe(json.loads(tokenizer_json)):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(name) for name in unsupported_options)
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


class ChunkedEncoder:
    """Splits texts at guaranteed token boundaries and encodes only uncached chunks.

    Texts are split between a letter and sentence punctuation, and before the last whitespace
    character preceding a word, unless a special token could occur there. The most frequently used
    chunks are kept in a size-limited cache.
    """

    def __init__(
        self, config: dict, encode_chunks: Callable[[list[str]], pa.Array]
    ) -> None:
        def build_byte_mask(byte_values) -> np.ndarray:
            return np.isin(np.arange(256), list(byte_values))

        special_tokens = [token["content"].encode() for token in config["added_tokens"]]
        starts_word = ~build_byte_mask(
            {*_WHITESPACE_LEAD_BYTES, *(token[0] for token in special_tokens)}
        )
        # Per-byte bit flags, with one bit for each type of split allowed after or before that byte.
        split_after = build_byte_mask(_ASCII_SPACE) + 2 * build_byte_mask(
            string.ascii_letters.encode()
        )
        split_before = starts_word + 2 * build_byte_mask(
            set(_SENTENCE_PUNCTUATION).difference(*special_tokens)
        )
        self._cut_tables = bytes(split_after.tolist()), bytes(split_before.tolist())
        self._encode_chunks = encode_chunks
        self._chunks = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return each text's token ids, packed as ``ID_TYPE``. Null texts produce no ids."""
        data, text_offsets = to_byte_buffer(texts)
        raw = data.tobytes()
        after_flags, before_flags = (
            np.frombuffer(raw.translate(table), np.uint8) for table in self._cut_tables
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        split_flags = after_flags[:-1] & before_flags[1:]
        is_boundary[:-2] = split_flags & 1
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= split_flags > 1
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = to_byte_buffer(self._ids_of(pack_binary(data, chunk_offsets)))
        return pack_binary(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids, encoding only cache misses.

        Cached chunks are dictionary-encoded first, so new chunks get the highest indices.
        """
        n_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        unique_chunks = dict_encoded.dictionary
        indices = dict_encoded.indices[n_cached:]
        id_arrays = [self._ids]
        for start in range(n_cached, len(unique_chunks), NEW_CHUNKS_AT_ONCE):
            new_chunks = unique_chunks[start : start + NEW_CHUNKS_AT_ONCE].to_numpy(
                zero_copy_only=False
            )
            id_arrays.append(
                self._encode_chunks(
                    [chunk.decode(errors="replace") for chunk in new_chunks]
                )
            )
        ids = pa.concat_arrays(id_arrays)
        use_counts = np.bincount(indices, minlength=len(unique_chunks))
        use_counts[:n_cached] += self._uses
        self._remember(unique_chunks, ids, use_counts)
        return ids.take(indices)

    def _remember(
        self, chunks: pa.Array, ids: pa.Array, use_counts: np.ndarray
    ) -> None:
        sizes = pc.add(pc.binary_length(chunks), pc.binary_length(ids)).to_numpy()
        if sizes.sum() > MAX_REMEMBERED_BYTES:
            most_used = np.argsort(-use_counts)
            keep_indices = most_used[
                np.cumsum(sizes[most_used]) <= MAX_REMEMBERED_BYTES // 2
            ]
            chunks = chunks.take(keep_indices)
            ids = ids.take(keep_indices)
            use_counts = use_counts[keep_indices] // 2
        self._chunks, self._ids, self._uses = chunks, ids, use_counts
