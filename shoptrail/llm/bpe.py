"""Byte-level BPE encoding and decoding that exactly matches the tokenizers library.

Token ids are stored in a binary column as little-endian uint32 values, which ``numpy.frombuffer``
reads without copying. Rows are processed within their partitions, without a shuffle. All three
operators therefore preserve duplicate rows and null ids, return empty output for empty input, and
ignore extra columns.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from tokenizers.pre_tokenizers import ByteLevel

from shoptrail.llm.batches import (
    sizes_to_offsets,
    to_byte_buffer,
    columns_to_ddl,
    map_chunks,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from shoptrail.llm.speculative import SpeculativeBpe
from shoptrail.llm.vocabulary import (
    ENCODING_PIECE_BYTES,
    ID_TYPE,
    ChunkedEncoder,
    broadcast_tokenizer,
)


def encode(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode each ``text`` in full and return ``doc_id``, ``ids`` and ``n_tokens``.

    A null text has no tokens. No special tokens are added, but any that appear literally in a text
    are mapped to their ids.
    """

    def encode_batch(codec: Codec, texts: pa.Array) -> list:
        return [codec.encode(texts)]

    return _with_token_count(
        _apply_codec(docs_df, "text", encode_batch, "ids binary", tokenizer_path)
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return _apply_codec(
        encoded_df,
        "ids",
        lambda codec, ids: [codec.decode(ids)],
        "text string",
        tokenizer_path,
    )


def round_trip(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode in a single pass, returning the ``encode`` columns plus ``decoded``."""

    def round_trip_batch(codec: Codec, texts: pa.Array) -> list:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return _with_token_count(
        _apply_codec(
            docs_df,
            "text",
            round_trip_batch,
            "ids binary, decoded string",
            tokenizer_path,
        )
    )


def _apply_codec(
    df: DataFrame, column: str, func, ddl: str, tokenizer_path: str | None
) -> DataFrame:
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    df = df.select("doc_id", column)
    return map_chunks(
        df,
        lambda chunk: [
            chunk["doc_id"],
            *func(_load_codec(tokenizer.value), chunk[column]),
        ],
        f"{columns_to_ddl(df, 'doc_id')}, {ddl}",
        column,
        ENCODING_PIECE_BYTES,
    )


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", (length("ids") / ID_TYPE.itemsize).cast("long")
    )


class Codec:
    """Encoding and decoding tables for one tokenizer file.

    The tokenizers library is used only for pre-tokenization, which follows its own Unicode version.
    """

    def __init__(self, config: dict) -> None:
        vocab = config["model"]["vocab"]
        self.bpe = SpeculativeBpe(vocab, config["model"]["merges"])
        self.encode = ChunkedEncoder(config, self._encode_chunks).encode
        self._split_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._split_specials = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split

        symbol_to_byte = _symbol_to_byte_map()
        id_to_bytes = {
            vocab[token]: token.translate(symbol_to_byte).encode("latin-1")
            for token in vocab
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        # Assign indices to the special tokens first, then to each distinct word.
        special_to_index = {token: index for index, token in enumerate(self._specials)}
        word_to_index: dict[str, int] = {}
        indices, chunk_offsets = [], [0]
        for chunk in chunks:
            for segment in self._split_specials(chunk):
                if segment in special_to_index:
                    indices.append(special_to_index[segment])
                    continue
                for word, _ in self._split_words(segment):
                    indices.append(
                        word_to_index.setdefault(
                            word, len(special_to_index) + len(word_to_index)
                        )
                    )
            chunk_offsets.append(len(indices))

        ids, offsets = self.bpe.encode(list(word_to_index))
        ids = np.append(list(self._specials.values()), ids).astype(ID_TYPE)
        offsets = np.append(
            np.arange(len(special_to_index)), offsets + len(special_to_index)
        )
        sizes = np.diff(offsets)[indices]
        return pack_binary(
            ids[concat_ranges(offsets[indices], sizes)],
            sizes_to_offsets(sizes)[chunk_offsets],
        )

    def decode(self, encoded: pa.Array) -> list[str]:
        ids, doc_offsets = unpack_binary(encoded, ID_TYPE)
        data, byte_offsets = to_byte_buffer(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )
        return [
            text.decode(errors="replace")
            for text in pack_binary(data, byte_offsets[doc_offsets]).to_pylist()
        ]


@lru_cache(maxsize=1)
def _load_codec(tokenizer_json: str) -> Codec:
    return Codec(json.loads(tokenizer_json))


def _symbol_to_byte_map() -> dict[int, int]:
    """Map placeholder code points back to the non-printable bytes they represent.

    Byte-level vocabularies assign these bytes consecutive code points starting at U+0100.
    """
    non_printable_bytes = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {0x100 + index: byte for index, byte in enumerate(non_printable_bytes)}
