"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map.

A folder contains ``shards/*.arrow`` and a Parquet ``manifest`` that lists them in order. Documents
are packed consecutively, each terminated by an end id, and may span sequences. Each row has:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary;
- ``attention_mask``: false only on the padding of a shard's last sequence;
- ``end_mask``: true on each document's end id, which may also be an ordinary token's id;
- ``doc_ids``: the documents that end in this sequence.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, concat, lit, xxhash64
from tokenizers import Tokenizer

from shoptrail.functions.windows import sum_preceding
from shoptrail.llm import batches
from shoptrail.llm.steps import freeing_shuffles
from shoptrail.llm.vocabulary import (
    ENCODING_PIECE_BYTES,
    ID_TYPE,
    ChunkedEncoder,
    broadcast_tokenizer,
)
from shoptrail.sources import files

MANIFEST_DDL = (
    "shard int, file string, n_documents long, n_tokens long, n_sequences long"
)
CHUNKS_PER_CALL = 256


@dataclass(frozen=True)
class ShardLayout:
    sequence_length: int = 2_048
    sequences_per_batch: int = 256
    end_id: int = 0


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Encode each full ``text`` into a new folder by ascending ``doc_id``, and return the manifest.

    Documents are range-partitioned by id, and each task writes its partition as one shard. Shard
    names are unique per task attempt and only committed attempts appear in the manifest, so the
    write tolerates executor loss. The folder must be accessible to PyArrow on the executors.
    Raises an error if a manifest already exists.

    Null text is treated as empty and produces only an end id. Null ids sort last, ties are broken
    by text hash, and duplicate rows are preserved. Empty input produces a manifest with no shards.
    Extra columns are ignored.
    """
    spark = docs.sparkSession
    batches.ship_library(spark)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    shards_folder = files.Folder(spark, files.join(folder, "shards"))
    shards_folder.create()
    shards_uri = shards_folder.uri()
    schema = batches.arrow_schema(MANIFEST_DDL)

    def write_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_batches = batches.split_batches(
            record_batches, "text", ENCODING_PIECE_BYTES
        )
        for first_batch in doc_batches:
            shard_id = TaskContext.get().partitionId()
            filename = f"{shard_id:06d}-{uuid.uuid4().hex}.arrow"
            uri = files.join(shards_uri, filename)
            counts = _write_shard(
                chain([first_batch], doc_batches), uri, tokenizer.value, layout
            )
            yield batches.build_record_batch(
                [[value] for value in (shard_id, filename, *counts)], schema
            )

    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    texts = docs.select(col("doc_id").cast("long"), "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with freeing_shuffles(spark):
        sorted_texts.mapInArrow(write_partition, MANIFEST_DDL).write.parquet(
            files.join(folder, "manifest")
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with its ``uri`` and global token offset (``start``)."""
    shards_uri = files.join(files.Folder(spark, files.join(folder, "shards")).uri())
    manifest = spark.read.schema(MANIFEST_DDL).parquet(files.join(folder, "manifest"))
    return manifest.withColumns(
        {
            "uri": concat(lit(shards_uri), "file"),
            "start": sum_preceding("n_tokens", Window.orderBy("shard")),
        }
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and packed ``ids`` for each stored document.

    Ids are packed as little-endian uint32. Both ``ids`` and ``n_tokens`` include the end id.
    """
    batches.ship_library(spark)
    ddl = "doc_id long, start long, n_tokens long, ids binary"
    schema = batches.arrow_schema(ddl)

    def read_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in record_batches):
            start = entry["start"]
            with Shard(entry["uri"]) as shard:
                for doc_ids, ids, offsets in shard.documents():
                    columns = [
                        start + offsets[:-1],
                        np.diff(offsets),
                        batches.pack_binary(ids, offsets),
                    ]
                    yield batches.build_record_batch([doc_ids, *columns], schema)
                    start += offsets[-1]

    manifest = read_manifest(spark, folder)
    return (
        manifest.select("uri", "start")
        .repartition(manifest.count() or 1)
        .mapInArrow(read_partition, ddl)
    )


class Shard:
    """Random access to a shard's sequences. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _resolve_filesystem(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        self._file = (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._file)
        self._per_batch = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __enter__(self) -> Shard:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._per_batch + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return one sequence's columns as views into the file."""
        batch_index, row_index = divmod(range(len(self))[index], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return {name: batch[name][row_index].values for name in batch.schema.names}

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield document ids, token ids and offsets for the documents that end in each batch."""
        carryover = np.zeros(0, ID_TYPE)
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            ends = np.flatnonzero(
                batch["end_mask"].flatten().to_numpy(zero_copy_only=False)
            )
            offsets = np.append(0, ends + len(carryover) + 1)
            ids = np.append(carryover, batch["input_ids"].flatten().to_numpy())
            yield batch["doc_ids"].flatten(), ids, offsets
            carryover = ids[offsets[-1] :]


def _write_shard(
    doc_batches: Iterable[pa.RecordBatch],
    uri: str,
    tokenizer_json: str,
    layout: ShardLayout,
) -> tuple[int, int, int]:
    """Stream documents into one file and return its document, token and sequence counts."""
    encoder, vocabulary_size = _load_encoder(tokenizer_json)
    id_type = (
        np.uint16 if max(vocabulary_size - 1, layout.end_id) < 1 << 16 else np.uint32
    )
    batch_size = layout.sequence_length * layout.sequences_per_batch
    ids = np.zeros(0, id_type)
    ends = np.zeros(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    schema = _build_sequence_batch(ids, ends, doc_ids, layout).schema
    n_documents = n_tokens = 0

    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for doc_batch in doc_batches:
            tokens, offsets = batches.unpack_binary(
                encoder.encode(doc_batch["text"]), ID_TYPE
            )
            terminated_ids = np.insert(
                tokens.astype(id_type), offsets[1:], layout.end_id
            )
            ends = np.append(ends, len(ids) + offsets[1:] + np.arange(len(doc_batch)))
            ids, doc_ids = np.append(ids, terminated_ids), pa.concat_arrays(
                [doc_ids, doc_batch["doc_id"]]
            )
            n_documents, n_tokens = n_documents + len(doc_batch), n_tokens + len(
                terminated_ids
            )
            while len(ids) > batch_size:
                n_complete = np.searchsorted(ends, batch_size)
                writer.write(
                    _build_sequence_batch(
                        ids[:batch_size],
                        ends[:n_complete],
                        doc_ids[:n_complete],
                        layout,
                    )
                )
                ids, ends, doc_ids = (
                    ids[batch_size:],
                    ends[n_complete:] - batch_size,
                    doc_ids[n_complete:],
                )
        writer.write(_build_sequence_batch(ids, ends, doc_ids, layout))
    return n_documents, n_tokens, -(-n_tokens // layout.sequence_length)


def _build_sequence_batch(
    ids: np.ndarray, ends: np.ndarray, doc_ids: pa.Array, layout: ShardLayout
) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=layout.end_id)
    attention_mask, end_mask = np.zeros((2, len(padded)), bool)
    attention_mask[: len(ids)], end_mask[ends] = True, True
    flat_columns = {
        "input_ids": padded,
        "attention_mask": attention_mask,
        "end_mask": end_mask,
    }
    columns = {
        name: pa.FixedSizeListArray.from_arrays(flat_columns[name], length)
        for name in flat_columns
    }
    doc_offsets = np.searchsorted(ends, np.arange(0, len(padded) + 1, length))
    columns["doc_ids"] = batches.to_list_array(doc_ids, doc_offsets)
    return pa.record_batch(
        columns, metadata={key: str(value) for key, value in vars(layout).items()}
    )


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_json: str) -> tuple[ChunkedEncoder, int]:
    """Return an encoder that uses ``tokenizers`` for uncached chunks, and the vocabulary size."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode_chunks(chunks: list[str]) -> pa.Array:
        ids, sizes = [], []
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            chunk_batch = chunks[start : start + CHUNKS_PER_CALL]
            encoding = tokenizer.encode(
                chunk_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes += np.bincount(encoding.word_ids, minlength=len(chunk_batch)).tolist()
        return batches.pack_binary(
            np.array(ids, ID_TYPE), batches.sizes_to_offsets(sizes)
        )

    vocabulary_size = max(tokenizer.get_vocab().values()) + 1
    return ChunkedEncoder(json.loads(tokenizer_json), encode_chunks), vocabulary_size


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop-style (unescaped) URI."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), os.path.normpath(
            "/" + uri.removeprefix("file:").lstrip("/")
        )
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
