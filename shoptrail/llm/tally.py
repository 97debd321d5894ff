"""Look up corpus-wide counts for each document's keys without building a global key table.

Documents are hash-partitioned into blocks of bounded size. Each block pre-aggregates its keys and
sends each distinct key once to the shard that owns it. Shards sum the counts and respond in request
order, so responses omit the keys (the batched lookups of Brants et al., 2007). Even the hottest key
costs only one entry per block, and nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from shoptrail.llm import batches

BLOCK_BYTES = 6 << 20
ROW_BYTES = 32

# Spark tracks every map/reduce task pair in a shuffle, so cap the task count at this value or the
# session's shuffle partitions, whichever is larger. Above the cap, a task processes several blocks.
MAX_TASKS = 16_384


class Block(Protocol):
    """A batch of documents, as occurrences of uniformly hashed 64-bit ``keys`` with ``weights``."""

    keys: np.ndarray
    weights: np.ndarray | None

    def finish(self, key_indices: np.ndarray, totals: np.ndarray) -> Sequence:
        """Return the output columns. The total for occurrence ``i`` is ``totals[key_indices[i]]``."""


def with_corpus_totals(
    docs: DataFrame,
    read_block: Callable[[pa.RecordBatch], Block],
    ddl: str,
    key_type=np.uint64,
) -> DataFrame:
    """Split documents into blocks, sum weights by key globally, and call each block's ``finish``.

    A narrower ``key_type`` reduces shuffle size, but the few keys in a shard whose low bits collide
    share a combined total. Block assignment depends only on row content, and requests do not depend
    on row order, so tasks are safe to retry.
    """
    spark = docs.sparkSession
    batches.ship_library(spark)
    total_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES)).first()[0] or 0
    )
    num_blocks = max(
        math.ceil(total_bytes / BLOCK_BYTES), spark.sparkContext.defaultParallelism
    )
    num_tasks = min(
        num_blocks, max(MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    request_ddl = "shard int, block int, keys binary, weights binary"
    response_ddl = "asker int, shard int, totals binary"
    request_schema, response_schema, output_schema = map(
        batches.arrow_schema, (request_ddl, response_ddl, ddl)
    )

    def build_requests(group_key: tuple, rows: pa.Table) -> pa.Table:
        block = read_block(batches.table_to_batch(rows))
        keys, key_indices = _factorize_keys(block.keys)
        weights = np.bincount(key_indices, block.weights, len(keys)).astype(np.uint32)
        shard_ids = (keys >> np.uint64(32)) * np.uint64(num_blocks) >> np.uint64(32)
        shards, sizes = np.unique(shard_ids, return_counts=True)
        offsets = batches.sizes_to_offsets(sizes)
        messages = (
            _encode_messages(values, offsets)
            for values in (keys.astype(key_type), weights)
        )
        return batches.build_arrow_table(
            [shards, [group_key[0]] * len(shards), *messages], request_schema
        )

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        requests = batches.table_to_batch(rows)
        keys, offsets = _decode_messages(requests["keys"], key_type)
        key_indices = pd.factorize(keys)[0]
        sums = np.bincount(
            key_indices, _decode_messages(requests["weights"], np.uint32)[0]
        )
        totals = _encode_messages(sums.astype(np.int64)[key_indices], offsets)
        return batches.build_arrow_table(
            [requests["block"], requests["shard"], totals], response_schema
        )

    def finalize_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = read_block(batches.table_to_batch(rows))
        totals, _ = _decode_messages(
            responses.sort_by("shard")["totals"].combine_chunks(), np.int64
        )
        return batches.build_arrow_table(
            block.finish(_factorize_keys(block.keys)[1], totals), output_schema
        )

    def partition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(num_tasks, col(id_col)).groupBy(id_col)

    block_id = pmod(xxhash64(*docs.columns), lit(num_blocks)).cast("int")
    blocks = partition_and_group(docs.withColumn("block", block_id), "block")
    shard_requests = partition_and_group(
        blocks.applyInArrow(build_requests, request_ddl), "shard"
    )
    block_responses = partition_and_group(
        shard_requests.applyInArrow(aggregate_shard, response_ddl), "asker"
    )
    return blocks.cogroup(block_responses).applyInArrow(finalize_block, ddl)


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending (and thus shard) order, and the inverse indices."""
    return np.unique(keys, return_inverse=True)


def _encode_messages(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of ``values`` as one binary value in byte-stream-split layout.

    Storing all first bytes, then all second bytes, and so on turns the high bytes of sorted keys
    and small counts into runs that compress well in the shuffle.
    """
    data = np.empty(values.nbytes, np.uint8)
    for byte_index, positions in enumerate(
        _iter_byte_positions(offsets, values.itemsize)
    ):
        data[positions] = values.view(np.uint8)[byte_index :: values.itemsize]
    return batches.pack_binary(data, offsets * values.itemsize)


def _decode_messages(messages: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = batches.unpack_binary(messages, dtype)
    values = np.empty_like(data)
    for byte_index, positions in enumerate(
        _iter_byte_positions(offsets, values.itemsize)
    ):
        values.view(np.uint8)[byte_index :: values.itemsize] = data.view(np.uint8)[
            positions
        ]
    return values, offsets


def _iter_byte_positions(offsets: np.ndarray, itemsize: int) -> Iterator[np.ndarray]:
    sizes = np.diff(offsets)
    positions = batches.concat_ranges(offsets[:-1] * itemsize, sizes)
    strides = np.repeat(sizes, sizes)
    for _ in range(itemsize):
        yield positions
        positions += strides
