"""Utilities for running vectorised Python over Arrow batches in chunks of bounded size."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.sources import files
from shoptrail.sources.scratch import create_scratch_folder

CHUNK_BYTES = 2 << 20
MIN_ROW_BYTES = 1 << 10

_shipped_to: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so their Python workers do not need it installed."""
    sc = spark.sparkContext
    if sc in _shipped_to:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        folders = [(resources.files("shoptrail"), "shoptrail")]
        for folder, path in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((entry, f"{path}/{entry.name}"))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    scratch_path = create_scratch_folder(spark, "code")
    zip_name = f"shoptrail-{uuid.uuid4().hex}.zip"
    files.Folder(spark, scratch_path).add_bytes(zip_name, zip_buffer.getvalue())
    sc.addPyFile(files.join(scratch_path, zip_name))
    _shipped_to.add(sc)


def columns_to_ddl(df: DataFrame, *names: str) -> str:
    """Return the DDL schema string for pass-through columns, preserving their types."""
    return ", ".join(" ".join(column) for column in df.select(*names).dtypes)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to the schema's types."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def build_arrow_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches([build_record_batch(columns, schema)])


def table_to_batch(table: pa.Table) -> pa.RecordBatch:
    columns = [column.combine_chunks() for column in table.columns]
    return pa.RecordBatch.from_arrays(columns, names=table.column_names)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about ``chunk_bytes`` with a bounded row count."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        cumulative_bytes = np.cumsum(sizes.clip(MIN_ROW_BYTES), dtype=np.int64)
        start = 0
        while start < len(batch):
            end = np.searchsorted(
                cumulative_bytes, cumulative_bytes[start] + chunk_bytes, side="right"
            )
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
            start = end


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows to a list of output columns using ``func``, without a shuffle."""
    ship_library(df.sparkSession)
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_record_batch(func(chunk), schema)
            for chunk in split_batches(batches, column, chunk_bytes)
        )

    return df.mapInArrow(map_partition, ddl)


def as_binary(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast strings to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer of a string or binary array and the offsets of its values."""
    values = as_binary(values)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack each segment delimited by ``offsets`` into one binary value, without copying the data."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def unpack_binary(binary_array: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat values and offsets. Inverse of ``pack_binary``."""
    data, byte_offsets = to_byte_buffer(binary_array)
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment, returning 0 for empty segments."""
    return np.diff(sizes_to_offsets(values)[offsets])
