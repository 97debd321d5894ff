"""String and array column expressions that scale near-linearly with input length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    get,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    zeroifnull,
)

SLICE_BLOCK_CHARS = 2_048


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` or its lambdas reference it."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if downstream filters read several of its fields.
    """
    fields = inline(array(struct_col))
    return df.select(*_columns_except(df, df.select(fields).columns), fields)


def _columns_except(df: DataFrame, excluded: list[str]) -> list[Column]:
    return [
        col("`" + name.replace("`", "``") + "`") for name in df.drop(*excluded).columns
    ]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def find_all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping regex matches, scanning left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def array_cumsum(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums with a stride-doubling (Hillis-Steele) scan."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + zeroifnull(get(sums, i - stride)))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, add_shifted)

    return let(numbers, scan)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract each span's substring, given ``start`` and exclusive ``end`` code point offsets.

    Seeking to a code point scans the string from the start, so the text is split into blocks first.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first, last = (
            (span[field] / SLICE_BLOCK_CHARS).cast("int") for field in ("start", "end")
        )
        segment = array_join(F.slice(blocks, first + 1, last - first + 1), "")
        return segment.substr(
            span["start"] % SLICE_BLOCK_CHARS + 1, span["end"] - span["start"]
        )

    return let(
        find_all_matches(text, f"(?s).{{1,{SLICE_BLOCK_CHARS}}}"),
        lambda blocks: transform(spans, lambda span: extract_span(blocks, span)),
    )
