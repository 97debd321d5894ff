"""Column expressions for raw records: id validation, session keys and JSON line parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    from_json,
    md5,
    octet_length,
    sha2,
    unhex,
    unix_date,
)


def session_id(event_date: Column) -> Column:
    """Return the SHA-256 of user id, IP address and event date, skipping nulls and their separators."""
    return sha2(concat_ws("-", "user_id", "ip_address", event_date.cast("string")), 256)


def session_digest() -> Column:
    """Return a 16-byte ``session`` key, which is faster to shuffle and sort than its three columns.

    Unlike ``session_id``, it keeps the boundary between user id and IP address unambiguous and
    distinguishes null from the empty string.
    """
    key_parts = [
        octet_length("user_id"),
        unix_date("date"),
        col("user_id"),
        col("ip_address"),
    ]
    return unhex(md5(concat_ws(" ", *key_parts))).alias("session")


def parse_record_ids(line: Column | str) -> Column:
    """Parse the event and user ids of each record in a raw line.

    A JSON object yields one record, and an array of objects yields one per element. Anything else
    yields an empty array. The bronze reader uses the same parser, so both find the same records.
    """
    parsed = from_json(line, "array<struct<event_id: string, user_id: string>>")
    return coalesce(array_compact(parsed), array())


def has_both_ids(record: Column) -> Column:
    return record["event_id"].isNotNull() & record["user_id"].isNotNull()
