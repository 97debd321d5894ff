"""A durable log of job progress, used to resume after a restart."""

from __future__ import annotations

import bisect
import json

from pyspark.sql import SparkSession

from shoptrail.sources import files


def _file_name(index: int) -> str:
    return f"{index:012d}.json"


class Journal:
    """An append-only, single-writer log stored as sequentially numbered JSON files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = files.Folder(spark, path)
        self._length = self._first_free_number()

    def _first_free_number(self) -> int:
        """Find the next unused index by exponential search.

        This avoids listing the directory, as long-running streams accumulate many entries.
        """

        def is_unused(index: int) -> bool:
            return not self._folder.exists(_file_name(index))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(upper_bound), True, key=is_unused)

    def _entry(self, index: int) -> dict:
        return json.loads(self._folder.read_text(_file_name(index)))

    def append(self, entry: dict) -> None:
        """Append an entry, failing if another writer has appended since the journal was opened."""
        self._folder.add_text(_file_name(self._length), json.dumps(entry, default=str))
        self._length += 1

    def entries(self) -> list[dict]:
        return [self._entry(index) for index in range(self._length)]

    def last(self) -> dict | None:
        return self._entry(self._length - 1) if self._length else None
