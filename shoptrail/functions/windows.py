"""Window frames shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame that spans the entire partition.

    The ordering is preserved so Spark can evaluate it in the same pass as the other frames.
    """
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sum_preceding(column: Column | str, window: WindowSpec) -> Column:
    """Return the running total excluding the current row, or 0 for the first row."""
    return coalesce(F.sum(column).over(preceding_rows_frame(window)), lit(0))
