"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, however many downstream filters or lambdas use it.

    Predicate pushdown inlines a projected expression into the filter, but cannot do so through
    ``explode``. Filters on other columns are still pushed down to the scan.
    """
    return explode(array(expr))
