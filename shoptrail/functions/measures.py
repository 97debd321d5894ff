"""Count, sum and rate expressions used to build the shop's metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, nanvl, try_divide, when

from shoptrail.schemas import FUNNEL_STAGES

# Prices that differ by at most this tolerance are considered equal.
HALF_A_CENT = 0.005


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 on null input or division by zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or 0 on null input or division by zero."""
    return safe_divide(100.0 * _to_column(numerator), denominator)


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to cents so that floating-point summation order cannot affect rankings."""
    return F.round(amount, 2)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def is_event_type(*event_types: str) -> Column:
    """Check whether an event has one of the given types. Case- and whitespace-sensitive."""
    return col("event_type").isin(*event_types)


def price_or_zero() -> Column:
    """Return the event price, replacing null or NaN with 0."""
    return coalesce(nanvl("price", lit(0.0)), lit(0.0))


def funnel_counts() -> list[Column]:
    """Return aggregate expressions that count the events in each funnel stage."""
    return [
        count_if(is_event_type(stage)).alias(name)
        for stage, name in FUNNEL_STAGES.items()
    ]


def purchase_count() -> Column:
    return count_if(is_event_type("purchase"))


def purchase_revenue() -> Column:
    """Sum the prices of purchase events, returning 0 for a group with no purchases."""
    return F.sum(when(is_event_type("purchase"), price_or_zero()).otherwise(0.0))


def conversion_rate() -> Column:
    """Return the ratio of purchases to page views. It is 0 with no page views and may exceed 1."""
    return safe_divide("purchases", "page_views")
