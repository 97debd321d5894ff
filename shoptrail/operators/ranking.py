"""Ranks, running totals and medians that never sort a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, row_number, spark_partition_id

from shoptrail.functions.windows import unbounded_frame, sum_preceding
from shoptrail.sources.scratch import checkpointed


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based ``position``.

    Spark applies the limit within each task before it shuffles, so a large group costs no more
    than a small one.
    """
    position = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= limit)


def assign_range_blocks(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Range-partition rows into similarly sized partitions and add the partition ID as ``block``.

    Checkpointing keeps the blocks stable, as the sampled range bounds would change if recomputed.
    """
    return checkpointed(
        rows.repartitionByRange(*order).withColumn("block", spark_partition_id())
    )


def with_prefix_sums(
    rows: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add each amount's exclusive prefix sum and total within its group.

    The new columns are ``<name>_before`` and ``<name>_total``. The ordering must be unique within
    a group, and the group columns must not be null.

    Prefix sums are computed within each block, then offset using a window over the block totals.
    """
    blocks = assign_range_blocks(rows, *group, *order)
    group_window = Window.partitionBy(*group).orderBy("block")
    block_totals = blocks.groupBy(*group, "block").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = block_totals.select(
        *group,
        "block",
        *(
            sum_preceding(name, group_window).alias(f"{name}_before")
            for name in amounts
        ),
        *(
            F.sum(name).over(unbounded_frame(group_window)).alias(f"{name}_total")
            for name in amounts
        ),
    )
    block_window = Window.partitionBy(*group, "block").orderBy(*order)
    prefix_sums = {
        f"{name}_before": col(f"{name}_before") + sum_preceding(amount, block_window)
        for name, amount in amounts.items()
    }
    return (
        blocks.join(offsets, [*group, "block"]).withColumns(prefix_sums).drop("block")
    )


def with_position(
    rows: DataFrame, order: Sequence[Column | str], group: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a 1-based row number within each group. Scales to groups of any size."""
    counted = with_prefix_sums(rows, order, {"rows": lit(1)}, group)
    return counted.select(*rows.columns, (col("rows_before") + 1).alias("position"))


def exact_median(
    rows: DataFrame, group: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute each group's ``median`` of ``value`` with ``weight`` as frequency, ignoring nulls.

    Spark's built-in exact percentile holds all values of a group in one task's memory.
    """
    non_null = rows.filter(col(value).isNotNull())
    histogram = non_null.groupBy(*group, value).agg(F.sum(weight).alias("n"))
    cumulative = with_prefix_sums(histogram, [value], {"n": col("n")}, group)
    median_rows = cumulative.filter(
        "2 * n_before <= n_total AND 2 * (n_before + n) >= n_total"
    )
    return median_rows.groupBy(*group).agg(avg(value).alias("median"))
