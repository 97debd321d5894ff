"""Data skew mitigation that applies only to hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000
MAX_SALTS = 4_096

# Fraction of rows sampled to detect hot keys. It affects a row's code path, never its result.
PROBED_SHARE = 0.01


def _collect_hot_keys(key_sizes: DataFrame) -> dict[int, float]:
    """Map the largest hot keys' hashes to row counts. Any key past the cap has under 0.1% of rows."""
    hot_keys = key_sizes.toDF("key_hash", "size").filter(col("size") > HOT_KEY_ROWS)
    return dict(hot_keys.orderBy(desc("size")).take(MAX_HOT_KEYS))


def apply_by_key_size(
    rows: DataFrame,
    key: Sequence[str],
    ordinary: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply skew-safe ``hot`` to hot keys and its cheaper equivalent ``ordinary`` to the rest."""
    key_hash = xxhash64(*key)
    sample = rows.sample(PROBED_SHARE, seed=0)
    hot_keys = _collect_hot_keys(
        sample.groupBy(key_hash).agg(count("*") / PROBED_SHARE)
    )
    if not hot_keys:
        return ordinary(rows)
    is_hot = key_hash.isin(*hot_keys)
    return ordinary(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    key: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a materialized summary with one row per key and its row count in ``size``.

    Hot keys are salted across many tasks, and their summary rows are replicated for each salt.
    Spark's built-in skew handling uses compressed sizes, so it misses skew from identical rows.
    """
    key_hash = xxhash64(*key)
    hot_keys = _collect_hot_keys(summary.select(key_hash, size))
    if not hot_keys:
        return rows.join(summary, list(key), how)
    salt_factor = min(MAX_SALTS, math.ceil(max(hot_keys.values()) / HOT_KEY_ROWS))
    num_salts = when(key_hash.isin(*hot_keys), salt_factor).otherwise(1)
    # Salting by partition ID spreads even identical rows and is stable across task retries.
    salted = rows.withColumn("salt", spark_partition_id() % num_salts)
    replicated = summary.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*key, "salt"], how).drop("salt")
