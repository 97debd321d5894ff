"""Exact item co-occurrence counts, without materializing a row for every pair in a basket."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    xxhash64,
)

from shoptrail.operators.ranking import top_per_group
from shoptrail.sources.scratch import stored

PAIRS_PER_BLOCK = 4_000_000
PAIRS_AT_ONCE = 1_000_000

# Above this size, looking up candidate pairs in a basket is cheaper than enumerating its pairs.
HUGE_BASKET_ITEMS = 2_000


def frequent_pairs(memberships: DataFrame, min_support: int) -> DataFrame:
    """Return all pairs of items that co-occur in at least ``min_support`` baskets.

    ``memberships`` holds distinct ``basket`` and ``item`` rows and is read twice. The result has
    ``item_a`` < ``item_b``, the number of ``baskets`` containing both, and the per-item counts
    ``baskets_a`` and ``baskets_b``.

    Infrequent items are pruned first. The co-occurrence matrix is then split into blocks, each
    counted in full by one task. Only frequent pairs are materialized as rows, regardless of how
    many large baskets there are.

    A frequent pair still co-occurs after excluding any ``min_support - 1`` baskets. Each item
    therefore skips up to that many of its largest huge baskets, which are added back by lookup.
    A crawler's basket containing the whole catalogue thus has linear cost and is still counted.
    """
    item_counts = memberships.groupBy("item").agg(count("*").alias("baskets"))
    frequent = item_counts.filter(col("baskets") >= min_support)
    items = stored(frequent.withColumn("number", monotonically_increasing_id()))
    entries = stored(memberships.join(items, "item").select("basket", "number"))
    sizes = entries.groupBy("basket").agg(count("*").alias("size"))
    huge_baskets = stored(
        entries.join(sizes.filter(col("size") > HUGE_BASKET_ITEMS), "basket")
    )

    if min_support == 1 or huge_baskets.isEmpty():
        pairs = _counted_in_blocks(entries, min_support)
    else:
        largest_first = [desc("size"), "basket"]
        skipped = stored(
            top_per_group(huge_baskets, ["number"], largest_first, min_support - 1)
        )
        [max_skipped] = skipped.agg(F.max("position")).first()
        remaining = entries.join(skipped, ["basket", "number"], "left_anti")
        candidates = stored(_counted_in_blocks(remaining, min_support - max_skipped))
        pairs = _add_skipped_baskets(candidates, skipped, huge_baskets).filter(
            col("shared") >= min_support
        )

    for side in ("left", "right"):
        item_lookup = items.selectExpr(
            f"number AS {side}", f"struct(item, baskets) AS of_{side}"
        )
        pairs = pairs.join(item_lookup, side)
    first = least("of_left", "of_right")
    second = greatest("of_left", "of_right")
    return pairs.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        col("shared").alias("baskets"),
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
    )


def _add_skipped_baskets(
    candidates: DataFrame, skipped: DataFrame, huge_baskets: DataFrame
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but were skipped for either."""

    def find_skipped(side: str, other: str) -> DataFrame:
        joined = candidates.join(
            skipped.select(col("number").alias(side), "basket"), side
        )
        return joined.join(
            huge_baskets.withColumnRenamed("number", other),
            ["basket", other],
            "left_semi",
        )

    matches = find_skipped("left", "right").unionByName(find_skipped("right", "left"))
    extra_counts = matches.groupBy("left", "right").agg(
        count_distinct("basket").alias("extra")
    )
    totals = candidates.join(extra_counts, ["left", "right"], "left")
    return totals.selectExpr("left", "right", "shared + zeroifnull(extra) AS shared")


def _counted_in_blocks(entries: DataFrame, at_least: int) -> DataFrame:
    """Return item pairs (``left``, ``right``) whose ``shared`` basket count reaches ``at_least``.

    Items are hashed into tiles, and each pair of tiles forms a block. A basket emits one message
    per block with its items in those tiles. Identical messages are pre-aggregated into a single
    weighted message before the shuffle.
    """
    est_pairs = (
        entries.groupBy("basket").count().agg(F.sum(F.pow("count", 2))).first()[0] or 0
    )
    num_cores = entries.sparkSession.sparkContext.defaultParallelism
    num_tiles = math.ceil(math.sqrt(max(est_pairs / PAIRS_PER_BLOCK, num_cores)))

    slices = entries.groupBy(
        "basket", pmod(xxhash64("number"), lit(num_tiles)).alias("tile")
    )
    slices = slices.agg(sort_array(collect_list("number")))
    messages = (
        slices.toDF("basket", "low", "lefts")
        .join(slices.toDF("basket", "high", "rights"), "basket")
        .filter("low < high OR low = high AND size(lefts) > 1")
        .groupBy("low", "high", "lefts", "rights")
        .count()
    )

    def generate_pairs(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        """Yield the cross product of each message's left and right items in bounded chunks."""
        right_sizes = batch["rights"].value_lengths().to_numpy().astype(np.int64)
        message_idx = batch["lefts"].value_parent_indices().to_numpy()
        lefts, rights = (
            batch[side].flatten().to_numpy() for side in ("lefts", "rights")
        )
        ends = right_sizes.cumsum()[message_idx]
        spans = right_sizes[message_idx]
        weights = batch["count"].to_numpy()[message_idx]
        split_points = np.flatnonzero(np.diff(spans.cumsum() // PAIRS_AT_ONCE)) + 1
        for idx in np.split(np.arange(len(lefts)), split_points):
            left = np.repeat(idx, spans[idx])
            right = np.arange(len(left)) + np.repeat(
                ends[idx] - spans[idx].cumsum(), spans[idx]
            )
            pairs = pa.table(
                {"left": lefts[left], "right": rights[right], "shared": weights[left]}
            )
            is_diagonal = batch["low"] == batch["high"]
            yield (
                pairs.filter(pc.field("left") < pc.field("right"))
                if is_diagonal
                else pairs
            )

    def count_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = []
        for chunk in (chunk for batch in batches for chunk in generate_pairs(batch)):
            pairs = pa.concat_tables([*totals, chunk]).group_by(
                ["left", "right"], use_threads=False
            )
            totals = [
                pairs.aggregate([("shared", "sum")]).rename_columns(
                    {"shared_sum": "shared"}
                )
            ]
        yield from totals[0].filter(pc.field("shared") >= at_least).to_batches()

    blocks = messages.repartition(
        num_tiles * (num_tiles + 1) // 2, "low", "high"
    ).groupBy("low", "high")
    return blocks.applyInArrow(count_block, "left bigint, right bigint, shared bigint")
