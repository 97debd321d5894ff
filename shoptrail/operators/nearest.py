"""Approximate cosine nearest neighbours using NN-Descent (Dong, Charikar and Li, 2011)."""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    first,
    get,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from shoptrail.operators.ranking import top_per_group, with_position
from shoptrail.session import choose_task_count
from shoptrail.sources.scratch import stored

log = logging.getLogger(__name__)

INITIAL_GROUP_ROWS = 200
INITIAL_GROUPINGS = 3
HYPERPLANES = 30
MIN_CANDIDATES = 20
MIN_BLOCK_VECTORS = 500
MAX_BLOCK_VECTORS = 30_000
PAIRS_AT_ONCE = 2_000_000

# The search has converged once an iteration replaces at most this fraction of all candidates.
CONVERGENCE_TOLERANCE = 0.01


def nearest_neighbours(
    vectors: DataFrame, count: int, group_size: int = INITIAL_GROUP_ROWS
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each ``id`` with a non-zero ``vector``.

    The result has ``id``, ``neighbour``, ``similarity`` and ``position`` columns.

    Vectors are first compared within small groups built by random-hyperplane hashing. Each later
    iteration compares vectors that share a neighbour, until few neighbour lists improve. An
    iteration's cost per vector is independent of the input size. Recall is high and the result is
    deterministic.

    Nearby groups share most of their members, so one task processes a whole block of them. It
    receives each vector once and returns one list per vector.
    """
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x**2))
    with_norms = vectors.select(
        col("id").cast("bigint"), "vector", norm.alias("length")
    )
    with_norms = stored(with_norms.filter("length > 0"))
    unit_vectors = with_norms.withColumn(
        "vector", transform("vector", lambda x: x / col("length"))
    )
    num_vectors = with_norms.count()
    kept = max(MIN_CANDIDATES, 2 * count)
    num_tasks = choose_task_count(vectors.sparkSession, num_vectors, MIN_BLOCK_VECTORS)
    num_blocks = max(num_tasks, math.ceil(num_vectors / MAX_BLOCK_VECTORS))

    block_expr = f"group DIV {INITIAL_GROUPINGS} * {group_size * num_blocks} DIV {num_vectors + group_size}"
    groups = stored(
        _build_initial_groups(unit_vectors, group_size).withColumn(
            "block", expr(block_expr).cast("int")
        )
    )
    group_blocks = groups.filter(col("group") % INITIAL_GROUPINGS == 0).selectExpr(
        "id AS group", "block"
    )
    with_thresholds = with_norms.withColumn("floor", lit(-2.0))
    lists = None
    while True:
        members = groups.repartition(num_blocks, "id").join(
            with_thresholds.hint("shuffle_hash"), "id"
        )
        candidates = _compared(members, kept).withColumn("is_new", lit(True))
        if lists is not None:
            candidates = candidates.unionByName(
                lists.drop("position").withColumn("is_new", lit(False))
            )
        lists = stored(
            _merge_neighbour_lists(candidates.repartition(num_blocks, "id"), kept)
        )
        num_new, total = (
            _explode_lists(lists, "is_new")
            .agg(count_if("is_new"), F.count("*"))
            .first()
        )
        log.info("neighbour descent renewed %d of %d candidates", num_new, total)
        if num_new <= CONVERGENCE_TOLERANCE * total:
            entries = _explode_lists(lists, "neighbour", "similarity", "position")
            return entries.filter(col("position") <= count)
        thresholds = lists.select("id", get("similarity", kept - 1).alias("floor"))
        groups = _build_neighbourhoods(lists, group_blocks, kept)
        with_thresholds = with_norms.repartition(num_blocks, "id").join(
            thresholds.hint("merge"), "id", "left"
        )
        with_thresholds = with_thresholds.fillna({"floor": -2.0})


def _explode_lists(lists: DataFrame, *array_cols: str) -> DataFrame:
    """Explode equal-length array columns into one row per ``id`` and array index."""
    return lists.select("id", inline(arrays_zip(*array_cols)))


def _merge_neighbour_lists(candidates: DataFrame, kept: int) -> DataFrame:
    """Merge lists into the top ``kept`` per ``id``. A neighbour is new if no old list has it."""
    flagged = candidates.withColumn("is_new", array_repeat("is_new", size("neighbour")))
    pairs = _explode_lists(flagged, "neighbour", "similarity", "is_new").groupBy(
        "id", "neighbour"
    )
    pairs = pairs.agg(
        F.max("similarity").alias("similarity"), F.min("is_new").alias("is_new")
    )
    top_k = top_per_group(pairs, ["id"], [desc("similarity"), "neighbour"], kept)
    fields = ["position", "neighbour", "similarity", "is_new"]
    lists = top_k.groupBy("id").agg(
        sort_array(collect_list(struct(*fields))).alias("all")
    )
    return lists.select("id", *(f"all.{name}" for name in fields))


def _build_initial_groups(unit_vectors: DataFrame, group_size: int) -> DataFrame:
    """Sort vectors by each of several random-hyperplane hashes and split them into groups."""
    sign_bit = """aggregate(
        transform(vector, (x, at) -> x * hash(grouping, plane, at)), 0D, (total, x) -> total + x
    ) > 0"""
    hash_expr = f"aggregate(sequence(1, {HYPERPLANES}), 0, (code, plane) -> 2 * code + int({sign_bit}))"
    groupings = unit_vectors.withColumn(
        "grouping", explode(lit(list(range(INITIAL_GROUPINGS))))
    )
    hashed = stored(groupings.select("grouping", "id", expr(hash_expr).alias("code")))
    # Offset each grouping's boundaries so that groups overlap even when all hashes are equal.
    shifted = f"position + grouping * {group_size // INITIAL_GROUPINGS}"
    group_expr = (
        f"({shifted}) DIV {group_size} * {INITIAL_GROUPINGS} + grouping AS group"
    )
    ranked = with_position(hashed, ["code", "id"], ["grouping"])
    return ranked.selectExpr(group_expr, "id", "true AS is_new")


def _build_neighbourhoods(
    lists: DataFrame, group_blocks: DataFrame, kept: int
) -> DataFrame:
    """Group each vector's candidates with its closest reverse neighbours, if any of them is new."""
    entries = _explode_lists(lists, "neighbour", "similarity", "is_new")
    closest = top_per_group(entries, ["neighbour"], [desc("similarity"), "id"], kept)
    reverse = closest.groupBy(col("neighbour").alias("group")).agg(
        collect_list("id").alias("listing"),
        collect_list(when(col("is_new"), col("id"))).alias("newly_listing"),
    )
    new_forward = "filter(neighbour, (other, at) -> is_new[at]) AS newly_listed"
    forward = lists.selectExpr("id AS group", "neighbour AS listed", new_forward)
    joined = forward.join(group_blocks.hint("merge"), "group").join(
        reverse.hint("merge"), "group", "left"
    )
    groups = joined.selectExpr(
        "block",
        "group",
        "array_union(listed, coalesce(listing, array())) AS members",
        "concat(newly_listed, coalesce(newly_listing, array())) AS newcomers",
    )
    members = groups.filter(size("newcomers") > 0).withColumn("id", explode("members"))
    return members.selectExpr(
        "block", "group", "id", "array_contains(newcomers, id) AS is_new"
    )


def _compared(members: DataFrame, kept: int) -> DataFrame:
    """Find pairs in each group that have a new member and exceed the first vector's ``floor``.

    Each block returns its top ``kept`` per ``id`` as ``neighbour`` and ``similarity`` arrays.
    """

    def find_candidates(
        rows, is_new, unit_vectors, thresholds
    ) -> tuple[np.ndarray, ...]:
        vectors = unit_vectors[rows]
        similarity = (vectors @ vectors.T).round(12)
        np.fill_diagonal(similarity, -np.inf)
        is_candidate = (similarity > thresholds[rows, None]) & (
            is_new | is_new[:, None]
        )
        top_k = np.argsort(np.where(is_candidate, -similarity, np.inf), kind="stable")[
            :, :kept
        ]
        src, ranks = np.nonzero(np.take_along_axis(is_candidate, top_k, axis=1))
        dst = top_k[src, ranks]
        return rows[src], rows[dst], similarity[src, dst]

    def merge_top_k(candidates: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        src, dst, similarity = map(np.concatenate, zip(*candidates))
        pair_keys = src.astype(np.int64) << 32 | dst
        order = np.argsort(pair_keys)
        starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
        similarity = np.maximum.reduceat(similarity[order], starts)
        src, dst = src[order[starts]], dst[order[starts]]
        ranks = np.arange(len(src)) - np.searchsorted(src, src)
        top_k = np.lexsort((-similarity, src))[ranks < kept]
        return src[top_k], dst[top_k], similarity[top_k]

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids, norms, thresholds = (
            block[name].to_numpy() for name in ("id", "length", "floor")
        )
        vectors = block["vector"].combine_chunks()
        memberships = block["seats"].combine_chunks()
        unit_vectors = (
            vectors.flatten().to_numpy().reshape(len(ids), -1) / norms[:, None]
        )
        groups, is_new = np.divmod(memberships.flatten().to_numpy(), 2)
        rows = memberships.value_parent_indices().to_numpy().astype(np.int32)
        order = np.argsort(groups, kind="stable")
        candidates, num_buffered = [], 0
        for group in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            candidates.append(
                find_candidates(
                    rows[group], is_new[group] > 0, unit_vectors, thresholds
                )
            )
            num_buffered += len(candidates[-1][0])
            if num_buffered > PAIRS_AT_ONCE:
                candidates = [merge_top_k(candidates)]
                num_buffered = 0
        src, dst, similarity = merge_top_k(candidates)
        unique_src, starts = np.unique(src, return_index=True)
        offsets = pa.array(np.append(starts, len(src)), pa.int32())
        lists = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (ids[dst], similarity)
        )
        return pa.table(
            [ids[unique_src], *lists], names=["id", "neighbour", "similarity"]
        )

    # These rows need far more compute than their size suggests, so repartition across all cores.
    shuffle_partitions = int(
        members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = max(
        members.sparkSession.sparkContext.defaultParallelism, shuffle_partitions
    )
    memberships = collect_list(expr("2 * group + int(is_new)")).alias("seats")
    return (
        members.groupBy("id", "block")
        .agg(
            memberships,
            *(first(name).alias(name) for name in ("vector", "length", "floor")),
        )
        .repartitionById(num_tasks, "block")
        .groupBy("block")
        .applyInArrow(
            compare_block,
            "id bigint, neighbour array<bigint>, similarity array<double>",
        )
    )
