"""Find connected components of similar texts, given that every similar pair shares a bucket.

Buckets are never exploded into pairs. Instead, their texts are partitioned into tiles of bounded
size, which are searched in two passes:

1. Adjacent tiles within a family of texts are compared. This connects even a very large group of
   near-duplicates in linear time.
2. If a bucket still spans multiple components, each tile with a text outside the largest component
   is compared with all of the bucket's other tiles, so no connection is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm import batches
from shoptrail.llm.partenum import Similarity
from shoptrail.llm.steps import broadcast_if_small, join_summary
from shoptrail.operators.components import connected_components
from shoptrail.operators.graphs import compose_labels
from shoptrail.sources.scratch import stored

TILE_SHINGLES = 100_000
MIN_TILE_TEXTS = 4


def components(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the component ``label`` of each ``node`` that shares a bucket with another node.

    ``sets`` is a materialised table of ``node``, ``text``, ``prefix`` (its buckets), ``n_shingles``
    and ``shareable`` (an upper bound on the number of shingles shared with another text).
    """
    shingle_counts = sets.select("node", "n_shingles")
    members = sets.select("node", explode("prefix").alias("bucket"))
    singletons = shingle_counts.withColumn("label", col("node"))
    tiles = _assign_tiles(members, singletons.withColumn("is_outsider", lit(False)))

    tile_number = col("tile.number")
    link_number = explode(sequence(greatest(tile_number - 1, lit(0)), tile_number))
    searches = tiles.withColumn("link", link_number).select(
        struct("tile.family", "link").alias("search"),
        "node",
        "label",
        expr("node AS side"),
    )
    labels = compose_labels(
        tiles.select("node", "label"), _verify_candidates(searches, sets, similarity)
    )
    nodes = stored(labels.join(tiles.select("node", "tile", "n_shingles"), "node"))

    unresolved = stored(
        _find_unresolved_members(members.join(broadcast_if_small(nodes), "node"))
    )
    labels = nodes.select("node", "label")
    if unresolved.isEmpty():
        return labels
    outsider_flags = unresolved.groupBy("node").agg(
        F.max("is_outsider").alias("is_outsider")
    )
    tiles = _assign_tiles(unresolved, nodes.drop("tile").join(outsider_flags, "node"))
    return compose_labels(
        labels,
        _verify_candidates(
            _plan_remaining_searches(unresolved, tiles), sets, similarity
        ),
    )


def _assign_tiles(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Partition nodes that share a bucket into tiles, co-locating those with common buckets.

    A node's parent is the smallest node in any of its buckets, and its family is its grandparent.
    """
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    bucket_stats = stored(bucket_stats.where("size > 1"))
    parents = join_summary(members, bucket_stats, ["bucket"], "size").groupBy("node")
    parents = stored(parents.agg(F.min("first").alias("label")))
    families = compose_labels(parents, broadcast_if_small(parents)).toDF(
        "node", "family"
    )
    nodes = stored(nodes.join(families, "node"))

    group_keys = ["family", "is_outsider"]
    group_size = count("*")
    tile_count = ceil(
        least(F.sum("n_shingles") / TILE_SHINGLES, group_size / MIN_TILE_TEXTS)
    )
    counts = stored(
        nodes.groupBy(*group_keys).agg(
            group_size.alias("size"), tile_count.alias("tiles")
        )
    )
    tile_number = pmod(xxhash64("node"), "tiles").alias("number")
    tiled = join_summary(nodes, counts, group_keys, "size").withColumn(
        "tile", struct(*group_keys, tile_number)
    )
    return stored(tiled.select("node", "label", "n_shingles", "tile"))


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components and multiple tiles.

    ``is_outsider`` is true for members outside the bucket's largest component.
    """
    component_stats = members.groupBy("bucket", "label").agg(
        count("*").alias("size"),
        F.min(xxhash64("tile")).alias("low"),
        F.max(xxhash64("tile")).alias("high"),
    )
    unresolved_buckets = (
        component_stats.groupBy("bucket")
        .agg(
            max_by("label", "size").alias("main"),
            F.sum("size").alias("size"),
            ((count("*") > 1) & (F.min("low") != F.max("high"))).alias("is_open"),
        )
        .where("is_open")
    )
    return join_summary(members, stored(unresolved_buckets), ["bucket"], "size").select(
        "bucket", "node", (col("label") != col("main")).alias("is_outsider")
    )


def _plan_remaining_searches(unresolved: DataFrame, tiles: DataFrame) -> DataFrame:
    """Plan one search per pair of tiles that share a bucket in which either has an outsider."""
    tiles = tiles.withColumn("tile", xxhash64("tile"))
    bucket_tiles = unresolved.join(
        broadcast_if_small(tiles.select("node", "tile")), "node"
    )
    bucket_tiles = stored(
        bucket_tiles.groupBy("bucket", "tile").agg(F.max("is_outsider").alias("probes"))
    )
    probe_tiles = bucket_tiles.where("probes").select(
        "bucket", col("tile").alias("other")
    )
    tile_pairs = bucket_tiles.join(probe_tiles, "bucket").select(
        least("tile", "other").alias("low"), greatest("tile", "other").alias("high")
    )
    exploded_tile = explode(array_distinct(array("low", "high")))
    side = when(col("low") == col("high"), col("node")).otherwise(col("tile"))
    return (
        stored(tile_pairs.distinct().withColumn("tile", exploded_tile))
        .join(tiles, "tile")
        .select(
            struct("low", "high").alias("search"), "node", "label", side.alias("side")
        )
    )


def _verify_candidates(
    searches: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Run the searches and map each label they connect (as ``node``) to its new ``label``."""
    ddl = "source long, target long"
    schema = batches.arrow_schema(ddl)

    def find_edges(rows: pa.Table) -> pa.Table:
        return batches.build_arrow_table(
            _find_spanning_edges(batches.table_to_batch(rows), similarity), schema
        )

    # A hash collision between searches is harmless: it only adds comparisons.
    searches = stored(searches.withColumn("search", xxhash64("search")))
    texts = sets.select("node", "prefix", "text", "shareable")
    texts = texts.join(broadcast_if_small(searches), "node")
    return connected_components(texts.groupBy("search").applyInArrow(find_edges, ddl))


class _OverlapCounter:
    """Computes intersection sizes between one set and several others."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray) -> None:
        self.codes, uniques = pd.factorize(elements)
        self.bounds = offsets
        self.sizes = np.diff(offsets)
        self.marks = np.zeros(len(uniques), bool)

    def between(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        query_codes = self.codes[
            self.bounds[query_index] : self.bounds[query_index + 1]
        ]
        sizes = self.sizes[candidates]
        self.marks[query_codes] = True
        is_shared = self.marks[
            self.codes[batches.concat_ranges(self.bounds[candidates], sizes)]
        ]
        self.marks[query_codes] = False
        return batches.segment_sums(is_shared, batches.sizes_to_offsets(sizes))


def _find_spanning_edges(
    rows: pa.RecordBatch, similarity: Similarity
) -> list[np.ndarray]:
    """Return edges spanning the labels that are connected by similar pairs from different sides.

    The traversal expands from each text to unvisited ones, comparing shingles only for candidates
    that pass the size filter and share a bucket. Edges point to the component's smallest label.
    """
    labels = rows["label"].to_numpy()
    sides = rows["side"].to_numpy()
    shingle_overlap = _OverlapCounter(*similarity.sets_of(rows["text"]))
    prefix_offsets = batches.sizes_to_offsets(rows["prefix"].value_lengths().to_numpy())
    bucket_overlap = _OverlapCounter(
        rows["prefix"].flatten().to_numpy(), prefix_offsets
    )
    sizes = shingle_overlap.sizes
    max_overlap = rows["shareable"].to_numpy()

    root_labels = labels.copy()
    unvisited = np.ones(len(rows), bool)
    for start in np.argsort(labels):
        frontier = np.flatnonzero(unvisited & (labels == labels[start])).tolist()
        unvisited[frontier] = False
        while frontier and unvisited.any():
            current = frontier.pop()
            size_mask = similarity.links(
                np.minimum(max_overlap, max_overlap[current]), sizes[current], sizes
            )
            candidates = np.flatnonzero(
                unvisited & size_mask & (sides != sides[current])
            )
            candidates = candidates[bucket_overlap.between(current, candidates) > 0]
            is_similar = similarity.links(
                shingle_overlap.between(current, candidates),
                sizes[current],
                sizes[candidates],
            )
            if is_similar.any():
                reached = np.flatnonzero(
                    np.isin(labels, labels[candidates[is_similar]])
                )
                unvisited[reached], root_labels[reached] = False, labels[start]
                frontier += reached.tolist()
    changed = root_labels != labels
    return [labels[changed], root_labels[changed]]
