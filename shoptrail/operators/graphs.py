"""Shared helpers for the graph algorithms. Edges are directed from ``source`` to ``target``."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from shoptrail.session import choose_task_count

# About 50 MB at a dozen numeric values per node.
MAX_BROADCAST_NODES = 500_000
MIN_NODES_PER_TASK = 1_000
MAX_NODES_PER_TASK = 200_000

# Each iteration rebroadcasts through the driver, so the limit must cover this many copies.
TYPICAL_ITERATIONS = 50

# A node with more incoming edges than this is a hub and would overload a single task.
HUB_EDGES = 1_000_000


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge together with its reverse."""
    other_cols = [name for name in edges.columns if name not in ("source", "target")]
    reverse = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(inline(array(struct("source", "target"), reverse)), *other_cols)


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with the ``label`` of that ``node``."""
    for endpoint in ("source", "target"):
        lookup = labels.select(col("node").alias(endpoint), "label")
        edges = (
            edges.join(lookup, endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges


def compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Map each node's ``label`` through ``next_labels``, leaving unmatched labels unchanged."""
    lookup = next_labels.select(
        col("node").alias("label"), col("label").alias("onward")
    )
    joined = labels.join(lookup, "label", "left")
    return joined.select("node", coalesce("onward", "label").alias("label"))


def can_broadcast(node_count: int) -> bool:
    """Return whether this many nodes, with a few numeric values each, can be broadcast."""
    return node_count <= MAX_BROADCAST_NODES


@contextmanager
def sending_along(
    edges: DataFrame, node_count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a few numeric values per ``node`` onto its outgoing edges.

    The edges are partitioned by target and cached, so grouping by ``part`` and ``target`` needs no
    shuffle. Values are only broadcast for very small graphs. Otherwise a routing table sends each
    node's values once to every partition that holds one of its outgoing edges. The edges must be
    cheap to recompute, since losing an executor also loses its cached partitions.
    """
    num_tasks = choose_task_count(edges.sparkSession, node_count, MIN_NODES_PER_TASK)
    num_partitions = max(num_tasks, math.ceil(node_count / MAX_NODES_PER_TASK))
    hubs = _find_hubs(edges) if node_count > HUB_EDGES else []

    def partition_id(node: Column | str) -> Column:
        return pmod(F.hash(node), lit(num_partitions))

    def repartition(rows: DataFrame, partition: Column) -> DataFrame:
        return rows.withColumn("part", partition).repartitionById(
            num_partitions, "part"
        )

    def broadcast(values: DataFrame) -> DataFrame:
        return cached_edges.join(
            F.broadcast(values.withColumnRenamed("node", "source")), "source"
        )

    def route(values: DataFrame) -> DataFrame:
        sources = repartition(
            values.withColumnRenamed("node", "source"), partition_id("source")
        )
        routed = routing_table.join(sources.hint("shuffle_hash"), ["part", "source"])
        replicated = repartition(routed, explode("parts")).drop("parts")
        messages = cached_edges.join(
            replicated.hint("shuffle_hash"), ["part", "source"]
        )
        return messages.withColumn("part", partition_id("target")) if hubs else messages

    # Edges into a hub are partitioned by source, so with hubs the grouping shuffles partial sums.
    partition_key = when(col("target").isin(hubs), col("source")).otherwise(
        col("target")
    )
    with _cached(repartition(edges, partition_id(partition_key))) as cached_edges:
        if can_broadcast(TYPICAL_ITERATIONS * node_count):
            yield broadcast
        else:
            routes = cached_edges.select("source", "part").distinct().groupBy("source")
            routes = routes.agg(collect_list("part").alias("parts"))
            with _cached(repartition(routes, partition_id("source"))) as routing_table:
                # Spark only knows a cache's partitioning once it is materialized.
                routing_table.count()
                yield route


def _find_hubs(edges: DataFrame) -> list:
    hubs = edges.groupBy("target").count().filter(col("count") > HUB_EDGES)
    return [row.target for row in hubs.collect()]


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
