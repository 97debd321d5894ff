"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, xxhash64

from shoptrail.operators.graphs import add_reverse_edges, compose_labels, relabel_edges
from shoptrail.sources.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` with an edge to another node its component's representative ``label``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is merged into the
    lowest-hashed of itself and its neighbours. Each level shrinks the graph by a constant factor
    and drops finished components, so even a long chain takes a logarithmic number of progressively
    cheaper levels. The first level compares node IDs instead of hashes, which immediately resolves
    stars centred on their smallest node.
    """
    levels: list[DataFrame] = []
    edges = stored(_deduplicate_edges(edges))
    while not levels or not edges.isEmpty():
        levels.append(stored(_contraction_labels(edges, seed=len(levels))))
        edges = stored(_deduplicate_edges(relabel_edges(edges, levels[-1])))

    labels = levels.pop()
    while levels:
        labels = compose_labels(levels.pop(), labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return edges.filter("source != target").selectExpr(*endpoints).distinct()


def _contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = add_reverse_edges(edges).withColumn(
        "near", explode(array("source", "target"))
    )
    min_node = (
        min_by("near", xxhash64(lit(str(seed)), "near")) if seed else F.min("near")
    )
    return neighbours.groupBy(col("source").alias("node")).agg(min_node.alias("label"))
