"""Community detection on a weighted graph using the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct, when, xxhash64

from shoptrail.functions.measures import sum_or_zero
from shoptrail.operators.graphs import (
    can_broadcast,
    compose_labels,
    relabel_edges,
    sending_along,
)
from shoptrail.sources.scratch import stored

# Multiplier on the expected edge weight. At 1, modularity merges distinct groups of a large graph.
RESOLUTION = 1.5

# Modularity has converged once a sweep, or a whole level, improves it by less than this.
MIN_MODULARITY_GAIN = 0.001

# Materializing labels and computing modularity costs as much as a sweep, so after the first sweep
# convergence is only checked at this interval.
SWEEPS_PER_CONVERGENCE_CHECK = 3

# Each sweep skips one in this many nodes. If all moved at once, neighbours would swap forever.
SKIP_NODE_ONE_IN = 4


class _Level:
    """A materialized graph whose nodes are the communities of the previous level."""

    def __init__(self, edges: DataFrame, resolution: float) -> None:
        self.resolution = resolution
        self.edges = stored(edges)
        loop_weight = when(col("source") == col("target"), col("weight")).otherwise(0.0)
        self.nodes = stored(
            self.edges.groupBy(col("target").alias("node")).agg(
                F.sum("weight").alias("degree"), F.sum(loop_weight).alias("inside")
            )
        )
        sums = (
            sum_or_zero("degree"),
            sum_or_zero("inside"),
            sum_or_zero(col("degree") ** 2),
        )
        self.node_count, weight, internal, degree_sq = self.nodes.agg(
            count("*"), *sums
        ).first()
        self.total_weight = weight or 1.0
        self.modularity = (
            internal - resolution * degree_sq / self.total_weight
        ) / self.total_weight

    def contracted(self, labels: DataFrame) -> _Level:
        grouped = relabel_edges(self.edges, labels).groupBy("source", "target")
        return _Level(grouped.agg(F.sum("weight").alias("weight")), self.resolution)

    def swept(self, seeds: Iterator[int], labels: DataFrame | None = None) -> DataFrame:
        """Sweep to convergence from ``labels`` or singleton communities and return node labels."""
        if labels is None:
            members = self.nodes.selectExpr("node", "degree", "node AS label")
        else:
            members = stored(
                self.nodes.join(labels, "node").select("node", "degree", "label")
            )
        degrees = self.nodes.selectExpr("node AS target", "degree")
        # A zero-weight self-loop makes each node's current community a candidate.
        edges = (
            self.edges.filter("source != target")
            .join(degrees, "target")
            .unionByName(degrees.selectExpr("*", "target AS source", "0D AS weight"))
        )
        with sending_along(edges, self.node_count) as send:
            best, best_modularity = members, -math.inf
            for sweeps in itertools.chain(
                [1, 1], itertools.repeat(SWEEPS_PER_CONVERGENCE_CHECK)
            ):
                for sweep in range(sweeps):
                    messages = send(self._with_volumes(members, is_stored=not sweep))
                    members = self._best_offers(messages, str(next(seeds)))
                # A checkpoint would keep the join's size estimate, whose digits double each sweep.
                members = stored(members)
                modularity = (
                    members.agg(sum_or_zero("standing")).first()[0] / self.total_weight
                )
                gain = (modularity - best_modularity) / sweeps
                if gain > 0:
                    best, best_modularity = (
                        members.selectExpr("node", "was AS label"),
                        modularity,
                    )
                if gain < MIN_MODULARITY_GAIN:
                    return best.select("node", "label")

    def _with_volumes(self, members: DataFrame, is_stored: bool) -> DataFrame:
        """Return each ``node`` and ``label`` with its community's ``volume`` (total degree).

        If the nodes are few enough to broadcast, a window computes this in one scan. Otherwise a
        large community could overload a task, so volumes are aggregated and joined back.
        """
        members = members.select("node", "degree", "label")
        if can_broadcast(self.node_count):
            volume = F.sum("degree").over(Window.partitionBy("label"))
            return members.select("node", "label", volume.alias("volume"))
        members = members if is_stored else stored(members)
        volumes = members.groupBy("label").agg(F.sum("degree").alias("volume"))
        return members.drop("degree").join(stored(volumes), "label")

    def _best_offers(self, messages: DataFrame, seed: str) -> DataFrame:
        """Move each node to the community with the best modularity gain, or a new one if negative.

        ``was`` is the node's previous label and ``standing`` its gain in that community. Summing
        ``standing`` gives the unnormalized modularity before the move, up to a constant.
        """
        node_hash = xxhash64(lit(seed), "target")
        candidates = messages.groupBy(
            "part", "target", "degree", "label", "volume"
        ).agg(expr("sum(weight) AS weight"), expr("bool_or(source = target) AS stays"))
        expected_weight = (
            expr("degree * (volume - IF(stays, degree, 0))") / self.total_weight
        )
        gain = col("weight") - self.resolution * expected_weight
        best = F.max(struct(gain.alias("gain"), "stays", "label"))
        return (
            candidates.filter(
                col("stays") | (pmod(node_hash, lit(SKIP_NODE_ONE_IN)) > 0)
            )
            .groupBy("part", "target", "degree")
            .agg(
                when(best["gain"] < 0, node_hash)
                .otherwise(best["label"])
                .alias("label"),
                F.sum(when(col("stays"), gain)).alias("standing"),
                expr("max(IF(stays, label, NULL)) AS was"),
            )
            .drop("part")
            .withColumnRenamed("target", "node")
        )


def detect_communities(edges: DataFrame, resolution: float = RESOLUTION) -> DataFrame:
    """Assign each ``node`` a community ``label``.

    ``edges`` must list every edge in both directions, with numeric node IDs and a positive
    ``weight``. Each sweep moves nodes to the neighbouring community that raises modularity most.
    After convergence, communities are contracted into the nodes of a smaller graph, and this
    repeats until modularity stops improving. A final pass refines the labels on the original graph.
    """
    seeds = itertools.count()
    level = base_level = _Level(edges, resolution)
    labels = moves = level.swept(seeds)
    while (
        coarser := level.contracted(moves)
    ).modularity - level.modularity >= MIN_MODULARITY_GAIN:
        level, moves = coarser, coarser.swept(seeds)
        labels = compose_labels(labels, moves)
    return base_level.swept(seeds, labels)
