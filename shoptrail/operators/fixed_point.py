"""Fixed-point solver for linear systems on a graph, such as PageRank or a Markov chain."""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from shoptrail.functions.measures import sum_or_zero
from shoptrail.operators.frames import union_by_name
from shoptrail.operators.graphs import relabel_edges, sending_along
from shoptrail.sources.scratch import checkpointed, stored

STEPS_PER_CYCLE = 6
CYCLES_BEFORE_SHORTCUTS = 8
MAX_SHORTCUTS = 500

# A cycle that leaves at least this fraction of the squared residual falls back to plain iteration.
STALL_RATIO = 0.9


def solve_fixed_point(
    nodes: DataFrame, edges: DataFrame, allowed_residual: Column
) -> DataFrame:
    """Solve ``value(target) = constant(target) + sum of weight * value(source)`` over the edges.

    ``nodes`` has ``node``, ``constant`` and ``importance``, and is returned with ``value`` added.
    Iteration ends when no node's absolute residual exceeds ``allowed_residual``, which may
    reference ``value``.

    Each cycle propagates the residual a few steps along the edges, then takes the linear
    combination of those steps that minimises the importance-weighted residual (LGMRES; Baker et
    al., 2005). This needs far fewer passes than plain iteration, especially on slowly mixing
    graphs. Only a few inner products per cycle are collected to the driver.
    """
    indexed = stored(nodes.withColumn("label", monotonically_increasing_id()))
    node_count = indexed.count()
    # Based on their compressed size, Spark would broadcast even hundreds of thousands of nodes.
    links = stored(
        relabel_edges(edges.select("source", "target", "weight"), indexed.hint("merge"))
    )
    state = indexed.selectExpr("label AS node", "importance", "constant AS residual")
    state = state.withColumns(dict.fromkeys(["value", "gained", "settled"], lit(0.0)))
    for shortcut_round in range(MAX_SHORTCUTS):
        with sending_along(links, node_count) as send:
            for _ in range(1 if shortcut_round else CYCLES_BEFORE_SHORTCUTS):
                state = _minimise_residual(
                    checkpointed(_propagate_residual(state, send))
                )
                if not state.filter(F.abs("residual") > allowed_residual).count():
                    values = state.selectExpr("node AS label", "value")
                    return indexed.join(values.hint("merge"), "label").drop("label")
        state, links = _shortcut_chains(state, links)
    raise RuntimeError("the values did not settle")


def _propagate_residual(
    state: DataFrame, send: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rename the residual to ``step_0`` and add ``step_<n>``, its value after n propagations."""
    steps = [state.withColumnRenamed("residual", "step_0")]
    current = state
    weighted_sum = expr("sum(weight * residual) AS residual")
    for step in range(1, STEPS_PER_CYCLE + 1):
        by_target = send(current.select("node", "residual")).groupBy("part", "target")
        current = checkpointed(
            by_target.agg(weighted_sum).selectExpr("target AS node", "residual")
        )
        steps.append(current.withColumnRenamed("residual", f"step_{step}"))
    return _sum_by_node(steps)


def _sum_by_node(dfs: list[DataFrame]) -> DataFrame:
    """Union the DataFrames and sum each column per node, treating missing values as zero."""
    combined = union_by_name(dfs)
    sums = (
        sum_or_zero(name).alias(name) for name in combined.columns if name != "node"
    )
    return combined.groupBy("node").agg(*sums)


def _minimise_residual(propagated: DataFrame) -> DataFrame:
    """Update ``value`` with the linear combination of steps that minimises the residual.

    The basis is augmented with the previous cycle's correction (``gained``) and its residual
    reduction (``settled``), which acts as momentum along slowly converging directions.
    """
    steps = [f"step_{step}" for step in range(STEPS_PER_CYCLE + 1)]
    basis = [*steps[:-1], "gained"]
    deltas = [
        *(f"({step} - {next_step})" for step, next_step in itertools.pairwise(steps)),
        "settled",
    ]
    products = _inner_products(propagated, [*deltas, "step_0"])
    gram = products[:-1, :-1]
    rhs = products[:-1, -1]
    residual_sq = products[-1, -1]

    norms = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    coeffs = np.linalg.lstsq(gram / np.outer(norms, norms), rhs / norms, rcond=1e-14)[0]
    coeffs /= norms
    if residual_sq - coeffs @ rhs >= STALL_RATIO * residual_sq:
        coeffs = np.append(np.ones(STEPS_PER_CYCLE), 0.0)

    def combine(vectors: list[str]) -> Column:
        return expr(
            " + ".join(f"{coeff}D * {v}" for coeff, v in zip(coeffs.tolist(), vectors))
        )

    combined = propagated.withColumns(
        {"gained": combine(basis), "settled": combine(deltas)}
    )
    updates = {"value": expr("value + gained"), "residual": expr("step_0 - settled")}
    return combined.withColumns(updates).drop(*steps)


def _inner_products(rows: DataFrame, vectors: list[str]) -> np.ndarray:
    pairs = list(itertools.combinations_with_replacement(range(len(vectors)), 2))
    sums = rows.selectExpr(
        *(f"sum(importance * {vectors[i]} * {vectors[j]})" for i, j in pairs)
    )
    products = np.zeros((len(vectors), len(vectors)))
    for (i, j), product in zip(pairs, sums.first()):
        products[i, j] = products[j, i] = product or 0.0
    return products


def _shortcut_chains(state: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Substitute each node with a single incoming link into the equations that use it.

    This preserves the solution and the number of links but halves the length of chains, such as a
    crawler's path through products that nobody else views.
    """
    incoming = links.groupBy(col("target").alias("source")).agg(
        F.max("source").alias("origin"),
        F.max("weight").alias("share"),
        count("*").alias("links"),
    )
    # This may run after every cycle, so force sort-merge joins to avoid repeated broadcasts.
    joined = stored(
        links.join(stored(incoming.filter("links = 1")).hint("merge"), "source", "left")
    )
    bypassed = joined.filter("origin IS NOT NULL").join(
        state.hint("merge"), expr("source = node")
    )
    propagated = bypassed.selectExpr(
        "target AS node", "weight * residual AS residual", "weight * settled AS settled"
    )
    shortcut_links = joined.selectExpr(
        "coalesce(origin, source) AS source",
        "target",
        "weight * coalesce(share, 1) AS weight",
    )
    return stored(_sum_by_node([state, propagated])), shortcut_links
