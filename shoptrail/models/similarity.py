"""Find substitute products by embedding similarity."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, posexplode, when

from shoptrail.mining.browsing import READING_SECONDS, build_coview_edges
from shoptrail.operators.graphs import relabel_edges
from shoptrail.operators.nearest import nearest_neighbours
from shoptrail.operators.ranking import with_position
from shoptrail.session import map_concurrently
from shoptrail.sources.scratch import create_local_dataframe, stored

NUM_SIMILAR_PRODUCTS = 10
DIMENSIONS = 16
BLOCKS = 4

CONFIDENCE = 5.0
REGULARISATION = 0.1
INITIAL_ITERATIONS = 5

# The fit has converged once doubling the iterations reduces the loss by at most this fraction.
CONVERGENCE_TOLERANCE = 0.02


def find_similar_products(
    events: DataFrame,
    catalog: DataFrame,
    num_neighbours: int = NUM_SIMILAR_PRODUCTS,
    dimensions: int = DIMENSIONS,
    num_blocks: int = BLOCKS,
) -> DataFrame:
    """Return each catalogue product's nearest neighbours, or one row with a ``note`` if none exist.

    Two products are similar if the same products are viewed just before and after them, even if
    no user viewed both. A catalogue with many unrelated product lines needs more ``dimensions``.
    ``num_blocks`` sets the ALS parallelism; allow one block per five million edges. It also
    determines the random initialisation, so results depend on it but not on the cluster.
    """
    indexed = with_position(catalog.select("product_id", "category"), ["product_id"])
    products = stored(indexed.withColumnRenamed("position", "id"))
    labels = products.select(col("product_id").alias("node"), col("id").alias("label"))
    edges = stored(relabel_edges(build_coview_edges(events, catalog), labels))

    alternatives = products.toDF("similar_product_id", "similar_category", "neighbour")
    neighbours = nearest_neighbours(
        _fit_embeddings(edges, dimensions, num_blocks), num_neighbours
    )
    note = when(isnull("position"), "never viewed next to another product").alias(
        "note"
    )
    return products.join(
        neighbours.join(alternatives, "neighbour"), "id", "left"
    ).select(
        "product_id",
        "category",
        "position",
        *alternatives.columns[:2],
        "similarity",
        note,
    )


def _fit_embeddings(edges: DataFrame, dimensions: int, num_blocks: int) -> DataFrame:
    """Fit product embeddings by factorising the co-view matrix with ALS until the loss converges.

    This learns what a skip-gram model would, but Spark's Word2Vec keeps all vectors on one machine.
    Spark cannot resume a fit, so each round restarts with twice the iterations. The total cost is
    less than twice that of the final fit.
    """
    if edges.isEmpty():
        return create_local_dataframe(
            edges.sparkSession, [], {"id": "int", "vector": "array<float>"}
        )
    ratings = edges.withColumn("rating", col("weight") / READING_SECONDS**2)
    sorted_ratings = ratings.repartition(num_blocks, "source").sortWithinPartitions(
        "source", "target"
    )
    estimator = ALS(
        userCol="source",
        itemCol="target",
        implicitPrefs=True,
        rank=dimensions,
        regParam=REGULARISATION,
        alpha=CONFIDENCE,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    )
    iterations = INITIAL_ITERATIONS
    previous_loss = math.inf
    while True:
        model = estimator.setMaxIter(iterations).fit(sorted_ratings)
        factors = map_concurrently(
            edges.sparkSession, stored, [model.userFactors, model.itemFactors]
        )
        loss = _compute_loss(ratings, *factors, dimensions)
        if previous_loss - loss <= CONVERGENCE_TOLERANCE * abs(loss):
            return factors[0].withColumnRenamed("features", "vector")
        iterations, previous_loss = 2 * iterations, loss


def _compute_loss(
    ratings: DataFrame,
    source_factors: DataFrame,
    target_factors: DataFrame,
    dimensions: int,
) -> float:
    """Compute the implicit-feedback ALS loss, minus the constant loss of all-zero factors."""

    def dot(left: str, right: str) -> Column:
        return expr(
            " + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(dimensions))
        )

    def compute_gram_matrix(factors: DataFrame) -> list[float]:
        outer_product = expr(
            "flatten(transform(features, x -> transform(features, y -> x * y)))"
        )
        sums = factors.select(posexplode(outer_product)).groupBy("pos").sum("col")
        return [value for _, value in sorted(sums.collect())]

    joined = ratings.join(source_factors.toDF("source", "x"), "source")
    joined = joined.join(target_factors.toDF("target", "y"), "target")
    extra_confidence = CONFIDENCE * col("rating")
    prediction = dot("x", "y")
    penalty = REGULARISATION * (dot("x", "x") + dot("y", "y"))
    [observed_loss] = joined.agg(
        F.sum(
            extra_confidence * prediction**2
            - 2 * (1 + extra_confidence) * prediction
            + penalty
        )
    ).first()
    return observed_loss + np.dot(
        *map_concurrently(
            ratings.sparkSession, compute_gram_matrix, [source_factors, target_factors]
        )
    )
