"""Behavioural user segmentation with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit, log1p

from shoptrail.functions.measures import funnel_counts
from shoptrail.schemas import FUNNEL_STAGES
from shoptrail.session import map_concurrently
from shoptrail.sources.scratch import checkpointed

NUM_SEGMENTS = 5
NUM_INITIALIZATIONS = 4


def behaviour_segments(
    events: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster users on their four log-scaled funnel counts, numbering segments by rising activity.

    K-means runs on the distinct combinations of counts, weighted by user count, as there are far
    fewer combinations than users. It is fitted with several seeds, and the model with the fewest
    empty clusters is selected, with ties broken by lowest training cost.
    """
    count_cols = list(FUNNEL_STAGES.values())
    features = array_to_vector(array(*map(log1p, count_cols))).alias("features")
    users = checkpointed(events.groupBy("user_id").agg(*funnel_counts()))
    train_df = checkpointed(
        users.groupBy(*count_cols).count().select(features, "count")
    )
    if train_df.isEmpty():
        return users.withColumn("segment", lit(0))

    def fit(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct points than segments.
        estimator = KMeans(
            k=num_segments, weightCol="count", maxIter=50, tol=0.005, solver="row"
        )
        return estimator.setSeed(seed).fit(train_df)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_segments - num_non_empty, model.summary.trainingCost

    model = min(
        map_concurrently(events.sparkSession, fit, range(NUM_INITIALIZATIONS)),
        key=selection_key,
    )
    activity = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    segment = (array_position(lit(clusters_by_activity), col("prediction")) - 1).cast(
        "int"
    )
    predictions = model.transform(users.select("*", features))
    return predictions.select(*users.columns, segment.alias("segment"))
