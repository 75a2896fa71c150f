"""Deterministic k-means clustering with stable cluster ids."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, count, lit, sqrt, zip_with

from wardline.sources.tables import create_small_table

_ROWS_PER_TASK = 50_000


def k_means(
    points: DataFrame,
    key_col: str,
    k: int,
    tolerance: float = 0.005,
    starts: int = 10,
    iterations: int = 500,
) -> tuple[DataFrame, DataFrame]:
    """Cluster rows by ``point``, an array of doubles, until the centroids converge within ``tolerance``.

    Returns two DataFrames: each key with its ``cluster_id`` and ``distance`` to the centroid, and each
    cluster's ``centre`` and ``size``. Clusters are numbered from 1 in order of their minimum key. Raises
    ``RuntimeError`` if none of the ``starts`` runs converges within ``iterations`` without empty clusters.
    """
    # Random initialisation depends on partitioning and row order, so derive both from the key.
    partitioned_df = points.repartition(
        points.count() // _ROWS_PER_TASK + 1, key_col
    ).sortWithinPartitions(key_col)
    vector = array_to_vector("point")
    effective_k = len(points.select("point").distinct().take(k))

    predictions = points.withColumn("prediction", lit(0))
    for seed in range(starts):
        if effective_k > 1:
            estimator = KMeans(
                k=effective_k,
                seed=seed,
                initSteps=2 + seed,
                tol=tolerance,
                maxIter=iterations + 1,
            )
            model = estimator.fit(partitioned_df.withColumn("features", vector))
            if model.summary.numIter > iterations:
                continue
            predictions = model.transform(points.withColumn("features", vector))
        centroid = vector_to_array(Summarizer.mean(vector))
        clusters = (
            predictions.groupBy("prediction")
            .agg(centroid, count("*"), F.min(key_col).alias("lowest"))
            .collect()
        )
        # A run can occasionally produce an empty cluster. Retrying with another seed resolves it.
        if len(clusters) == effective_k:
            break
    else:
        raise RuntimeError(
            f"None of {starts} starts settled on {effective_k} clusters within {iterations} iterations"
        )

    centroid_rows = [
        (cluster_id, *row[:3])
        for cluster_id, row in enumerate(
            sorted(clusters, key=lambda row: row.lowest), 1
        )
    ]
    schema = {
        "cluster_id": "int",
        "prediction": "int",
        "centre": "array<double>",
        "size": "bigint",
    }
    centroids = create_small_table(points.sparkSession, centroid_rows, schema)
    diffs = zip_with("point", "centre", lambda x, y: x - y)
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    assignments = predictions.join(broadcast(centroids), "prediction").select(
        key_col, "cluster_id", distance.alias("distance")
    )
    return assignments, centroids.drop("prediction")
