"""Cluster bootstrap confidence intervals for proportions with correlated trials."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, when

from wardline.functions.columns import safe_divide


def bootstrap_proportion(
    clusters: DataFrame,
    group_col: str,
    confidence: float = 0.95,
    replicates: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Return each group's number of ``clusters``, hit rate (``share``) and confidence bounds (``low``, ``high``).

    The input has one row per cluster, with a string column ``group_col`` and counts of ``trials`` and ``hits``.

    Uses the Poisson bootstrap: each replicate gives every cluster a Poisson(1) weight. Clusters with
    identical counts are interchangeable, so *m* of them share one Poisson(*m*) draw, and the cost scales
    with the number of distinct (trials, hits) pairs rather than the number of clusters. Each pair
    seeds its own random generator, which makes the result independent of partitioning.
    """

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros((3, replicates + 1), dtype=np.int64))
        for batch in batches:
            for group, trials, hits, count in zip(*batch.to_pydict().values()):
                weights = np.random.default_rng([seed, trials, hits]).poisson(
                    count, replicates + 1
                )
                weights[0] = count
                totals[group] += np.outer([1, trials, hits], weights)
        for group, sums in totals.items():
            group_values = pa.repeat(pa.scalar(group, pa.string()), replicates + 1)
            yield pa.record_batch(
                [group_values, np.arange(replicates + 1), *sums],
                [group_col, "replicate", *sum_cols],
            )

    sum_cols = ["clusters", "trials", "hits"]
    cluster_counts = clusters.groupBy(group_col, "trials", "hits").count()
    schema = f"{group_col} string, replicate bigint, clusters bigint, trials bigint, hits bigint"
    replicate_totals = (
        cluster_counts.mapInArrow(resample, schema)
        .groupBy(group_col, "replicate")
        .agg(*(F.sum(c).alias(c) for c in sum_cols))
    )

    # Replicate 0 holds the observed data, without resampling.
    is_observed = col("replicate") == 0
    proportion = safe_divide("hits", "trials")
    tail_prob = (1 - confidence) / 2
    return replicate_totals.groupBy(group_col).agg(
        F.max(when(is_observed, col("clusters"))).alias("clusters"),
        F.max(when(is_observed, proportion)).alias("share"),
        percentile(when(~is_observed, proportion), tail_prob).alias("low"),
        percentile(when(~is_observed, proportion), 1 - tail_prob).alias("high"),
    )
