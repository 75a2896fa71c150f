"""Check that skew-tolerant operators match brute-force reference implementations."""

import hashlib
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, spark_partition_id

from tests.support import (
    assert_rows,
    parse_timestamp,
    create_df,
    plan_of,
    collect_sorted_rows,
)
from wardline.functions.numbers import SUM_UNIT
from wardline.operators.as_of import compute_state_as_of
from wardline.operators.bootstrap import bootstrap_proportion
from wardline.operators.dedup import keep_any, keep_first, keep_last
from wardline.operators.joins import lookup_join
from wardline.operators.neighbors import nearest_neighbors
from wardline.operators.outcomes import outcome_label, summarize_scores
from wardline.operators.ranking import (
    balanced_sample,
    exact_medians,
    shuffled_positions,
    top_per_group,
)
from wardline.operators.scaling import z_scores
from wardline.operators.summaries import MeasureAggregator
from wardline.session import default_settings

NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def test_deduplication_keeps_one_intact_row_per_key(spark):
    duplicate_rows = [(1, 2, "x"), (1, 1, None), (None, 5, "y"), (None, None, "z")]
    df = create_df(spark, "key bigint, a bigint, b string", duplicate_rows)
    assert_rows(keep_first(df, ["key"], ["a"]), [(1, 1, None), (None, None, "z")])
    assert_rows(keep_last(df, ["key"], ["a"]), [(1, 2, "x"), (None, 5, "y")])
    assert_rows(
        keep_any(df, ["key"], "copies"), [(1, 1, None, 2), (None, None, "z", 2)]
    )
    assert_rows(keep_any(df.select("key"), ["key"]), [(1,), (None,)])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    join_key = expr(
        "CASE id % 5 WHEN 0 THEN 1 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id END"
    ).cast("int")
    facts_df = spark.range(0, 600, numPartitions=6).select("id", join_key.alias("key"))
    lookup_df = create_df(
        spark,
        "key bigint, value string",
        [(1, "hot"), (1, "twice"), (3, "cold"), (None, "never")],
    )
    with default_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        assert_rows(
            lookup_join(facts_df, lookup_df, ["key"], how),
            collect_sorted_rows(facts_df.join(lookup_df, ["key"], how)),
        )


def test_lookup_join_splits_skewed_key_even_with_adjacent_aggregations(spark):
    facts_df = spark.range(0, 64_000, numPartitions=16).select(
        (col("id") < 0).cast("bigint").alias("key"), F.hash("id").alias("x")
    )
    lookup_df = spark.range(50).groupBy((col("id") % 5).alias("key")).count()
    with default_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined_df = lookup_join(facts_df, lookup_df, ["key"])
        partition_sizes = [
            size
            for _, size, _ in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).agg(
                    F.count("count"), F.max("x")
                )
            )
        ]
        aggregated_df = joined_df.groupBy("key").agg(F.max(col("x") + col("count")))
        aggregated_df.collect()
    assert (
        sum(partition_sizes) == 64_000
        and max(partition_sizes) <= 16_000
        and "skew=true" in plan_of(aggregated_df)
    )


def test_lookup_join_is_lazy(spark):
    failing_df = spark.range(1).select(
        raise_error("read too early").cast("bigint").alias("id")
    )
    assert lookup_join(failing_df, spark.range(1), ["id"]).columns == ["id"]


@pytest.mark.parametrize("period", [timedelta(minutes=7), timedelta(days=30)])
def test_state_as_of(spark, period):
    rng = random.Random(2)

    def generate_key_and_time():
        time = parse_timestamp("03-10 00:00") + timedelta(minutes=rng.randrange(200))
        return rng.choice([1, 1, 1, 2, 3, None]), time if rng.random() < 0.95 else None

    readings = [
        (*generate_key_and_time(), rng.choice([None, float(rng.randrange(100))]))
        for _ in range(400)
    ]
    queries = [generate_key_and_time() for _ in range(80)] + [
        (4, parse_timestamp("03-10 01:00")),
        (1, parse_timestamp("01-01 00:00")),
    ]
    expected = []
    for key, time in {query for query in queries if None not in query}:
        history = [
            x
            for row_key, row_time, x in readings
            if row_key == key and row_time and row_time <= time
        ]
        values = [x for x in history if x is not None]
        total = sum(values) if values else None
        count = len(values) if history else None
        expected.append((key, time, total, count, max(values, default=None)))

    sources = {
        MeasureAggregator(("x",)): create_df(
            spark, "key bigint, time timestamp_ntz, x double", readings
        )
    }
    queries_df = create_df(spark, "key bigint, time timestamp_ntz", queries)
    state_df = compute_state_as_of(sources, queries_df, "key", "time", period)
    assert_rows(state_df.withColumn("x_sum", col("x_sum") * SUM_UNIT), expected)


def test_means_and_z_scores_do_not_overflow_on_large_values(spark):
    readings_df = create_df(
        spark,
        "key bigint, x double, same double",
        [(1, 1e308, 0.1), (1, 1.4e308, 0.1), (2, None, 0.1)],
    )
    assert_rows(
        MeasureAggregator(("x",)).summarize(readings_df, ["key"]),
        [(1, 1.2e308, 1.4e308), (2, None, None)],
    )
    scaled_df = readings_df.select(z_scores(readings_df, ["x", "same"])).toDF(
        "x", "same"
    )
    assert_rows(scaled_df, [(-1.0, 0.0), (1.0, 0.0), (0.0, 0.0)])


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(3)
    groups = {
        size: [rng.lognormvariate(0, 2) for _ in range(size)]
        for size in (1, 2, 3, 4, 21, 500, 2_001)
    }
    groups[0] = [0.0] * 700 + [1.0] * 700
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [(9, None)]
    medians_df = exact_medians(
        create_df(spark, "g bigint, x double", rows).repartition(7),
        ["g"],
        "x",
        accuracy=accuracy,
    )
    assert_rows(
        medians_df,
        [(group, statistics.median(values)) for group, values in groups.items()],
    )


def test_medians_reject_group_count_above_broadcast_limit(spark):
    with pytest.raises(ValueError, match="groups"):
        exact_medians(
            spark.range(5).withColumn("x", lit(1.0)), ["id"], "x", max_groups=4
        )


def test_shuffled_positions_follow_hash_order(spark):
    groups = defaultdict(list)
    for key in sorted(
        range(-50, 3_000),
        key=lambda key: hashlib.sha256(f"7:{key}".encode()).hexdigest(),
    ):
        groups[key > 100].append(key)
    expected = [
        (key, group, position)
        for group, keys in groups.items()
        for position, key in enumerate(keys, start=1)
    ]
    assert_rows(
        shuffled_positions(
            spark.range(-50, 3_000).withColumn("g", col("id") > 100), "g", "id", 7
        ),
        expected,
    )


def test_balanced_sample_is_empty_when_a_class_is_missing(spark):
    assert balanced_sample(
        spark.range(9).withColumn("g", lit("a")), "g", ["a", "b"], "id", 1
    ).isEmpty()


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    assert "Partial" in plan_of(
        top_per_group(spark.range(9).withColumn("g", col("id") > 3), ["g"], ["id"], 2)
    )


def generate_skewed_points(count):
    """Generate points on a coarse grid with many distance ties, one third duplicates and a few outliers."""
    points = np.random.default_rng(4).integers(0, 9, (count, 3)) / 3
    points[: count // 3] = points[0]
    points[-3:] *= 1_000
    return points


@pytest.mark.parametrize(
    ("points", "cell_sites"),
    [
        (generate_skewed_points(1_500), 3),
        (np.random.default_rng(5).normal(size=(2_500, 4)), 900),
        (np.zeros((9, 2)), 10),
        (np.eye(3), 1),
        (np.ones((1, 2)), 10),
    ],
    ids=["ties", "spread", "equal", "few", "alone"],
)
def test_nearest_neighbors_match_brute_force(spark, points, cell_sites):
    ids = np.random.default_rng(6).permutation(len(points)) - 1
    expected = []
    for point_id, point in zip(ids.tolist(), points):
        distances = np.linalg.norm(points - point, axis=1)
        nearest = [
            i for i in np.lexsort((ids, distances.round(9)))[:6] if ids[i] != point_id
        ][:5]
        expected += [
            (point_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(nearest, start=1)
        ]
    points_df = create_df(
        spark, "id bigint, point array<double>", zip(ids.tolist(), points.tolist())
    )
    assert_rows(nearest_neighbors(points_df, "id", 5, cell_sites), expected)


def test_bootstrap_matches_cluster_resampling_regardless_of_partitioning(spark):
    rng = np.random.default_rng(7)
    trials = np.append(rng.integers(1, 6, 300), 400)
    hits = np.append(rng.binomial(trials[:-1], 0.8), 40)
    sample_indices = rng.integers(0, len(trials), (20_000, len(trials)))
    ci_low, ci_high = np.quantile(
        hits[sample_indices].sum(axis=1) / trials[sample_indices].sum(axis=1),
        [0.025, 0.975],
    )

    rows = [("a", *pair) for pair in zip(trials.tolist(), hits.tolist())] + [
        ("b", 2, 1)
    ]
    clusters_df = create_df(spark, "model string, trials bigint, hits bigint", rows)
    multi_cluster, single_cluster = collect_sorted_rows(
        bootstrap_proportion(clusters_df, "model")
    )
    assert multi_cluster[:3] == ("a", 301, hits.sum() / trials.sum())
    assert multi_cluster[3:] == pytest.approx(
        (ci_low, ci_high), abs=(ci_high - ci_low) / 20
    )
    assert single_cluster == ("b", 1, 0.5, 0.5, 0.5)
    with default_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        assert collect_sorted_rows(
            bootstrap_proportion(clusters_df.repartition(5), "model")
        ) == [multi_cluster, single_cluster]


@pytest.mark.parametrize(
    ("schema", "rows", "labels"),
    [
        (
            "actualicumortality string, expired boolean",
            [("Expired", False), (None, True)],
            ["EXPIRED", "none"],
        ),
        (
            "expired boolean",
            [(True,), (False,), (None,)],
            ["EXPIRED", "SURVIVED", "none"],
        ),
        ("age bigint", [(1,)], ["UNKNOWN"]),
    ],
)
def test_outcome_label_uses_highest_priority_available_column(
    spark, schema, rows, labels
):
    df = create_df(spark, schema, rows)
    assert_rows(
        df.select(outcome_label(df, null_label="none")), [(label,) for label in labels]
    )


def test_accuracy_excludes_unknown_ground_truth(spark):
    rows = [
        ("EXPIRED", "EXPIRED"),
        ("EXPIRED", "dead"),
        ("EXPIRED", None),
        ("SURVIVED", "SURVIVED"),
        ("UNKNOWN",) * 2,
    ]
    assert_rows(
        summarize_scores(create_df(spark, "actual string, predicted string", rows)),
        [
            ("EXPIRED", "EXPIRED", 1, 0.5),
            ("EXPIRED", "UNKNOWN", 2, 0.5),
            ("SURVIVED", "SURVIVED", 1, 0.5),
            ("UNKNOWN", "UNKNOWN", 1, 0.5),
        ],
    )
