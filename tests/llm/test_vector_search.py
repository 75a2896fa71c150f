"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, create_df, collect_sorted_rows
from wardline.llm.stable_hashing import Hasher, HashTables, LshConfig, tune_lsh
from wardline.llm.vector_search import nearest_neighbours, tune_index


def table(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )


def generate_clustered_vectors(count: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 24))[np.arange(count) % 40] + spread * rng.normal(
        size=(count, 24)
    )
    return points.astype(np.float32).astype(float)


@pytest.mark.parametrize("spread", [0.1, 10], ids=["clusters", "noise"])
def test_recall_across_shards_with_duplicate_vectors(spark, spread):
    points = generate_clustered_vectors(1_500, spread)
    points[::3] = points[0]
    vectors_df = table(spark, enumerate(points.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 25 = 0"),
        vectors_df,
        tune_index(vectors_df, sample_rows=800),
        shard_values=3_000,
    )
    exact_knn = {}
    for query in range(0, len(points), 25):
        distances = np.linalg.norm(points - points[query], axis=1)
        exact_knn[query] = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[:11].tolist()
            if vec_id != query
        ][:10]
    rows = collect_sorted_rows(neighbours_df)
    assert [(query, rank) for query, rank, _, _ in rows] == [
        (query, rank) for query in exact_knn for rank in range(1, 11)
    ]
    assert all(
        score == pytest.approx(math.dist(points[query], points[vec_id]))
        for query, _, vec_id, score in rows
    )
    assert (
        np.mean(
            [vec_id in exact_knn[query] for query, _, vec_id, _ in rows if query % 3]
        )
        >= 0.9
    )
    assert [vec_id for query, _, vec_id, _ in rows if query == 75] == exact_knn[75]


def test_multi_probe_adds_candidates_and_prunes_most_rows():
    points = generate_clustered_vectors(4_000, 0.1)
    config = tune_lsh(points, k=10, recall=0.95)

    def get_candidates(probes: int) -> set[int]:
        return set(
            HashTables(Hasher(replace(config, probes=probes), 24), points)
            .candidates(points[0])
            .tolist()
        )

    assert (
        get_candidates(config.tables) < get_candidates(10 * config.probes)
        and len(get_candidates(config.probes)) < len(points) / 20
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (3, [2.0**100, 0.0]),
        (None, [1.0, 0.0]),
        (4, [1.0] * 3_000),
    ]
    vectors_df = table(
        spark,
        [*rows, *((100 * i, vector) for i, vector in enumerate(invalid_vectors, 1))],
    )
    neighbours_df = nearest_neighbours(
        vectors_df.filter("vec_id % 100 = 0"), vectors_df, LshConfig(width=0.01)
    )
    assert_rows(neighbours_df, [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 2.0**100)])
    assert tune_index(vectors_df).width > 0


def test_handles_empty_input(spark):
    vectors_df = table(spark, [])
    assert (
        nearest_neighbours(vectors_df, vectors_df, tune_index(vectors_df)).count() == 0
    )
