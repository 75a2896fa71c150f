"""Approximate nearest neighbour search using multiprobe p-stable LSH over a sharded index.

Vectors are sharded by id, so duplicate vectors cannot cause skew. Each task builds the hash tables
for one shard, probes them for one block of queries, merges the candidates across tables and ranks
them by exact distance. Only the top k results per query and shard are emitted as rows.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, lit, row_number, size, struct

from wardline.functions.columns import is_true
from wardline.llm.batches import as_matrix
from wardline.llm.sampling import hashed_sample
from wardline.llm.stable_hashing import (
    Hasher,
    HashTables,
    LshConfig,
    euclidean_distances,
    tune_lsh,
)
from wardline.llm.tiles import build_tiles
from wardline.sources.scratch import SaveFn, interim_tables, materialize


def tune_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    sample_rows: int = 5_000,
) -> LshConfig:
    """Tune LSH parameters against brute-force search on a hash-based sample of at most ``sample_rows`` vectors.

    Neighbours are closer in the full table than in a sample, so recall on the full table is usually higher.
    """
    sample = (
        hashed_sample(_filter_valid_vectors(vectors), ["vec_id"], sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    if not len(sample):
        return LshConfig()
    dims = sample.value_lengths().to_numpy()
    common_dim_sample = sample.filter(dims == Counter(dims).most_common(1)[0][0])
    return tune_lsh(as_matrix(common_dim_sample).astype(np.float64), k, target_recall)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    plan: LshConfig,
    k: int = 10,
    shard_values: int = 1_000_000,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the Euclidean distance. Both inputs have ``vec_id`` and ``embedding`` columns. A query
    never matches its own id, and ties are broken by the smaller id. Queries with fewer than ``k`` LSH
    results fall back to brute-force search. Rows with a null id and vectors that are null, all zero or
    contain non-finite values are dropped. Rows are deduplicated by id. Only vectors of the same
    dimension are compared. Each shard holds about ``shard_values`` scalar values.
    """
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    with interim_tables(vectors.sparkSession) as save:
        lsh_results = materialize(
            _search(queries, vectors, plan, k, shard_values, save)
        )
        complete_ids = lsh_results.filter(col("rank") == k).select(
            col("query_id").alias("vec_id")
        )
        fallback_queries = save(queries.join(complete_ids, "vec_id", "left_anti"))
        if fallback_queries.isEmpty():
            return lsh_results
        complete_results = lsh_results.join(
            fallback_queries.select(col("vec_id").alias("query_id")),
            "query_id",
            "left_anti",
        )
        return materialize(
            complete_results.union(
                _search(fallback_queries, vectors, None, k, shard_values, save)
            )
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: is_true(F.abs(value) < float("inf")))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    )


def _search(
    queries: DataFrame,
    vectors: DataFrame,
    plan: LshConfig | None,
    k: int,
    shard_capacity: int,
    save: SaveFn,
) -> DataFrame:
    combined_df = queries.withColumn("is_probe", lit(True)).union(
        vectors.withColumn("is_probe", lit(False))
    )
    tile_inputs = combined_df.select(
        size("embedding").alias("group"),
        col("vec_id").alias("id"),
        (size("embedding") + (plan.tables if plan else 0)).alias("weight"),
        "is_probe",
        (~col("is_probe")).alias("is_target"),
        struct("vec_id", "embedding").alias("value"),
    )
    shard_results = build_tiles(tile_inputs, shard_capacity, save).mapInArrow(
        partial(_search_shards, plan, k), "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _search_shards(
    plan: LshConfig | None, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` results per query and shard, using brute-force search if ``plan`` is None."""
    for batch in batches:
        for query_block, shard in zip(batch["probes"], batch["targets"]):
            ids, vectors = _unique_vectors_by_id(shard.values)
            hash_tables = plan and HashTables(Hasher(plan, vectors.shape[1]), vectors)
            results = []
            for query_id, query in zip(*_unique_vectors_by_id(query_block.values)):
                candidates = (
                    hash_tables.candidates(query)
                    if hash_tables
                    else np.arange(len(ids))
                )
                candidates = candidates[ids[candidates] != query_id]
                dists = euclidean_distances(vectors[candidates], query)
                shortlist = (
                    np.flatnonzero(dists <= np.partition(dists, k)[k])
                    if len(dists) > k
                    else np.arange(len(dists))
                )
                top_k = shortlist[np.argsort(dists[shortlist], kind="stable")[:k]]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        dists[top_k],
                    )
                )
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*results)],
                names=["query_id", "vec_id", "score"],
            )


def _unique_vectors_by_id(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    ids, first_indices = np.unique(rows.field("vec_id").to_numpy(), return_index=True)
    return ids, as_matrix(rows.field("embedding"))[first_indices].astype(np.float64)
