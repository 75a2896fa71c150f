"""Exact k-nearest-neighbour search over all rows, for low-dimensional points.

1. Deduplicate identical points into one *site*, keeping only the IDs that could appear in a result.
2. Partition the sites into cells of similar size and run a local search within each cell.
3. If a site's search radius crosses its cell boundary, also search the other cells it overlaps.

This avoids an all-pairs comparison, and duplicate points can't skew the cell sizes.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    posexplode,
    sort_array,
)

from wardline.operators.joins import lookup_join
from wardline.operators.kd_tree import KdTree
from wardline.operators.projection import union_by_name
from wardline.operators.ranking import top_per_group
from wardline.sources.scratch import materialize

POINTS_PER_CELL = 100_000
_SAMPLE_PER_CELL = 32
_LEAF_SIZE = 192

# Distances are rounded so that ties compare equal despite floating-point error.
_DECIMALS = 12
_DISTANCE_TOLERANCE = 1e-9
_NEIGHBORS_SCHEMA = (
    "point array<double>, neighbors array<bigint>, distances array<double>"
)


def nearest_neighbors(
    points_df: DataFrame,
    key: str,
    k: int,
    cell_sites: int = POINTS_PER_CELL,
    max_cells: int = 65_536,
    eligible: Column | None = None,
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours, excluding itself, as ``position``, ``neighbor_id`` and ``distance``.

    ``points_df`` must have a unique bigint ``key`` and a ``point`` array of finite doubles. It is scanned
    several times. Distances are Euclidean, and ties are broken by lowest ID. If ``eligible`` is given,
    only rows matching that predicate can be neighbours.

    Each task holds a cell of about ``cell_sites`` distinct points, with boundaries computed from a sample
    of 32 points per cell. Raises ``ValueError`` if more than ``max_cells`` cells are needed.
    """
    num_neighbors = k + 1
    eligible_df = points_df if eligible is None else points_df.filter(eligible)
    lowest_ids_df = top_per_group(
        eligible_df.select(key, "point"), ["point"], [key], num_neighbors
    )
    if eligible is not None:
        lowest_ids_df = union_by_name([lowest_ids_df, points_df.select("point")])
    sites_df = materialize(
        lowest_ids_df.groupBy("point").agg(collect_list(key).alias("ids"))
    )
    partition_tree = _build_partition_tree(sites_df, cell_sites, max_cells)

    @arrow_udf("bigint")
    def assign_cell(point: pa.Array) -> pa.Array:
        return pa.array(partition_tree.locate(_to_matrix(point)))

    def search_local_cell(sites: pa.Table) -> pa.Table:
        result = _search_neighbors(sites, sites, num_neighbors)
        radii = _to_matrix(result["distances"])[:, -1] + _DISTANCE_TOLERANCE
        remote_cells = [[] for _ in range(len(sites))]
        for cell, indices in partition_tree.reach(_to_matrix(sites["point"]), radii):
            if cell != sites["cell"][0].as_py():
                for index in indices:
                    remote_cells[index].append(cell)
        result = result.append_column(
            "visits", pa.array(remote_cells, pa.list_(pa.int64()))
        )
        return result.append_column("cell", sites["cell"]).append_column(
            "ids", sites["ids"]
        )

    def search_remote_cell(queries: pa.Table, sites: pa.Table) -> pa.Table:
        return _search_neighbors(queries, sites, num_neighbors)

    local_results_df = materialize(
        sites_df.withColumn("cell", assign_cell("point"))
        .groupBy("cell")
        .applyInArrow(
            search_local_cell,
            f"{_NEIGHBORS_SCHEMA}, visits array<bigint>, cell bigint, ids array<bigint>",
        )
    )
    remote_queries_df = local_results_df.select(
        explode("visits").alias("cell"), col("point").alias("point")
    )
    remote_results_df = (
        remote_queries_df.groupBy("cell")
        .cogroup(local_results_df.select("cell", "point", "ids").groupBy("cell"))
        .applyInArrow(search_remote_cell, _NEIGHBORS_SCHEMA)
    )

    candidates = flatten(collect_list(arrays_zip("distances", "neighbors")))
    nearest_df = (
        remote_results_df.unionByName(
            local_results_df.select(*remote_results_df.columns)
        )
        .groupBy("point")
        .agg(F.slice(sort_array(candidates), 1, num_neighbors).alias("nearest"))
    )
    valid_neighbors = F.filter(
        "nearest", lambda x: (x["neighbors"] != col(key)) & (x["distances"] < math.inf)
    )
    return (
        lookup_join(points_df, nearest_df, ["point"], "inner")
        .select(key, posexplode(F.slice(valid_neighbors, 1, k)).alias("index", "near"))
        .select(
            key,
            (col("index") + 1).alias("position"),
            col("near.neighbors").alias("neighbor_id"),
            col("near.distances").alias("distance"),
        )
    )


def _build_partition_tree(
    sites_df: DataFrame, cell_sites: int, max_cells: int
) -> KdTree:
    """Build a k-d tree from a sample of the sites. Its cell boundaries affect partitioning, not results."""
    num_sites = sites_df.count()
    parallelism = min(
        sites_df.sparkSession.sparkContext.defaultParallelism,
        num_sites // (8 * _LEAF_SIZE),
    )
    num_cells = max(math.ceil(num_sites / cell_sites), parallelism)
    if num_cells > max_cells:
        raise ValueError(
            f"{num_sites} distinct points need {num_cells} cells; raise cell_sites or max_cells"
        )
    fraction = min(num_cells * _SAMPLE_PER_CELL / max(num_sites, 1), 1.0)
    sample = sites_df.select("point").sample(fraction, seed=0).toArrow()
    return KdTree(_to_matrix(sample["point"]), _SAMPLE_PER_CELL)


def _search_neighbors(queries: pa.Table, sites: pa.Table, k: int) -> pa.Table:
    """Find the ``k`` nearest IDs in ``sites`` for each query, padding with infinite distances if there are fewer."""
    query_points = _to_matrix(queries["point"])
    distances = np.full((len(query_points), k), np.inf)
    neighbors = np.zeros((len(query_points), k), dtype=np.int64)

    id_lists = sites["ids"].combine_chunks()
    if len(queries) and len(ids := id_lists.flatten().to_numpy()):
        points = np.repeat(
            _to_matrix(sites["point"]), id_lists.value_lengths().to_numpy(), axis=0
        )
        tree = KdTree(points, _LEAF_SIZE)
        leaf_ids = tree.locate(points)
        order = np.lexsort((ids, leaf_ids))
        ids, points, leaf_ids = ids[order], points[order], leaf_ids[order]

        def search_leaf(leaf_id: int, indices: np.ndarray) -> None:
            leaf_slice = slice(*np.searchsorted(leaf_ids, [leaf_id, leaf_id + 1]))
            nearest_distances, nearest_indices = _find_k_nearest(
                query_points[indices], points[leaf_slice], k
            )
            all_distances = np.hstack([distances[indices], nearest_distances])
            all_ids = np.hstack([neighbors[indices], ids[leaf_slice][nearest_indices]])
            top_k = np.lexsort((all_ids, all_distances))[:, :k]
            distances[indices] = np.take_along_axis(all_distances, top_k, axis=1)
            neighbors[indices] = np.take_along_axis(all_ids, top_k, axis=1)

        query_leaf_ids = tree.locate(query_points)
        for leaf_id, indices in tree.reach(query_points, np.zeros(len(query_points))):
            search_leaf(leaf_id, indices[query_leaf_ids[indices] == leaf_id])
        for leaf_id, indices in tree.reach(
            query_points, distances[:, -1] + _DISTANCE_TOLERANCE
        ):
            search_leaf(leaf_id, indices[query_leaf_ids[indices] != leaf_id])

    return pa.table(
        {
            "point": queries["point"],
            "neighbors": _to_list_array(neighbors),
            "distances": _to_list_array(distances),
        }
    )


def _find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and indices of each query's ``k`` nearest points, breaking ties by lowest index."""
    squared_distances = sum(
        (queries[:, axis, None] - points[:, axis]) ** 2
        for axis in range(points.shape[1])
    )
    distance_matrix = np.round(np.sqrt(squared_distances), _DECIMALS)
    query_indices = np.arange(len(queries))
    distances, indices = [], []
    for _ in range(k):
        indices.append(distance_matrix.argmin(axis=1))
        distances.append(distance_matrix[query_indices, indices[-1]])
        distance_matrix[query_indices, indices[-1]] = np.inf
    return np.column_stack(distances), np.column_stack(indices)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if not len(list_array):
        return np.empty((0, 0))
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
