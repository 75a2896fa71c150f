"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from wardline.operators.joins import lookup_join
from wardline.sources.scratch import SaveFn

_EDGE_SCHEMA = "node long, parent long"
_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(input_edges: DataFrame, save: SaveFn) -> DataFrame:
    """Map each non-root ``node`` to ``parent``, the root (smallest node) of its component.

    ``input_edges`` must have two non-null integer columns. Each iteration contracts every partition's
    edges into stars, then halves path lengths by pointer jumping, until convergence.
    Edges are first partitioned by their first column, which should not be heavily skewed, and later by
    their larger endpoint, so the root of a huge component never becomes a hot key.
    """
    edges = input_edges.toDF("node", "parent")
    while True:
        # Contraction can depend on edge order within a task, so materialize the result before any shuffle.
        edges = save(
            edges.repartition("node").mapInArrow(_contract_edges, _EDGE_SCHEMA)
        )
        parents = edges.groupBy("node").agg(F.min("parent").alias("parent"))
        if _is_star_forest(edges):
            return parents
        with_grandparents = lookup_join(
            edges, parents.toDF("parent", "lowest"), ["parent"]
        )
        edges = with_grandparents.select(
            "node", coalesce("lowest", "parent").alias("parent")
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has exactly one parent after adding a self-loop to each parent."""
    edges_by_node = edges.union(edges.select("parent", "parent")).groupBy("node")
    return (
        edges_by_node.agg((F.min("parent") < F.max("parent")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(
            np.stack([column.to_numpy() for column in batch.columns]).astype(np.int64)
        )
        edge_count += len(batch)
        if edge_count >= _MAX_EDGES_IN_MEMORY:
            yield _to_star_edges(np.hstack(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Contract each component into a star whose edges point directly to its smallest node."""
    nodes, edges = np.unique(edges, return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        edges = parents[edges]
    is_child = parents != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_child], "parent": nodes[parents[is_child]]}
    )
