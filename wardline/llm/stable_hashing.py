"""p-stable locality-sensitive hashing (Datar et al., 2004) with query-directed probing (Lv et al., 2007)."""

import heapq
from dataclasses import dataclass, replace
from itertools import count

import numpy as np

from wardline.llm.batches import concat_ranges


@dataclass(frozen=True)
class LshConfig:
    """Multi-probe LSH parameters.

    Each of the ``tables`` hash tables is keyed by ``hashes`` Gaussian projections, quantized into slots of
    size ``width``. A query ranks ``probes_per_table`` buckets per table and probes the top ``probes`` overall.
    """

    width: float = 1.0
    probes: int = 1_000
    tables: int = 32
    hashes: int = 16
    probes_per_table: int = 256
    seed: int = 0


class Hasher:
    """LSH hash functions for a given config and vector dimension."""

    def __init__(self, config: LshConfig, dimensions: int):
        rng = np.random.default_rng(config.seed)
        shape = (config.tables, config.hashes)
        self.plan = config
        self._directions = rng.standard_normal((*shape, dimensions)) / config.width
        self._shifts = rng.random(shape)
        # A bucket key is linear in its slot indices, so moving to an adjacent slot adds a known delta.
        self._steps = rng.integers(-(1 << 63), 1 << 63, shape)
        self._origins = rng.integers(-(1 << 63), 1 << 63, config.tables)
        self._perturbations = _perturbation_sets(config.hashes, config.probes_per_table)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys, with one row per table and one column per vector."""
        tables = zip(self._directions, self._shifts, self._steps, self._origins)
        return np.stack(
            [
                _slots(vectors @ directions.T + shifts) @ steps + origin
                for directions, shifts, steps, origin in tables
            ]
        )

    def probe_sequence(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe across all tables, most likely to contain a neighbour first.

        The probability decreases with the sum of squared distances to the slot boundaries crossed.
        """
        projections = self._directions @ query + self._shifts
        slot_offsets = projections - np.floor(projections)
        boundary_dists, deltas = np.hstack([slot_offsets, 1 - slot_offsets]), np.hstack(
            [-self._steps, self._steps]
        )
        order = np.argsort(boundary_dists, axis=1)
        boundary_dists, deltas = (
            np.take_along_axis(values, order, axis=1)
            for values in (boundary_dists, deltas)
        )
        base_keys = (_slots(projections) * self._steps).sum(axis=1) + self._origins
        keys = base_keys[:, None] + deltas @ self._perturbations
        return keys.ravel()[
            np.argsort(boundary_dists**2 @ self._perturbations, axis=None)
        ]


class HashTables:
    """LSH index that stores all hash tables in a single sorted array of bucket keys."""

    def __init__(self, hasher: Hasher, vectors: np.ndarray):
        keys = hasher.keys(vectors).ravel()
        order = np.argsort(keys)
        self._hasher = hasher
        self._keys = keys[order]
        self._rows = order % len(vectors)
        self._size = len(vectors)

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the distinct row indices found in the probed buckets."""
        probe_keys = np.sort(
            self._hasher.probe_sequence(query)[: self._hasher.plan.probes]
        )
        starts, ends = (
            np.searchsorted(self._keys, probe_keys, side) for side in ("left", "right")
        )
        is_candidate = np.zeros(self._size, bool)
        is_candidate[self._rows[concat_ranges(starts, ends - starts)]] = True
        return np.flatnonzero(is_candidate)


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances from element-wise differences, so that identical vectors tie exactly."""
    differences = vectors - query
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def tune_lsh(
    sample: np.ndarray,
    k: int,
    recall: float,
    config: LshConfig = LshConfig(),
    num_queries: int = 200,
) -> LshConfig:
    """Find the slot width and minimum probe count that reach the target ``recall`` on ``num_queries`` queries."""
    k = min(k, len(sample) - 1)
    if k < 1:
        return config
    queries = sample[:num_queries]
    distances = np.stack([euclidean_distances(sample, query) for query in queries])
    np.fill_diagonal(distances, np.inf)
    neighbours = np.argsort(distances, axis=1)[:, :k]
    radii = np.take_along_axis(distances, neighbours[:, -1:], axis=1)
    radii = radii[(radii > 0) & np.isfinite(radii)]
    for attempt in count():
        config = replace(
            config,
            width=3
            * 1.25**attempt
            * (float(np.quantile(radii, 0.75)) if radii.size else 1.0),
        )
        hasher = Hasher(config, sample.shape[1])
        keys, probes_needed = hasher.keys(sample), []
        for query, nearest in zip(queries, neighbours):
            ranks = dict(zip(hasher.probe_sequence(query).tolist(), count(1)))
            probes_needed += [
                min(ranks.get(key, np.inf) for key in buckets)
                for buckets in keys[:, nearest].T.tolist()
            ]
        num_probes = np.quantile(probes_needed, recall, method="higher")
        if np.isfinite(num_probes):
            return replace(config, probes=max(int(num_probes), config.tables))


def _slots(projections: np.ndarray) -> np.ndarray:
    return np.floor(projections).clip(-(2.0**62), 2.0**62).astype(np.int64)


def _perturbation_sets(num_hashes: int, num_probes: int) -> np.ndarray:
    """Return a 0/1 matrix of the slot boundaries (rows, nearest first) crossed by each probe (columns).

    Sets are generated from a min-heap in order of expected score, starting with the empty set. Sets
    that would cross both boundaries of the same slot are skipped.
    """
    ranks = np.arange(1, num_hashes + 1)
    scale = 4 * (num_hashes + 1) * (num_hashes + 2)
    near_scores = ranks * (ranks + 1) / scale
    expected_scores = np.r_[
        near_scores, (1 - ranks / (num_hashes + 1) + near_scores)[::-1]
    ].tolist()
    selected = [()]
    heap = [(expected_scores[0], (0,))]
    while heap and len(selected) < num_probes:
        _, boundaries = heapq.heappop(heap)
        if not any(2 * num_hashes - 1 - i in boundaries for i in boundaries):
            selected.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < 2 * num_hashes:
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(
                    heap, (sum(expected_scores[i] for i in successor), successor)
                )
    return np.array(
        [[i in boundaries for boundaries in selected] for i in range(2 * num_hashes)],
        np.int64,
    )
