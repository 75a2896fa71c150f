"""A k-d tree that partitions space into leaves with roughly equal point counts."""

from collections.abc import Iterator

import numpy as np


class KdTree:
    """A k-d tree that splits ``points`` at the median of the highest-variance axis.

    Splitting stops when a node has at most ``leaf_size`` points or all of its points are identical.
    The leaves cover the entire space, so a tree built from a sample can locate any point.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._splits: dict[int, tuple[int, float, int]] = {}
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            if (
                len(node_points) <= leaf_size
                or not (ranges := np.ptp(node_points, axis=0)).any()
            ):
                continue
            axis = int(np.argmax(np.where(ranges > 0, node_points.std(axis=0), -1)))
            values = node_points[:, axis]
            threshold = min(np.median(values), values[values < values.max()].max())
            left_child = 2 * len(self._splits) + 1
            self._splits[node] = (axis, float(threshold), left_child)
            stack += [
                (left_child, node_points[values <= threshold]),
                (left_child + 1, node_points[values > threshold]),
            ]

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf containing each point."""
        leaf_ids = np.zeros(len(points), dtype=np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node in self._splits and len(indices):
                axis, threshold, left_child = self._splits[node]
                is_left = points[indices, axis] <= threshold
                stack += [
                    (left_child, indices[is_left]),
                    (left_child + 1, indices[~is_left]),
                ]
            else:
                leaf_ids[indices] = node
        return leaf_ids

    def reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf ID with the indices of the points whose search radius overlaps that leaf."""
        stack = [(0, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indices, axis_distances = stack.pop()
            if node not in self._splits:
                yield node, indices
                continue
            axis, threshold, left_child = self._splits[node]
            split_offset = points[indices, axis] - threshold
            for child, offset in (
                (left_child, split_offset),
                (left_child + 1, -split_offset),
            ):
                child_distances = axis_distances.copy()
                child_distances[:, axis] = np.maximum(axis_distances[:, axis], offset)
                in_radius = np.linalg.norm(child_distances, axis=1) <= radii[indices]
                if in_radius.any():
                    stack.append(
                        (child, indices[in_radius], child_distances[in_radius])
                    )
