"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

Each node routes points within ``radius`` of its vantage point to the inner branch and the rest to
the outer branch. By the triangle inequality, an inner point can be within ``max_distance`` of an
outer one only if the latter is within ``radius + max_distance`` of the vantage point. Those outer
points are replicated to the inner branch, so the two branches never have to be compared. Each point
carries a bitmask of the depths at which it was replicated. Two points replicated at the same depth
are also compared in the outer branch, so skipping pairs whose masks overlap yields every pair
exactly once.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BITS = 64
_MAX_DEPTH = 63
_LEAF_POINTS = 256
_NUM_VANTAGE_CANDIDATES = 4
# A split must leave at most this fraction of the pairs, or replication costs more than it saves.
_MAX_REMAINING_PAIR_RATIO = 0.9
_COMPARISON_BATCH_SIZE = 1 << 20


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits that differ between unsigned fingerprints."""
    return np.bitwise_count(left ^ right)


@dataclass(frozen=True)
class ShardTree:
    """Upper levels of a tree, with shards as leaves. A node's outer child is at ``inner + 1``."""

    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray
    reach: int

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: int, max_distance: int) -> "ShardTree":
        """Build a tree by recursively splitting a sample, which affects balance but not results."""
        nodes, queue = [], deque([(sample, 0)])
        while queue:
            points, depth = queue.popleft()
            split = (
                _find_best_split(points, max_distance)
                if len(points) > leaf_size
                else None
            )
            if split is None or depth == _MAX_DEPTH:
                nodes.append((0, 0, -1))
                continue
            vantage, radius, distances = split
            nodes.append((vantage, radius, len(nodes) + len(queue) + 1))
            queue.append((points[distances <= radius + max_distance], depth + 1))
            queue.append((points[distances > radius], depth + 1))
        vantage, radius, inner = zip(*nodes)
        return cls(
            np.array(vantage, np.uint64),
            np.array(radius),
            np.array(inner),
            max_distance,
        )

    def route(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (point index, shard, replica mask) arrays for every shard a point is routed to."""
        index = np.arange(len(points))
        node = np.zeros_like(index)
        replica_mask = np.zeros_like(index)
        bit = 1
        while True:
            is_leaf = self.inner[node] < 0
            yield index[is_leaf], node[is_leaf], replica_mask[is_leaf]
            if is_leaf.all():
                return
            index = index[~is_leaf]
            node = node[~is_leaf]
            replica_mask = replica_mask[~is_leaf]
            margin = (
                hamming_distances(points[index], self.vantage[node]) - self.radius[node]
            )
            to_inner = margin <= self.reach
            to_outer = margin > 0
            index = np.concatenate((index[to_inner], index[to_outer]))
            replica_mask = np.concatenate(
                ((replica_mask | to_outer * bit)[to_inner], replica_mask[to_outer])
            )
            node = np.concatenate(
                (self.inner[node[to_inner]], self.inner[node[to_outer]] + 1)
            )
            bit <<= 1


def find_close_pairs(
    points: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique index pairs of points that differ in at most ``max_distance`` bits."""
    results = [np.empty((2, 0), np.intp)]
    stack = [(np.arange(len(points)), np.zeros(len(points), np.int64), 0)]
    while stack:
        index, replica_mask, depth = stack.pop()
        split = (
            _find_best_split(points[index], max_distance)
            if len(index) > _LEAF_POINTS
            else None
        )
        if split is None or depth == _MAX_DEPTH:
            results.extend(
                index[pairs]
                for pairs in _leaf_pairs(points[index], replica_mask, max_distance)
            )
            continue
        _, radius, distances = split
        to_inner = distances <= radius + max_distance
        to_outer = distances > radius
        stack.append(
            (
                index[to_inner],
                (replica_mask | to_outer * (1 << depth))[to_inner],
                depth + 1,
            )
        )
        stack.append((index[to_outer], replica_mask[to_outer], depth + 1))
    left, right = np.concatenate(results, axis=1)
    return left, right


def label_components(n_points: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each point with the lowest index in its connected component, given the edge list."""
    labels = np.arange(n_points)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
    return labels


def _find_best_split(
    points: np.ndarray, max_distance: int
) -> tuple[int, int, np.ndarray] | None:
    """Return a vantage point, its best radius and the distances, or None if no split pays off."""
    n_points = len(points)
    for vantage in points[
        np.linspace(0, n_points - 1, _NUM_VANTAGE_CANDIDATES).astype(int)
    ]:
        distances = hamming_distances(points, vantage)
        cdf = (
            np.cumsum(np.bincount(distances, minlength=BITS + 1 + max_distance))
            / n_points
        )
        remaining_ratio = cdf[max_distance:] ** 2 + (1 - cdf[: BITS + 1]) ** 2
        if remaining_ratio.min() <= _MAX_REMAINING_PAIR_RATIO:
            return int(vantage), int(remaining_ratio.argmin()), distances
    return None


def _leaf_pairs(
    points: np.ndarray, replica_mask: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    step = max(1, _COMPARISON_BATCH_SIZE // max(1, len(points)))
    for start in range(0, len(points), step):
        is_close = (
            hamming_distances(points[start : start + step, None], points[start:])
            <= max_distance
        )
        pairs = np.stack(np.divmod(np.flatnonzero(is_close), is_close.shape[1])) + start
        yield pairs[
            :,
            (pairs[0] < pairs[1])
            & (replica_mask[pairs[0]] & replica_mask[pairs[1]] == 0),
        ]
