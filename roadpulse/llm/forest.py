"""A forest of random-projection trees (Dasgupta and Freund, STOC 2008), used within nearest-neighbour search tasks."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of hyperplanes. Node ``k`` has children ``2k`` and ``2k + 1``; node 0 is unused.

    Leaf IDs are consecutive across the whole forest, tree by tree.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_trees: int, depth: int, seed: int) -> "Forest":
        """Build the trees, splitting each node at the median projection of its points onto a line through two of them."""
        rng = np.random.default_rng(seed)
        normals = np.zeros((n_trees, 1 << depth, sample.shape[1]), np.float32)
        offsets = np.zeros(normals.shape[:2])
        for tree in range(n_trees):
            indices_by_node = {1: np.arange(len(sample))}
            for node in range(1, 1 << depth):
                indices = indices_by_node.pop(node)
                points = sample[indices]
                normals[tree, node] = _sample_split_direction(points, rng)
                projections = points @ normals[tree, node]
                offsets[tree, node] = _find_split_threshold(projections)
                is_above = projections > offsets[tree, node]
                indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                    indices[~is_above],
                    indices[is_above],
                )
        return cls(normals, offsets)

    @property
    def n_dimensions(self) -> int:
        """The dimensionality of the vectors."""
        return self.normals.shape[2]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID in every tree."""
        n_trees, leaves_per_tree = self.offsets.shape
        leaves = np.empty((len(vectors), n_trees), np.int32)
        for tree in range(n_trees):
            nodes = np.ones(len(vectors), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum("ij,ij->i", vectors, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.offsets[tree, nodes])
            leaves[:, tree] = (tree - 1) * leaves_per_tree + nodes
        return leaves

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-first order.

        All trees share one priority queue, so the search goes deeper into whichever tree best matches the query. A
        node's cost is the sum of the query's squared distances to the hyperplanes that must be crossed to reach it.
        """
        n_trees, leaves_per_tree = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = float(
                    query @ self.normals[tree, node] - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node


def _sample_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    direction = (
        np.subtract(*points[rng.choice(len(points), 2, replace=False)])
        if len(points) > 1
        else None
    )
    if direction is None or not 0 < np.linalg.norm(direction) < math.inf:
        direction = rng.standard_normal(points.shape[1])
    return direction / np.linalg.norm(direction)


def _find_split_threshold(projections: np.ndarray) -> float:
    """Return a median threshold midway between two sample points, so rounding cannot move a point across it."""
    mid = len(projections) // 2
    return np.sort(projections)[mid - 1 : mid + 1].mean() if mid else 0.0
