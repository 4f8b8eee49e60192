"""A hierarchical k-means tree over unit vectors, with best-bin-first search.

The method is from Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

import heapq
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ITERATIONS = 10


class Tree(NamedTuple):
    """A k-means tree in breadth-first order. The children of node ``i`` are ``range(bounds[i], bounds[i + 1])``."""

    centres: np.ndarray
    bounds: np.ndarray

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, end = self.bounds[node : node + 2]
            if start == end:
                leaves[rows] = node
            else:
                nearest = start + (vectors[rows] @ self.centres[start:end].T).argmax(
                    axis=1
                )
                stack += [
                    (child, rows[nearest == child]) for child in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order: descend, queue unexplored branches, and resume at the nearest."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            while children := range(*self.bounds[node : node + 2]):
                distances = -(self.centres[children.start : children.stop] @ query)
                (_, node), *unexplored = sorted(zip(distances.tolist(), children))
                for branch in unexplored:
                    heapq.heappush(heap, branch)
            yield node


def fit_tree(sample: np.ndarray, branching: int, leaf_size: int, seed: int) -> Tree:
    """Split a sample's distinct vectors by k-means until every leaf has at most ``leaf_size`` or cannot be split."""
    rng = np.random.default_rng(seed)
    centres = [np.zeros(sample.shape[1])]
    bounds = [1]
    queue = deque([np.unique(sample, axis=0)])
    while queue:
        vectors = queue.popleft()
        n_clusters = min(branching, -(-len(vectors) // leaf_size))
        clusters = _spherical_kmeans(vectors, n_clusters, rng) if n_clusters > 1 else []
        if len(clusters) > 1:
            centres += [centre for centre, _ in clusters]
            queue += [members for _, members in clusters]
        bounds.append(len(centres))
    return Tree(np.array(centres), np.array(bounds))


def _spherical_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[tuple]:
    """Run spherical k-means and return the centre and members of each non-empty cluster."""
    centres = rng.choice(vectors, n_clusters, replace=False)
    for _ in range(_ITERATIONS):
        sums = np.eye(n_clusters)[(vectors @ centres.T).argmax(axis=1)].T @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres, where=norms > 0)
    nearest = (vectors @ centres.T).argmax(axis=1)
    return [
        (centres[cluster], vectors[nearest == cluster])
        for cluster in np.unique(nearest)
    ]
