"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 12


class KMeansTree(NamedTuple):
    """Child ids and child centroids for each node. Node 0 is the root; leaves are childless and use their node id.

    Nodes are numbered in depth-first order, so leaves with nearby ids are close together in the vector space.
    """

    children: list[list[int]]
    centres: list[np.ndarray]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest centroid at every level."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if self.children[node] and indices.size:
                assignments = _find_nearest_centres(points[indices], self.centres[node])
                stack += [
                    (child, indices[assignments == cluster])
                    for cluster, child in enumerate(self.children[node])
                ]
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest centroid and pushes the other branches onto a priority queue. The next descent
        starts from the nearest queued branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while self.children[node]:
                distances = ((self.centres[node] - point) ** 2).sum(axis=1).tolist()
                (_, node), *unexplored = sorted(
                    zip(distances, self.children[node], strict=True)
                )
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


def fit_tree(
    sample: np.ndarray, branching: int, leaf_points: int, seed: int
) -> KMeansTree:
    """Recursively cluster the distinct points in ``sample`` with k-means until no leaf exceeds ``leaf_points``."""
    rng = np.random.default_rng(seed)
    tree = KMeansTree([], [])
    stack = [([], np.unique(sample, axis=0))]
    while stack:
        siblings, points = stack.pop()
        siblings.append(len(tree.children))
        num_clusters = min(branching, -(-len(points) // leaf_points))
        centroids, assignments = (
            _fit_kmeans(points, num_clusters, rng)
            if num_clusters > 1
            else (points[:0], None)
        )
        tree.children.append([])
        tree.centres.append(centroids)
        if len(centroids) > 1:
            stack += [
                (tree.children[-1], points[assignments == cluster])
                for cluster in reversed(range(len(centroids)))
            ]
    return tree


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centroids of non-empty clusters and each point's cluster assignment."""
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        cluster_ids, assignments, sizes = np.unique(
            _find_nearest_centres(points, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = (
            (np.arange(len(cluster_ids))[:, None] == assignments)
            @ points
            / sizes[:, None]
        )
    return centroids, assignments


def _find_nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
