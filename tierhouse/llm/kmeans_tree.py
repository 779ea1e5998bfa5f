"""A hierarchical k-means tree for maximum inner product search, with best-bin-first traversal.

Based on Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data", IEEE TPAMI 2014.
Before clustering, vectors are augmented with a coordinate that equalizes their norms (Bachrach et al., RecSys
2014), so that a cluster's members are similar in both magnitude and direction.
"""

import heapq
import math
from collections.abc import Iterator, Mapping

import numpy as np

_KMEANS_STEPS = 10


class KMeansTree:
    """A k-means tree with nodes numbered from 0, the root. A leaf is a node without children."""

    def __init__(
        self,
        sample: np.ndarray,
        num_leaves: int,
        branching_factor: int,
        seed: int,
        max_norm: float | None = None,
    ):
        """Build the tree from `sample`. To graft it onto another tree, pass that tree's `longest` as `max_norm`."""
        self.longest = max_norm or float(np.linalg.norm(sample, axis=1).max())
        self._children: list[list[int]] = []
        centroids = []
        expected_margins = []
        rng = np.random.default_rng(seed)

        def build_subtree(points: np.ndarray, leaf_budget: int) -> int:
            node = len(centroids)
            centroids.append(points.mean(axis=0))
            # Expected margin of the best point's inner product over the centroid's, for a unit-norm query.
            expected_margins.append(
                math.sqrt(2 * math.log(len(points)) * points[:, :-1].var(axis=0).mean())
            )
            self._children.append([])
            clusters = (
                _kmeans(points, min(branching_factor, leaf_budget), rng)
                if leaf_budget > 1
                else []
            )
            if len(clusters) > 1:
                child_budgets = [
                    min(
                        leaf_budget - 1, round(leaf_budget * len(cluster) / len(points))
                    )
                    for cluster in clusters
                ]
                self._children[node] = [
                    build_subtree(cluster, child_budget)
                    for cluster, child_budget in zip(clusters, child_budgets)
                ]
            return node

        build_subtree(self._lifted(sample), num_leaves)
        self._centres = np.array(centroids)
        self._promises = np.column_stack([self._centres[:, :-1], expected_margins])

    @property
    def nodes(self) -> int:
        return len(self._children)

    def graft(self, subtrees: Mapping[int, "KMeansTree"]) -> None:
        """Expand each given leaf with the subtree built from that leaf's vectors."""
        for leaf, subtree in subtrees.items():
            node_offset = self.nodes - 1
            root_children, *descendant_children = (
                [child + node_offset for child in children]
                for children in subtree._children
            )
            self._children[leaf] = root_children
            self._children += descendant_children
        self._centres = np.concatenate(
            [self._centres, *(subtree._centres[1:] for subtree in subtrees.values())]
        )
        self._promises = np.concatenate(
            [self._promises, *(subtree._promises[1:] for subtree in subtrees.values())]
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at every level."""
        points = self._lifted(vectors)
        nodes = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            nodes[row_indices] = node
            if len(row_indices) and (children := self._children[node]):
                labels = _assign_nearest_centroids(
                    points[row_indices], self._centres[children]
                )
                stack += [
                    (child, row_indices[labels == index])
                    for index, child in enumerate(children)
                ]
        return nodes

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, keeping unexplored branches in a priority queue."""
        probe = -np.append(query, np.linalg.norm(query))
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self._children[node]:
                for entry in zip((self._promises[children] @ probe).tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        squared_norm_gap = np.maximum(
            self.longest**2 - np.square(vectors).sum(axis=1), 0
        )
        return np.column_stack([vectors, np.sqrt(squared_norm_gap)])


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Cluster the points with Lloyd's algorithm, dropping empty clusters."""
    centroids = points[
        rng.choice(len(points), min(num_clusters, len(points)), replace=False)
    ]
    for _ in range(_KMEANS_STEPS):
        labels = _assign_nearest_centroids(points, centroids)
        cluster_masks = np.unique(labels)[:, None] == labels
        centroids = cluster_masks @ points / cluster_masks.sum(axis=1, keepdims=True)
    return [points[mask] for mask in cluster_masks]
