"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): outliers take fewer random splits to isolate."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROWS_PER_TREE = 256
DEPTH = 8


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees in heap order. A node without a split routes every row to the left."""

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    usual_path_length: float

    @classmethod
    def grow(
        cls, rows: np.ndarray, feature_weights: np.ndarray, num_trees: int, seed: int
    ) -> IsolationForest:
        """Fit a forest. Each split samples a feature by weight and a uniform threshold from its range in the node."""
        rng = np.random.default_rng(seed)
        features = np.zeros((num_trees, 2**DEPTH), np.intp)
        thresholds = np.full((num_trees, 2**DEPTH), np.inf)
        path_lengths = np.zeros((num_trees, 2**DEPTH))

        def split_node(tree: int, node: int, depth: int, node_rows: np.ndarray) -> None:
            min_values = node_rows.min(axis=0)
            max_values = node_rows.max(axis=0)
            cumulative_weights = np.cumsum(feature_weights * (min_values < max_values))
            if depth < DEPTH and cumulative_weights[-1] > 0:
                feature = np.searchsorted(
                    cumulative_weights,
                    rng.random() * cumulative_weights[-1],
                    side="right",
                )
                threshold = rng.uniform(min_values[feature], max_values[feature])
                right_mask = node_rows[:, feature] > threshold
                if right_mask.any():
                    features[tree, node], thresholds[tree, node] = feature, threshold
                    split_node(tree, 2 * node, depth + 1, node_rows[~right_mask])
                    split_node(tree, 2 * node + 1, depth + 1, node_rows[right_mask])
                    return
            path_lengths[tree, (node << (DEPTH - depth)) - 2**DEPTH] = (
                depth + _expected_depth(len(node_rows))
            )

        sample_size = min(ROWS_PER_TREE, len(rows))
        for tree in range(num_trees):
            split_node(
                tree, 1, 0, rows[rng.choice(len(rows), sample_size, replace=False)]
            )
        return cls(
            features, thresholds, path_lengths, max(_expected_depth(sample_size), 1.0)
        )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1: about 0.5 for inliers, higher for rows isolated in fewer splits."""
        tree_indices = np.arange(len(self.features))
        row_indices = np.arange(len(rows))[:, None]
        nodes = np.ones((len(rows), len(tree_indices)), np.intp)
        for _ in range(DEPTH):
            nodes = 2 * nodes + (
                rows[row_indices, self.features[tree_indices, nodes]]
                > self.thresholds[tree_indices, nodes]
            )
        return 2.0 ** (
            -self.path_lengths[tree_indices, nodes - 2**DEPTH].mean(axis=1)
            / self.usual_path_length
        )


def _expected_depth(num_rows: int) -> float:
    """Return the mean number of additional splits needed to isolate one of `num_rows` rows."""
    return float(2 * np.sum(1 / np.arange(1, num_rows)) - 2 * (num_rows - 1) / num_rows)
