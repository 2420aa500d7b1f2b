"""Isolation forest for anomaly detection: outliers are isolated in fewer random splits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def average_path_length(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``size`` points."""
    if size < 3:
        return float(size == 2)
    return 2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


@dataclass(frozen=True)
class IsolationTree:
    """An isolation tree stored in heap order. Each split records its feature's training range."""

    feature: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    # Path length added by each node: 1 for a split, or the expected remaining depth for a leaf.
    length: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, rng: np.random.Generator) -> IsolationTree:
        max_leaves = 2 ** (len(points) - 1).bit_length()
        feature, cut, length = np.zeros(2 * max_leaves, np.intp), *np.zeros(
            (2, 2 * max_leaves)
        )
        low = np.full(2 * max_leaves, -np.inf)
        high = np.full(2 * max_leaves, np.inf)
        stack = [(1, points)]
        while stack:
            node, rows = stack.pop()
            splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
            if node >= max_leaves or not splittable_features.size:
                length[node] = average_path_length(len(rows))
                continue
            feature[node], length[node] = (
                splittable_features[rng.integers(splittable_features.size)],
                1,
            )
            values = rows[:, feature[node]]
            low[node], high[node] = values.min(), values.max()
            cut[node] = rng.uniform(low[node], high[node])
            is_right = values > cut[node]
            stack += [(2 * node, rows[~is_right]), (2 * node + 1, rows[is_right])]
        return cls(feature, cut, low, high, length)

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return each point's expected path length as if it had been in the training sample.

        A point outside a node's range would have widened that range, and a split in the gap would
        have isolated it. Without this correction, an extreme outlier would score the same as the
        outermost inlier.
        """
        rows = np.arange(len(points))
        node = np.ones(len(points), np.intp)
        path_length = np.zeros(len(points))
        reach_prob = np.ones(len(points))
        for _ in range(len(self.length).bit_length() - 1):
            path_length += reach_prob * self.length[node]
            value = points[rows, self.feature[node]]
            low = self.low[node]
            high = self.high[node]
            gap = np.maximum(np.maximum(low - value, value - high), 0)
            reach_prob *= 1 - gap / (high - low + gap)
            node = 2 * node + (value > self.cut[node])
        return path_length


@dataclass(frozen=True)
class IsolationForest:
    trees: tuple[IsolationTree, ...]
    tree_size: int

    @classmethod
    def fit(
        cls, points: np.ndarray, num_trees: int, tree_size: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random sample of up to ``tree_size`` points."""
        rng = np.random.default_rng(seed)
        sample_size = min(tree_size, len(points))
        samples = (
            points[rng.choice(len(points), sample_size, replace=False)]
            for _ in range(num_trees)
        )
        return cls(
            (
                tuple(IsolationTree.grow(sample, rng) for sample in samples)
                if sample_size > 1
                else ()
            ),
            sample_size,
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for outliers, 0.5 or less for inliers, 0.5 with no trees."""
        if not self.trees:
            return np.full(len(points), 0.5)
        mean_path_length = sum(tree.path_lengths(points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_path_length / average_path_length(self.tree_size))
