"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by fewer random splits are more anomalous."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_POINTS_PER_BATCH = 512


@dataclass(frozen=True)
class IsolationForest:
    """A forest stored as one complete binary tree per array row, where node ``i`` has children ``2i`` and ``2i + 1``.

    Each internal node splits on a ``feature`` whose sample values range from ``low`` to ``high``. For leaves,
    ``remaining`` is the expected number of further splits needed to isolate a point; for internal nodes it is -1.
    """

    feature: np.ndarray
    low: np.ndarray
    cut: np.ndarray
    high: np.ndarray
    remaining: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, points_per_tree: int, seed: int = 0
    ) -> IsolationForest:
        """Fit each tree on an independent subsample of ``points``. With no training data, all scores are equal."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        first_leaf = 1 << max(sample_size - 1, 0).bit_length()
        feature = np.zeros((trees, 2 * first_leaf), np.int64)
        low, threshold, high, remaining = np.zeros((4, *feature.shape))
        for tree in range(trees):
            stack = [(1, points[rng.permutation(len(points))[:sample_size]])]
            while stack:
                node, sample = stack.pop()
                idx = tree, node
                split_features = (
                    np.flatnonzero((sample != sample[:1]).any(axis=0))
                    if node < first_leaf
                    else []
                )
                if len(split_features) == 0:
                    remaining[idx] = _average_path_length(len(sample))
                    continue
                feature[idx], remaining[idx] = (
                    split_features[rng.integers(len(split_features))],
                    -1,
                )
                values = sample[:, feature[idx]]
                low[idx], high[idx] = values.min(), values.max()
                threshold[idx] = rng.uniform(low[idx], high[idx])
                stack += [
                    (2 * node, sample[values <= threshold[idx]]),
                    (2 * node + 1, sample[values > threshold[idx]]),
                ]
        return cls(
            feature, low, threshold, high, remaining, _average_path_length(sample_size)
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 per row: about 0.5 or less is normal, and near 1 is an outlier."""
        if self.usual_length == 0:
            return np.full(len(points), 0.5)
        batches = np.array_split(points, len(points) // _POINTS_PER_BATCH + 1)
        return 2 ** -(
            np.concatenate([self._path_lengths(batch) for batch in batches])
            / self.usual_length
        )

    def _path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return each point's mean path length, as if it had been in every tree's training sample.

        A point outside a node's range would have widened it, and the split would isolate it with probability
        proportional to the gap. Without this correction, a distant outlier would score the same as the sample extreme.
        """
        n_trees, nodes_per_tree = self.feature.shape
        node = np.ones((len(points), n_trees), np.int64)
        lengths = np.zeros(node.shape)
        survival_prob = np.ones(node.shape)
        for _ in range(nodes_per_tree.bit_length() - 1):
            idx = node + np.arange(n_trees) * nodes_per_tree
            low = self.low.take(idx)
            high = self.high.take(idx)
            remaining = self.remaining.take(idx)
            values = np.take_along_axis(points, self.feature.take(idx), axis=1)
            lengths += survival_prob * np.where(remaining < 0, 1, remaining)
            extended_range = np.maximum(high, values) - np.minimum(low, values)
            survival_prob *= np.divide(
                high - low,
                extended_range,
                out=np.zeros(node.shape),
                where=remaining < 0,
            )
            node = 2 * node + (values > self.cut.take(idx))
        return lengths.mean(axis=1)


def _average_path_length(n_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / k for k in range(2, n_points + 1))
