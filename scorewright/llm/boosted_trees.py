"""Gradient-boosted trees on binned features for two classes, scored without a loop over rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class TreeModel:
    """Complete binary trees of equal depth, flattened: node ``i`` has children ``2i+1`` and ``2i+2``."""

    start: float
    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray  # trees x inner nodes; larger values go right
    leaves: np.ndarray  # trees x leaves

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for every row."""
        if not len(rows):
            return np.empty(0)
        trees, inner = self.features.shape
        node = np.zeros((len(rows), trees), np.int64)
        at, tree = np.arange(len(rows))[:, None], np.arange(trees)[None, :]
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (rows[at, self.features[tree, node]] > self.thresholds[tree, node])
        return 1 / (1 + np.exp(-self.start - self.leaves[tree, node - inner].sum(axis=1)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              penalty: float = 2.0) -> TreeModel:
    """Trees that lower the logistic loss step by step.

    With no rows, or labels of one class, the model gives that class's smoothed
    share as every score.
    """
    n, width = rows.shape
    share = (labels.sum() + 1) / (n + 2)
    margin = np.full(n, np.log(share / (1 - share)))
    inner = 2**depth - 1
    features = np.zeros((trees, inner), np.int64)
    thresholds = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    start = float(np.log(share / (1 - share)))
    if n == 0 or labels.min() == labels.max():
        return TreeModel(start, features, thresholds, leaves)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    bins = np.stack([np.searchsorted(e, rows[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            best = np.full(nodes, 1e-6)
            for f, e in enumerate(edges):
                cell = (node - first) * BINS + bins[:, f]
                left_slope, left_curve = (np.bincount(cell, x, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for x in (slope, curve))
                all_slope, all_curve = left_slope[:, -1:], left_curve[:, -1:]
                gain = (left_slope**2 / (left_curve + penalty) + (all_slope - left_slope)**2 / (all_curve - left_curve + penalty)
                        - all_slope**2 / (all_curve + penalty))[:, : len(e)]
                if not gain.size:
                    continue
                cut = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(nodes), cut] > best)
                best[better] = gain[better, cut[better]]
                features[t, first + better], thresholds[t, first + better] = f, e[cut[better]]
            node = 2 * node + 1 + (rows[np.arange(n), features[t, node]] > thresholds[t, node])
        slopes, curves = (np.bincount(node - inner, x, inner + 1) for x in (slope, curve))
        leaves[t] = rate * slopes / (curves + penalty)
        margin += leaves[t, node - inner]
    return TreeModel(start, features, thresholds, leaves)
