"""Histogram gradient-boosted trees for two classes, stored as arrays.

Features are binned once; each level of a tree then needs only sums of
gradients by node, feature and bin.  All trees are complete binary trees of one
depth, so a forest is four matrices and prediction is a few array look-ups for
each level, for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class TreeArrays:
    """``feature`` and ``threshold`` of the inner nodes, ``value`` of the leaves, one row for each tree."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of finite numbers."""
        total = np.full(len(rows), self.base)
        inner, at = self.feature.shape[1], np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
              ridge: float = 1.0, least: int = 10) -> TreeArrays:
    """Fit to ``rows`` (finite numbers) and ``labels`` (0 or 1) by logistic loss; one class alone gives a constant."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    features = rows.shape[1]
    if not len(labels) or labels.min() == labels.max():
        return TreeArrays(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(features)]
    binned = np.stack([np.searchsorted(e, rows[:, j]) for j, e in enumerate(edges)], axis=1)
    cell = binned + np.arange(features) * bins
    total = np.full(len(rows), base)
    model = TreeArrays(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            place = ((node - first)[:, None] * features * bins + cell).ravel()
            sums = [np.bincount(place, np.repeat(v, features), nodes * features * bins).reshape(nodes, features, bins).cumsum(2)
                    for v in (slope, bend, np.ones(len(rows)))]
            (g, h, n), (all_g, all_h, all_n) = sums, [s[:, :, -1:] for s in sums]
            gain = g**2 / (h + ridge) + (all_g - g)**2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(n < least) | (all_n - n < least)] = 0
            flat = gain.reshape(nodes, -1)
            best = flat.argmax(axis=1)
            for i in np.flatnonzero(flat[np.arange(nodes), best] > 1e-9):
                j, b = divmod(int(best[i]), bins)
                model.feature[t, first + i], model.threshold[t, first + i] = j, edges[j][b]
            at = model.feature[t, node]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), at] > model.threshold[t, node])
        leaf = node - inner
        model.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        total += model.value[t][leaf]
    return model
