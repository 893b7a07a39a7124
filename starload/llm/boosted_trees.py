"""Histogram gradient-boosted trees for two classes, on a table that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth, flattened: row i holds tree i, node by node from its root."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, table: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row; all rows walk down a tree at once."""
        total, rows = np.full(len(table), self.base), np.arange(len(table))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(table), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (table[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    table: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    penalty: float = 2.0,
) -> BoostedTrees:
    """Fit trees to ``labels`` (0 or 1) on histograms of quantile bins.

    Without both classes there is nothing to learn, and the model answers with the share of class 1; with no rows
    at all it answers 1.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = float(labels.mean()) if len(labels) else 1.0
    share = min(max(share, 1e-6), 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        trees = 0
    features = table.shape[1]
    cuts = np.quantile(table, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T if len(table) else np.zeros((features, bins - 1))
    codes = np.stack([np.searchsorted(c, x, "left") for c, x in zip(cuts, table.T, strict=True)], 1)
    slots = codes + np.arange(features) * bins
    out = BoostedTrees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    total = np.full(len(table), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(table), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = (slots + ((node - first) * features * bins)[:, None]).ravel()
            shape = (width, features, bins)
            g = np.bincount(at, np.repeat(slope, features), width * features * bins).reshape(shape).cumsum(2)
            h = np.bincount(at, np.repeat(bend, features), width * features * bins).reshape(shape).cumsum(2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
            best = gain[:, :, :-1].reshape(width, -1).argmax(1)
            feature, cut = np.divmod(best, bins - 1)
            out.feature[tree, first : first + width] = feature
            out.threshold[tree, first : first + width] = cuts[feature, cut]
            own = node - first
            node = 2 * node + 1 + (codes[np.arange(len(table)), feature[own]] > cut[own])
        node -= inner
        value = np.bincount(node, slope, leaves) / (np.bincount(node, bend, leaves) + penalty)
        out.leaf[tree] = rate * value
        total += out.leaf[tree][node]
    return out
