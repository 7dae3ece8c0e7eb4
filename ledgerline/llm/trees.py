"""Gradient-boosted trees over histograms, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64
DEPTH = 4
TREES = 80
LEARNING_RATE = 0.15
# Weight that draws a leaf's value towards zero, and least weight of a leaf.
SHRINKAGE = 1.0
MIN_WEIGHT = 1.0


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth.

    Inner node ``i`` of a tree has the children ``2 * i + 1`` and ``2 * i + 2``;
    a row goes to the second if its feature exceeds the threshold.  ``leaves``
    are in the order of the lowest level.
    """

    features: np.ndarray  # trees x inner nodes
    thresholds: np.ndarray
    leaves: np.ndarray  # trees x leaves
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all trees walked at once."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        inner = self.features.shape[1]
        for _ in range((inner + 1).bit_length() - 1):
            value = np.take_along_axis(rows, self.features[trees, node], axis=1)
            node = 2 * node + 1 + (value > self.thresholds[trees, node])
        total = self.start + self.leaves[trees, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def _best_split(binned: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[int, int]:
    """Feature and bin after which to split; without any gain, all rows go left."""
    n_features = binned.shape[1]
    cell = (binned + BINS * np.arange(n_features)).ravel()

    def summed(x: np.ndarray) -> np.ndarray:
        cells = np.bincount(cell, np.repeat(x, n_features), minlength=BINS * n_features)
        return cells.reshape(n_features, BINS).cumsum(axis=1)

    g, h = summed(slope), summed(weight)
    all_g, all_h = g[:, -1:], h[:, -1:]
    gain = g**2 / (h + SHRINKAGE) + (all_g - g) ** 2 / (all_h - h + SHRINKAGE) - all_g**2 / (all_h + SHRINKAGE)
    gain[(h < MIN_WEIGHT) | (all_h - h < MIN_WEIGHT)] = 0
    best = int(gain.argmax())
    return divmod(best, BINS) if gain.flat[best] > 1e-9 else (0, BINS - 1)


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit the logarithm of the odds of label 1, tree by tree.

    Features are cut into bins at their quantiles, so a split is found from
    sums per bin.  Without rows, or with one label only, the trees add nothing
    and the score is the share of label 1, drawn to a half.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    inner = 2**DEPTH - 1
    features = np.zeros((TREES, inner), dtype=np.int64)
    thresholds = np.full((TREES, inner), np.inf)
    leaves = np.zeros((TREES, inner + 1))
    if len(set(labels.tolist())) < 2:
        return Trees(features, thresholds, leaves, start)
    cuts = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0, method="lower").T
    binned = np.stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts, rows.T, strict=True)], axis=1)
    total = np.full(len(rows), start)
    for tree in range(TREES):
        share = 1 / (1 + np.exp(-total))
        slope, weight = labels - share, share * (1 - share)
        node = np.zeros(len(rows), dtype=np.int64)
        for parent in range(inner):
            mine = np.flatnonzero(node == parent)
            feature, last = _best_split(binned[mine], slope[mine], weight[mine]) if len(mine) else (0, BINS - 1)
            features[tree, parent] = feature
            thresholds[tree, parent] = cuts[feature, last] if last < BINS - 1 else np.inf
            node[mine] = 2 * parent + 1 + (binned[mine, feature] > last)
        leaf = node - inner
        sums = [np.bincount(leaf, x, minlength=inner + 1) for x in (slope, weight)]
        leaves[tree] = LEARNING_RATE * sums[0] / (sums[1] + SHRINKAGE)
        total += leaves[tree, leaf]
    return Trees(features, thresholds, leaves, start)
