"""Gradient-boosted trees over binned features, kept as flat arrays."""

from __future__ import annotations

import numpy as np

BINS = 64


class BoostedTrees:
    """Trees of one depth; node i's children are 2i + 1 and 2i + 2, its leaves follow its inner nodes."""

    def __init__(self, edges: np.ndarray, feature: np.ndarray, cut: np.ndarray, leaf: np.ndarray, base: float):
        self.edges, self.feature, self.cut, self.leaf, self.base = edges, feature, cut, leaf, base

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x, "left") for e, x in zip(self.edges, rows.T)]).astype(np.uint8)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1: all rows step down a tree together."""
        bins, total, all_rows = self._bins(rows), np.full(len(rows), self.base), np.arange(len(rows))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (bins[all_rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15) -> BoostedTrees:
        """Fit to 0/1 labels by Newton steps on the logistic loss; splits come from gradient histograms."""
        edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        share = (labels.sum() + 1) / (len(labels) + 2)
        inner = 2**depth - 1
        model = cls(edges, np.zeros((trees, inner), np.int64), np.full((trees, inner), BINS, np.int64), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
        bins, n_features = model._bins(rows), rows.shape[1]
        flat = bins + np.arange(n_features) * BINS
        total = np.full(len(rows), model.base)
        for t in range(trees):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = labels - chance, chance * (1 - chance)
            node = np.zeros(len(rows), np.int64)
            for level in range(depth):
                base, width = 2**level - 1, n_features * BINS
                place = ((node - base)[:, None] * width + flat).reshape(-1)
                sums = [
                    np.bincount(place, np.repeat(v, n_features), 2**level * width).reshape(2**level, n_features, BINS)
                    for v in (slope, bend)
                ]
                left_slope, left_bend = (s.cumsum(axis=2) for s in sums)
                all_slope, all_bend = left_slope[:, :, -1:], left_bend[:, :, -1:]
                right_slope, right_bend = all_slope - left_slope, all_bend - left_bend
                gain = left_slope**2 / (left_bend + 1) + right_slope**2 / (right_bend + 1) - all_slope**2 / (all_bend + 1)
                gain[(left_bend < 1) | (right_bend < 1)] = 0
                best = gain.reshape(2**level, -1).argmax(axis=1)
                useful = gain.reshape(2**level, -1).max(axis=1) > 1e-6
                model.feature[t, base : base + 2**level] = best // BINS
                model.cut[t, base : base + 2**level] = np.where(useful, best % BINS, BINS)
                node = 2 * node + 1 + (bins[np.arange(len(rows)), model.feature[t, node]] > model.cut[t, node])
            ends = node - inner
            top, low = (np.bincount(ends, v, inner + 1) for v in (slope, bend))
            model.leaf[t] = rate * top / (low + 1)
            total += model.leaf[t, ends]
        return model
