"""Gradient-boosted decision trees for log loss, in numpy."""

from __future__ import annotations

import numpy as np

from .text_batches import sigmoid


class BoostedTrees:
    """Complete trees of fixed depth over features cut at quantiles."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.25, bins: int = 32):
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.bias = 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        """Each tree follows the gradient; a node's split has the largest gain."""
        n, width = x.shape
        edges = np.quantile(x, np.linspace(0, 1, self.bins + 1)[1:-1], axis=0)
        cells = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(width)], axis=1)
        share = y.mean().clip(0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        logits = np.full(n, self.bias)
        for _ in range(self.trees):
            p = sigmoid(logits)
            gradient, curve = y - p, p * (1 - p)
            feature, cut = np.zeros(2 ** self.depth - 1, np.int64), np.full(2 ** self.depth - 1, np.inf)
            at = np.zeros(n, dtype=np.int64)
            for level in range(self.depth):
                first, count = 2 ** level - 1, 2 ** level
                best = np.full(count, 1e-6)
                for f in range(width):
                    key = (at - first) * self.bins + cells[:, f]
                    g = np.bincount(key, gradient, count * self.bins).reshape(count, -1).cumsum(axis=1)
                    h = np.bincount(key, curve, count * self.bins).reshape(count, -1).cumsum(axis=1)
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = (g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1))[:, :-1]
                    place = gain.argmax(axis=1)
                    value = gain[np.arange(count), place]
                    better = value > best
                    best[better] = value[better]
                    feature[first:first + count][better] = f
                    cut[first:first + count][better] = edges[place[better], f]
                at = 2 * at + 1 + (x[np.arange(n), feature[at]] > cut[at])
            leaf = at - (2 ** self.depth - 1)
            values = self.rate * np.bincount(leaf, gradient, 2 ** self.depth) / (
                np.bincount(leaf, curve, 2 ** self.depth) + 1)
            self.splits.append((feature, cut, values))
            logits += values[leaf]

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each row."""
        out, rows = np.full(len(x), self.bias), np.arange(len(x))
        for feature, cut, values in self.splits:
            at = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > cut[at])
            out += values[at - len(cut)]
        return out
