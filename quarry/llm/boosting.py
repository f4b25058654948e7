"""Small gradient-boosted trees for deciding on candidates inside tasks."""

from __future__ import annotations

import numpy as np


def _quantiles(values: np.ndarray, times: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The values at ``shares`` of the sorted ``values``, each repeated ``times``."""
    order = np.argsort(values, kind="stable")
    ends = np.cumsum(times[order])
    return values[order][np.searchsorted(ends, np.floor(shares * (ends[-1] - 1)), side="right")]


class BoostedTrees:
    """Binary classifier: trees fitted one after another to the log loss that is left.

    A tree is (feature, threshold, left, right) with the summed weight at its leaves.
    """

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, cuts: int = 12,
                 least: float = 5.0):
        self.size, self.depth, self.rate, self.cuts, self.least = trees, depth, rate, cuts, least
        self.start, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray, times: np.ndarray | None = None) -> BoostedTrees:
        """Learn ``y`` from ``x``; each row counts as often as ``times`` says, or once."""
        times = np.ones(len(y)) if times is None else np.asarray(times, float)
        share = np.clip(np.average(y, weights=times), 1e-3, 1 - 1e-3)
        self.start, self.trees = float(np.log(share / (1 - share))), []
        shares = np.linspace(0, 1, self.cuts + 2)[1:-1]
        cuts = [np.unique(_quantiles(x[:, f], times, shares)) for f in range(x.shape[1])]
        margin = np.full(len(x), self.start)
        for _ in range(self.size):
            p = 1 / (1 + np.exp(-margin))
            tree = self._grow(x, times * (y - p), times * p * (1 - p), times, cuts, self.depth)
            self.trees.append(tree)
            margin += self._apply(tree, x)
        return self

    def _grow(self, x, slope, curve, times, cuts, depth):
        best, total = (1e-6, None, None), slope.sum() ** 2 / (curve.sum() + 1)
        for f, own in enumerate(cuts if depth else ()):
            for cut in own:
                low = x[:, f] <= cut
                a, b = slope[low].sum(), curve[low].sum()
                if self.least <= times[low].sum() <= times.sum() - self.least:
                    gain = a * a / (b + 1) + (slope.sum() - a) ** 2 / (curve.sum() - b + 1) - total
                    best = max(best, (gain, f, cut), key=lambda g: g[0])
        if best[1] is None:
            return float(self.rate * slope.sum() / (curve.sum() + 1))
        low = x[:, best[1]] <= best[2]
        return (best[1], best[2], self._grow(x[low], slope[low], curve[low], times[low], cuts, depth - 1),
                self._grow(x[~low], slope[~low], curve[~low], times[~low], cuts, depth - 1))

    def _apply(self, tree, x):
        if isinstance(tree, float):
            return np.full(len(x), tree)
        low = x[:, tree[0]] <= tree[1]
        return np.where(low, self._apply(tree[2], x), self._apply(tree[3], x))

    def score(self, x: np.ndarray) -> np.ndarray:
        margin = self.start + sum(self._apply(tree, x) for tree in self.trees)
        return 1 / (1 + np.exp(-margin)) * np.ones(len(x))
