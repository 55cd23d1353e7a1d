"""Generalised additive model with pairwise interactions for two classes.

Every feature, and every chosen pair of features, has a lookup table over bins. Shallow trees on one
table at a time, taken in turn over many rounds with small steps, fill the tables; a score is the sum
of the table entries that a row's bins select.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
ROUNDS = 150
PAIR_ROUNDS = 60
PAIRS = 8
STEP = 0.15
SMOOTHING = 5.0  # added to the weight of each leaf


def _best_cut(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of bins in two."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    left = g[:-1] ** 2 / (w[:-1] + SMOOTHING)
    right = (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + SMOOTHING)
    gain = left + right - g[-1] ** 2 / (w[-1] + SMOOTHING)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value of each bin in a tree of this depth."""
    if depth and len(gradient) > 1:
        gain, cut = _best_cut(gradient, weight)
        if gain > 1e-9:
            return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), gradient.sum() / (weight.sum() + SMOOTHING))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values of a tree that cuts one feature of a pair, then each side by the other feature."""
    if _best_cut(gradient.sum(0), weight.sum(0))[0] > _best_cut(gradient.sum(1), weight.sum(1))[0]:
        return _pair_tree_rows(gradient.T, weight.T).T
    return _pair_tree_rows(gradient, weight)


def _pair_tree_rows(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    _, cut = _best_cut(gradient.sum(1), weight.sum(1))
    sides = [_tree(gradient[s].sum(0), weight[s].sum(0), 1) for s in (slice(None, cut), slice(cut, None))]
    return np.repeat(np.stack(sides), [cut, len(gradient) - cut], axis=0)


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    base: float = 0.0
    tables: np.ndarray = field(default_factory=lambda: np.zeros((0, BINS)))
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f, side="right") for e, f in zip(self.edges, features.T)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        bins = self.bins(features)
        total = np.full(len(bins), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[:, i], bins[:, j]]
        return 1 / (1 + np.exp(-total))

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit to rows of features and labels 0 or 1; without rows every score is a half."""
        n, count = features.shape
        if not n:
            return cls([np.zeros(0)] * count, 0.0, np.zeros((count, BINS)))
        edges = [np.unique(np.quantile(f, np.arange(1, BINS) / BINS)) for f in features.T]
        rate = (labels.sum() + 0.5) / (n + 1)
        model = cls(edges, float(np.log(rate / (1 - rate))), np.zeros((count, BINS)))
        bins = model.bins(features)
        total = np.full(n, model.base)

        def sums(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return np.bincount(cell, labels - p, cells), np.bincount(cell, p * (1 - p), cells)

        for _ in range(ROUNDS):
            for k in range(count):
                step = STEP * _tree(*sums(bins[:, k], BINS))
                model.tables[k] += step
                total += step[bins[:, k]]

        cells = {(i, j): bins[:, i] * BINS + bins[:, j] for i, j in combinations(range(count), 2)}
        square = (BINS, BINS)
        gains = {}
        for pair, cell in cells.items():
            gradient, weight = (x.reshape(square) for x in sums(cell, BINS * BINS))
            gains[pair] = float((_pair_tree(gradient, weight) * gradient).sum())
        model.pairs = sorted(gains, key=lambda p: -gains[p])[:PAIRS]
        model.pair_tables = [np.zeros(square) for _ in model.pairs]
        for _ in range(PAIR_ROUNDS):
            for pair, table in zip(model.pairs, model.pair_tables):
                step = STEP * _pair_tree(*(x.reshape(square) for x in sums(cells[pair], BINS * BINS)))
                table += step
                total += step.ravel()[cells[pair]]
        return model
