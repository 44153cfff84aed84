"""Small gradient-boosted trees with monotonic constraints, kept as numpy node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All trees in one set of arrays; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    start: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of every row, all trees and rows advancing level by level together."""
        node = np.repeat(self.roots[None, :], len(rows), axis=0)
        at = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            node = self.children[node, (rows[at, self.feature[node]] > self.threshold[node]).astype(np.int8)]
        return self.start + self.value[node].sum(axis=1)


def _best_split(binned, grad, hess, edges, monotonic, low, high, ridge, least_rows):
    """(gain, feature, bin) of the best split of these rows that keeps the constraints."""
    total_g, total_h = grad.sum(), hess.sum()
    best = (1e-6, -1, -1)
    for f, cuts in enumerate(edges):
        n = len(cuts) + 1
        g = np.cumsum(np.bincount(binned[:, f], grad, n))[:-1]
        h = np.cumsum(np.bincount(binned[:, f], hess, n))[:-1]
        count = np.cumsum(np.bincount(binned[:, f], minlength=n))[:-1]
        left = np.clip(-g / (h + ridge), low, high)
        right = np.clip(-(total_g - g) / (total_h - h + ridge), low, high)
        gain = g * g / (h + ridge) + (total_g - g) ** 2 / (total_h - h + ridge) - total_g ** 2 / (total_h + ridge)
        allowed = (count >= least_rows) & (len(binned) - count >= least_rows)
        allowed &= monotonic[f] * (right - left) >= 0
        if allowed.any():
            k = int(np.argmax(np.where(allowed, gain, -np.inf)))
            best = max(best, (float(gain[k]), f, k))
    return best


def fit_trees(rows: np.ndarray, wanted: np.ndarray, monotonic: list[int], n_trees: int = 120, depth: int = 3,
              rate: float = 0.15, bins: int = 64, ridge: float = 1.0, least_rows: int = 5) -> Trees:
    """Fit log-odds of ``wanted`` (0 or 1).

    ``monotonic`` has +1 for a feature that may only raise the score, -1 for one
    that may only lower it, 0 for a free one.  A split on such a feature bounds
    the values below it at the middle of its two sides, so the order holds
    across whole trees.
    """
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    share = np.clip(wanted.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score = np.full(len(rows), start)
    roots, feature, threshold, children, value = [], [], [], [], []

    def grow(index, level, low, high):
        node = len(feature)
        g, h = grad[index], hess[index]
        leaf = float(np.clip(-g.sum() / (h.sum() + ridge), low, high)) * rate
        feature.append(0), threshold.append(0.0), children.append([node, node]), value.append(leaf)
        split = _best_split(binned[index], g, h, cuts, monotonic, low, high, ridge, least_rows) if level else (0, -1, 0)
        if split[1] < 0:
            score[index] += leaf
            return node
        _, f, k = split
        goes_left = binned[index, f] <= k
        left, right = index[goes_left], index[~goes_left]
        sides = [np.clip(-grad[i].sum() / (hess[i].sum() + ridge), low, high) for i in (left, right)]
        middle = float(sum(sides)) / 2
        bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
        feature[node], threshold[node] = f, float(cuts[f][k])
        pair = [grow(part, level - 1, *bound) for part, bound in zip((left, right), bounds[monotonic[f]])]
        children[node] = pair
        return node

    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-score))
        grad, hess = chance - wanted, chance * (1 - chance)
        roots.append(grow(np.arange(len(rows)), depth, -np.inf, np.inf))
    return Trees(np.array(roots), np.array(feature), np.array(threshold), np.array(children), np.array(value), start,
                 depth)
