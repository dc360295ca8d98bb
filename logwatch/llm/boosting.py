"""Gradient-boosted trees for a yes-or-no label, small enough to send to every task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A complete binary tree: inner nodes by level, then the leaves' values."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        at = np.zeros(len(rows), dtype=np.int64)
        everyone = np.arange(len(rows))
        while len(at) and at[0] < len(self.feature):
            at = 2 * at + 1 + (rows[everyone, self.feature[at]] > self.threshold[at])
        return self.leaf[at - len(self.feature)]


class Boosted(NamedTuple):
    base: float
    trees: list[Tree]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return self.base + sum((tree(rows) for tree in self.trees), np.zeros(len(rows)))


def boost(rows: np.ndarray, label: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.25,
          bins: int = 24, penalty: float = 2.0) -> Boosted:
    """Fit by second-order steps on binned features."""
    n, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins)[:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    cell = binned + np.arange(width) * bins
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score, grown = np.full(n, base), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = chance - label, chance * (1 - chance)
        at = np.zeros(n, dtype=np.int64)
        feature, threshold = [], []
        for level in range(depth):
            nodes = 2 ** level
            place = (cell + at[:, None] * width * bins).ravel()
            g, h = (np.bincount(place, np.repeat(v, width), nodes * width * bins).reshape(nodes, width, bins)
                    for v in (slope, curve))
            left_g, left_h = g.cumsum(axis=2), h.cumsum(axis=2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            gain = (left_g ** 2 / (left_h + penalty) + (all_g - left_g) ** 2 / (all_h - left_h + penalty))
            best = gain[:, :, :-1].reshape(nodes, -1).argmax(axis=1)
            split, cut = best // (bins - 1), best % (bins - 1)
            feature += split.tolist()
            threshold += [cuts[f][min(c, len(cuts[f]) - 1)] for f, c in zip(split, cut, strict=True)]
            at = 2 * at + (rows[np.arange(n), split[at]] > np.array(threshold[-nodes:])[at])
        leaves = 2 ** depth
        leaf = -rate * np.bincount(at, slope, leaves) / (np.bincount(at, curve, leaves) + penalty)
        score += leaf[at]
        grown.append(Tree(np.array(feature), np.array(threshold), leaf))
    return Boosted(base, grown)
