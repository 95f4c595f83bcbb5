"""Gradient-boosted trees on numpy arrays, flattened for vectorised scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """All trees' nodes end to end; a leaf is its own child."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        score, at = np.full(len(rows), self.base), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                low = rows[at, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            score += self.value[node]
        return 1 / (1 + np.exp(-score))


def fit(rows: np.ndarray, labels: np.ndarray, monotone: dict[int, int] | None = None,
        trees: int = 40, depth: int = 3, rate: float = 0.2, bins: int = 32,
        least: float = 5.0) -> Forest:
    """Fit boosted trees for 0/1 labels.

    ``monotone`` gives a feature's allowed direction: 1 (the probability never
    falls as it grows) or -1.  A split that breaks it is not taken, and the
    middle of the two sides' values bounds everything below them.  With no
    rows, or one label only, the forest gives that label's rate for all.
    """
    monotone = monotone or {}
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T
            ] if len(rows) else []
    binned = [np.searchsorted(cut, column, side="left") for cut, column in zip(cuts, rows.T)]
    score = np.full(len(rows), base)

    def grow(members, slope, weight, level, low, high) -> int:
        total, mass = slope[members].sum(), weight[members].sum()
        me = len(nodes)
        nodes.append([0, np.inf, me, me, float(np.clip(total / (mass + 1), low, high))])
        best = (1e-6, None)
        for f, cut in enumerate(cuts) if level else ():
            if not len(cut):
                continue
            slopes = np.cumsum(np.bincount(binned[f][members], slope[members], len(cut) + 1))[:-1]
            masses = np.cumsum(np.bincount(binned[f][members], weight[members], len(cut) + 1))[:-1]
            a = np.clip(slopes / (masses + 1), low, high)
            b = np.clip((total - slopes) / (mass - masses + 1), low, high)
            gain = (slopes**2 / (masses + 1) + (total - slopes)**2 / (mass - masses + 1)
                    - total**2 / (mass + 1))
            allowed = (masses * 4 >= least) & ((mass - masses) * 4 >= least)
            allowed &= (b - a) * monotone.get(f, 0) >= 0
            if allowed.any():
                k = int(np.argmax(np.where(allowed, gain, -np.inf)))
                if gain[k] > best[0]:
                    best = (gain[k], (f, k, a[k], b[k]))
        if best[1]:
            f, k, a, b = best[1]
            way, middle = monotone.get(f, 0), (a + b) / 2
            goes_left = binned[f][members] <= k
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)),
                      0: ((low, high), (low, high))}[way]
            children = [grow(members[side], slope, weight, level - 1, *bound)
                        for side, bound in zip((goes_left, ~goes_left), bounds)]
            nodes[me][:4] = [f, cuts[f][k], *children]
        return me

    for _ in range(trees if 0 < labels.sum() < len(labels) else 0):
        p = 1 / (1 + np.exp(-score))
        first = len(nodes)
        roots.append(grow(np.arange(len(rows)), labels - p, p * (1 - p), depth, -4.0, 4.0))
        for node in nodes[first:]:
            node[4] *= rate
        tree = Forest(0.0, np.array(roots[-1:]), *_arrays(nodes), depth)
        score += np.log((q := tree.probability(rows)) / (1 - q))
    return Forest(base, np.array(roots, int), *_arrays(nodes), depth)


def _arrays(nodes):
    columns = list(zip(*nodes)) or [()] * 5
    return tuple(np.array(c, kind) for c, kind in zip(columns, (int, float, int, int, float)))
