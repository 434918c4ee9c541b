"""Random forests grown from weighted cells, inside one Spark task.

A cell stands for points of one class that lie close together, so a node's split histogram is a
weighted count of its cells by bin and class. Depends on NumPy alone and is shipped by value.
"""

from __future__ import annotations

import numpy as np

#: Candidate intervals of a feature, as many as MLlib's forests use by default.
BINS = 32


def thresholds(values: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Cuts half way between neighbouring values; those at even weights if there are more than ``BINS`` values."""
    order = np.argsort(values, kind="stable")
    distinct, first = np.unique(values[order], return_index=True)
    cuts = (distinct[1:] + distinct[:-1]) / 2
    if len(distinct) > BINS:
        below = np.cumsum(weight[order])[first[1:] - 1]
        cuts = cuts[np.unique(np.searchsorted(below, below[-1] * np.arange(1, BINS) / BINS).clip(0, len(cuts) - 1))]
    return cuts


def _best_split(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, classes: int, features: np.ndarray) -> tuple[int, int] | None:
    """Feature and bin after which a split lowers the Gini impurity most."""
    best, found = 1e-12, None
    total = np.bincount(label, weight, classes)
    before = total.sum() - (total**2).sum() / total.sum()
    for f in features:
        histogram = np.bincount(bins[:, f] * classes + label, weight, BINS * classes).reshape(BINS, classes)
        left = np.cumsum(histogram, 0)[:-1]
        right = total - left
        a, b = left.sum(1), right.sum(1)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = before - (a - (left**2).sum(1) / a) - (b - (right**2).sum(1) / b)
        gain[(a <= 0) | (b <= 0)] = 0
        if gain.max() > best:
            best, found = gain.max(), (int(f), int(gain.argmax()))
    return found


def grow_leaves(x: np.ndarray, label: np.ndarray, weight: np.ndarray, classes: int, trees: range, of: int, seed: int = 0, max_depth: int = 8) -> dict[str, np.ndarray]:
    """The leaves of some trees of a forest of ``of`` trees, as ``sharelens.functions.trees`` has them.

    Each tree draws how often it sees every point; a cell of ``n`` points is seen as often as they
    are together. A node looks at about the square root of all features.
    """
    cuts = [thresholds(column, weight) for column in x.T]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], 1)
    m = x.shape[1]
    leaves: list[tuple] = []
    for tree in trees:
        rng = np.random.default_rng((seed, tree))
        seen = rng.poisson(weight).astype(np.float64)
        if not seen.any():
            seen = weight
        stack = [(np.flatnonzero(seen), np.full(m, -np.inf), np.full(m, np.inf), np.ones(m), 0)]
        while stack:
            own, low, high, share, depth = stack.pop()
            counts = np.bincount(label[own], seen[own], classes)
            split = None
            if depth < max_depth and np.count_nonzero(counts) > 1:
                some = rng.choice(m, max(1, round(m**0.5)), replace=False)
                split = _best_split(bins[own], label[own], seen[own], classes, some)
            if split is None:
                leaves.append((low, high, share, counts / counts.sum() / of))
                continue
            f, last = split
            left = bins[own, f] <= last
            for side, bound in ((left, high), (~left, low)):
                bound, kept = bound.copy(), share.copy()
                bound[f] = cuts[f][last]
                kept[f] *= seen[own[side]].sum() / counts.sum()
                stack.append((own[side], *((low, bound) if side is left else (bound, high)), kept, depth + 1))
    return {name: np.array(column) for name, column in zip(("low", "high", "share", "value"), zip(*leaves, strict=True), strict=True)}
