"""Exact Shapley values of a tree ensemble's class probabilities, inside Spark tasks.

With few features every coalition can be enumerated. The value of coalition
``S`` for a point is the ensemble's expected output when only the features in
``S`` are known: at a split on a known feature the point follows its branch;
at a split on an unknown feature both branches are averaged, weighted by the
training cover of each child (path-dependent expectation, no background
data). Shapley values then follow from the coalition values by the classic
weighted sum, so ``base + sum(values)`` equals the prediction exactly.

The splits of a forest cut each feature at few places. Points between the same cuts have the
same coalition values, so these are tabulated once for each task and looked up for every point.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from math import factorial, prod

import numpy as np
import pandas as pd

#: Most entries of a table of coalition values: four features with 32 intervals each fit.
ENTRIES = 1 << 21


def forest_leaves(nodes: list[dict], n_features: int) -> dict[str, np.ndarray]:
    """All leaves of a forest as arrays, from node records ``(tree, id, left, right, feature, threshold, stats)``.

    A leaf is a box: per feature an interval ``(low, high]``, infinite where
    its path never splits on the feature. ``share`` is the part of the
    training cover that its path keeps at the splits on each feature, and
    ``value`` the leaf's class probabilities divided by the number of trees.
    """
    by_id = {(int(n["tree"]), int(n["id"])): n for n in nodes}
    children = {(t, c) for (t, _), n in by_id.items() for c in (n["left"], n["right"]) if c >= 0}
    roots = [key for key in by_id if key not in children]
    low, high, share, value = [], [], [], []
    stack = [
        (key, np.full(n_features, -np.inf), np.full(n_features, np.inf), np.ones(n_features)) for key in roots
    ]
    while stack:
        (tree, i), lo, hi, kept = stack.pop()
        node = by_id[tree, i]
        cover = float(sum(node["stats"]))
        if node["left"] < 0:
            low.append(lo)
            high.append(hi)
            share.append(kept)
            value.append(np.asarray(node["stats"], dtype=np.float64) / (cover or 1.0))
            continue
        f, cut = node["feature"], node["threshold"]
        part = sum(by_id[tree, node["left"]]["stats"]) / cover if cover else 0.5
        for child, ratio in ((node["left"], part), (node["right"], 1.0 - part)):
            c_lo, c_hi, c_kept = lo.copy(), hi.copy(), kept.copy()
            if child == node["left"]:
                c_hi[f] = min(hi[f], cut)
            else:
                c_lo[f] = max(lo[f], cut)
            c_kept[f] *= ratio
            stack.append(((tree, child), c_lo, c_hi, c_kept))
    return {
        "low": np.array(low),
        "high": np.array(high),
        "share": np.array(share),
        "value": np.array(value) / len(roots),
    }


def coalition_values(forest: dict[str, np.ndarray], x: np.ndarray, coalitions: Sequence[int] | None = None) -> np.ndarray:
    """Mean over trees of the expected class probabilities, ``(n, coalitions, classes)``; by default of all ``2^m``.

    Coalition ``s`` is a bit mask over the ``m`` features. A leaf's weight is
    a product over the features: whether the point lies in its interval where
    the feature is known, its cover share where it is not.
    """
    n, m = x.shape
    coalitions = range(1 << m) if coalitions is None else coalitions
    inside = [
        ((x[:, [f]] > forest["low"][:, f]) & (x[:, [f]] <= forest["high"][:, f])).astype(np.float64) for f in range(m)
    ]
    out = np.empty((n, len(coalitions), forest["value"].shape[1]))
    for i, s in enumerate(coalitions):
        weight = np.ones((n, len(forest["value"])))
        for f in range(m):
            weight *= inside[f] if s >> f & 1 else forest["share"][:, f]
        out[:, i] = weight @ forest["value"]
    return out


def coalition_tables(forest: dict[str, np.ndarray], points: int) -> tuple[list[np.ndarray], dict[int, np.ndarray]]:
    """The cuts of each feature, and for each coalition its values in every cell between the cuts of its features.

    A leaf covers a box of cells. It is entered at the corners of the box only, with alternating signs; running sums
    along each axis then fill the box. Coalitions whose table would cost more than ``points`` points do are left out.
    """
    leaves, classes = forest["value"].shape
    cuts = [np.unique(ends[np.isfinite(ends)]) for ends in np.concatenate([forest["low"], forest["high"]]).T]
    first = [np.searchsorted(c, low, "right") for c, low in zip(cuts, forest["low"].T, strict=True)]
    after = [np.searchsorted(c, high) + 1 for c, high in zip(cuts, forest["high"].T, strict=True)]
    tables = {}
    for s in range(1 << len(cuts)):
        known = [f for f in range(len(cuts)) if s >> f & 1]
        shape = [len(cuts[f]) + 2 for f in known]
        if prod(shape) > min(ENTRIES, points * leaves):
            continue
        weight = forest["value"] * np.prod(np.delete(forest["share"], known, 1), 1)[:, None]
        corners, signs = [np.zeros(leaves, np.int64)], [1]
        for f, size in zip(known, shape, strict=True):
            corners = [c * size + edge[f] for c in corners for edge in (first, after)]
            signs = [sign * side for sign in signs for side in (1, -1)]
        at, signed = np.concatenate(corners), np.concatenate([sign * weight for sign in signs])
        table = np.stack([np.bincount(at, column, prod(shape)) for column in signed.T], -1).reshape(*shape, classes)
        for axis in range(len(known)):
            np.cumsum(table, axis, out=table)
        tables[s] = table
    return cuts, tables


def tabulated_values(forest: dict[str, np.ndarray], cuts: list[np.ndarray], tables: dict[int, np.ndarray], x: np.ndarray) -> np.ndarray:
    """What :func:`coalition_values` gives, looked up where there is a table."""
    n, m = x.shape
    out = np.empty((n, 1 << m, forest["value"].shape[1]))
    cell = [np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)]
    for s, table in tables.items():
        out[:, s] = table[tuple(cell[f] for f in range(m) if s >> f & 1)]
    if rest := [s for s in range(1 << m) if s not in tables]:
        out[:, rest] = coalition_values(forest, x, rest)
    return out


def shapley_from_values(values: np.ndarray) -> np.ndarray:
    """Shapley values ``(n, m, classes)`` from coalition values ``(n, 2^m, classes)``."""
    n, n_sets, k = values.shape
    m = n_sets.bit_length() - 1
    phi = np.zeros((n, m, k))
    for j in range(m):
        others = [f for f in range(m) if f != j]
        for size in range(m):
            weight = factorial(size) * factorial(m - size - 1) / factorial(m)
            for subset in combinations(others, size):
                s = sum(1 << f for f in subset)
                phi[:, j, :] += weight * (values[:, s | (1 << j), :] - values[:, s, :])
    return phi


def shap_rows(batches, forest, feature_cols, key_cols, chunk: int = 512):
    """Long rows ``(keys..., cluster, feature, shap_value)`` for every point of the batches."""
    tables = None
    for pdf in batches:
        for lo in range(0, len(pdf), chunk):
            part = pdf.iloc[lo : lo + chunk]
            if part.empty:
                continue
            x = part[feature_cols].to_numpy(dtype=np.float64)
            tables = tables or coalition_tables(forest, len(pdf))
            phi = shapley_from_values(tabulated_values(forest, *tables, x))
            n, m, k = phi.shape
            out = pd.DataFrame(
                {
                    "cluster": np.tile(np.repeat(np.arange(k, dtype=np.int32), m), n),
                    "feature": np.tile(np.array(feature_cols, dtype=object), n * k),
                    "shap_value": phi.transpose(0, 2, 1).reshape(-1),
                }
            )
            for c in key_cols:
                out.insert(0, c, np.repeat(part[c].to_numpy(), k * m))
            yield out[[*key_cols, "cluster", "feature", "shap_value"]]
