"""NumPy kernels that run inside Spark tasks for silhouettes.

Spark partitions and shuffles the points; these functions only do the dense
arithmetic on one Arrow batch or one block pair at a time. They depend on
NumPy and pandas alone and are shipped to the Python workers by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def silhouette_block_sums(q: pd.DataFrame, r: pd.DataFrame, feature_cols, key_cols, chunk: int = 256, width: int = 512) -> pd.DataFrame:
    """Distance sums from the query points ``q`` to each cluster of the reference points ``r``.

    ``q`` has a row for each point; a row of ``r`` packs many, with their coordinates in ``_x`` and their clusters in
    ``_labels``. Distances are plain Euclidean; every labelling is summed from the same distances.
    """
    columns = [*key_cols, "actor", "labeling", "cluster", "ref_cluster", "dist_sum"]
    if q.empty or r.empty:
        return pd.DataFrame(columns=columns)
    labelings, dims = list(q["_labelings"].iloc[0]), len(feature_cols)
    xq = q[feature_cols].to_numpy(dtype=np.float64)
    xr = np.concatenate(r["_x"].to_numpy()).reshape(-1, dims)
    q_labels = np.stack(q["_labels"].to_numpy())
    r_labels = np.concatenate(r["_labels"].to_numpy()).reshape(-1, len(labelings))
    # One column for each cluster of each labelling.
    names, codes = [], np.empty(r_labels.shape, np.int32)
    for j in range(len(labelings)):
        found, place = np.unique(r_labels[:, j], return_inverse=True)
        codes[:, j] = place + len(names)
        names += [(j, c) for c in found]
    # Squared distances are |q|^2 - 2qr + |r|^2. Norms shortened by the rounding error keep equal points at distance 0.
    middle = xq.mean(axis=0)
    xq, xr = xq - middle, xr - middle
    short = 1 - 4 * (dims + 2) * np.finfo(np.float64).eps
    left = np.c_[-2 * xq, short * (xq * xq).sum(axis=1), np.ones(len(xq))]
    sums = np.zeros((len(xq), len(names)))
    for at in range(0, len(xr), width):
        x = xr[at : at + width]
        right = np.ascontiguousarray(np.c_[x, np.ones(len(x)), short * (x * x).sum(axis=1)].T)
        member = np.zeros((len(x), len(names)))
        member[np.arange(len(x))[:, None], codes[at : at + width]] = 1
        for lo in range(0, len(xq), chunk):
            dist = left[lo : lo + chunk] @ right
            np.sqrt(np.maximum(dist, 0, out=dist), out=dist)
            sums[lo : lo + chunk] += dist @ member
    out = pd.concat([
        pd.DataFrame({"actor": q["actor"].to_numpy(), "labeling": np.int32(labelings[j]), "cluster": q_labels[:, j].astype(np.int32),
                      "ref_cluster": np.int32(c), "dist_sum": sums[:, i]})
        for i, (j, c) in enumerate(names)
    ], ignore_index=True)
    return out.assign(**{c: q[c].iloc[0] for c in key_cols})[columns]


def distance_sum_bounds(x, cells, weight, spread, cluster, chunk: int = 256) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cluster numbers, and bounds ``(points, clusters)`` of the summed distance from ``x`` to the points of each cluster.

    A cell stands for ``weight`` points with their mean at ``cells`` and the variance ``spread``. The mean distance to
    them is at least that to their mean, and at most the root of the mean squared distance.
    """
    names, place = np.unique(cluster, return_inverse=True)
    share = np.zeros((len(cells), len(names)))
    share[np.arange(len(cells)), place] = weight
    low, high = np.empty((len(x), len(names))), np.empty((len(x), len(names)))
    for at in range(0, len(x), chunk):
        d2 = np.zeros((len(x[at : at + chunk]), len(cells)))
        for j in range(x.shape[1]):
            d2 += (x[at : at + chunk, j, None] - cells[None, :, j]) ** 2
        low[at : at + chunk], high[at : at + chunk] = np.sqrt(d2) @ share, np.sqrt(d2 + spread) @ share
    return names, low, high
