"""k-means over a bounded number of weighted cells, inside one Spark task.

Depends on NumPy alone and is shipped to the Python workers by value.
"""

from __future__ import annotations

import numpy as np


def uniform(hashes: np.ndarray, stream: int) -> np.ndarray:
    """Deterministic uniforms in (0, 1) from hashes and a stream number, by a SplitMix64 finaliser."""
    with np.errstate(over="ignore"):
        z = hashes.astype(np.uint64) + np.uint64(stream) * np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances ``(cells, starts, k)`` to ``centers (starts, k, d)``."""
    d2 = np.zeros((len(x), *centers.shape[:2]))
    for j in range(x.shape[1]):
        d2 += (x[:, j, None, None] - centers[None, ..., j]) ** 2
    return d2


def seed_centers(x: np.ndarray, weight: np.ndarray, hashes: np.ndarray, k: int, starts: int) -> np.ndarray:
    """k-means++ centres ``(starts, k, d)``.

    Each draw is an exponential race: the smallest ``-log(u) / w`` wins with probability
    proportional to ``w``, the weight of the cell times its squared distance to the centres so far.
    """
    centers = np.empty((starts, k, x.shape[1]))
    pull = np.repeat(weight[:, None], starts, 1)
    nearest = np.full((len(x), starts), np.inf)
    for place in range(k):
        u = np.stack([uniform(hashes, start * 64 + place) for start in range(starts)], 1)
        with np.errstate(divide="ignore"):
            centers[:, place] = x[np.where(pull > 0, -np.log(u) / pull, np.inf).argmin(0)]
        nearest = np.minimum(nearest, _distances(x, centers[:, place : place + 1])[..., 0])
        pull = weight[:, None] * nearest
    return centers


def settle(x: np.ndarray, weight: np.ndarray, centers: np.ndarray, label: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd steps of all starts until no cell changes its cluster: centres and costs.

    ``label (cells, starts)`` gives the clusters to begin with; without it, cells go to the nearest of ``centers``.
    """
    starts, k, d = centers.shape
    while True:
        if label is not None:
            slot, mass = (label + k * np.arange(starts)).ravel(), np.repeat(weight, starts)
            count = np.bincount(slot, mass, starts * k)
            sums = np.stack([np.bincount(slot, mass * np.repeat(x[:, j], starts), starts * k) for j in range(d)], 1)
            # A cluster that has lost all its cells stays where it is.
            means = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centers.reshape(-1, d))
            centers = means.reshape(centers.shape)
        d2 = _distances(x, centers)
        nearest = d2.argmin(2)
        if label is not None and (nearest == label).all():
            return centers, (np.take_along_axis(d2, nearest[..., None], 2)[..., 0] * weight[:, None]).sum(0)
        label = nearest


def best_centers(x: np.ndarray, weight: np.ndarray, hashes: np.ndarray, k: int, starts: int) -> np.ndarray:
    """The centres of the start with the lowest cost; the first one on a tie."""
    centers, cost = settle(x, weight, seed_centers(x, weight, hashes, k, starts))
    return centers[cost.argmin()]
