"""Change points of a short series by dynamic programming."""

from __future__ import annotations

import math

import numpy as np


def stretch_starts(values: np.ndarray, shortest: int = 4) -> list[int]:
    """Where the stretches of the cheapest cut begin; the first is 0.

    A cut costs its squared deviations from each stretch's mean plus a penalty
    per cut, ``ln(n)`` times the mean squared difference of neighbours. Among
    costs that are equal up to rounding fewer cuts win, then earlier ones.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    penalty = math.log(n) * float(np.square(np.diff(values)).sum()) / (n - 1)
    spread = np.full((n + 1, n + 1), np.inf)
    for a in range(n):
        for b in range(a + shortest, n + 1):
            spread[a, b] = np.square(values[a:b] - values[a:b].mean()).sum()
    # rest[k][a]: the lowest cost of values[a:] with k cuts.
    rest = [spread[:, n]]
    for _ in range(n // shortest - 1):
        rest.append((spread + rest[-1] + penalty).min(axis=1))
    slack = 1e-10 * min(costs[0] for costs in rest) + 1e-24
    cuts = next(k for k, costs in enumerate(rest) if costs[0] <= min(c[0] for c in rest) + slack)
    starts = [0]
    for k in range(cuts, 0, -1):
        costs = spread[starts[-1]] + rest[k - 1] + penalty
        starts.append(int(np.argmax(costs <= costs.min() + slack)))
    return starts
