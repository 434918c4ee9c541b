"""Growth breaks against every possible cut, and name variants against all pairs."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from sharelens.functions import breaks
from sharelens.plans import jobs


def cheapest_cut(values, shortest=4):
    """Every cut, cheapest first; ties by fewer, then earlier cuts."""
    n = len(values)
    if n < 2 * shortest:
        return [0]
    penalty = 2 * math.log(n) * sum((b - a) ** 2 for a, b in itertools.pairwise(values)) / (2 * (n - 1))
    found = []
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), k):
            parts = [values[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            if min(map(len, parts)) >= shortest:
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * k
                found.append((round(cost, 9), k, cuts))
    return [0, *min(found)[2]]


def test_breaks_equal_an_exhaustive_search():
    rng = np.random.default_rng(5)
    for n in range(1, 19):
        for noise in (0.0, 0.05, 0.4):
            steps = np.repeat(rng.integers(0, 3, n // 4 + 1), 4)[:n] + noise * rng.normal(size=n)
            assert breaks.stretch_starts(steps) == cheapest_cut(steps)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_stretches_cover_every_growth_rate_once(spark, request, folder):
    tables = request.getfixturevalue(folder)
    growth = jobs.market_summary_by_market(spark, tables).where("yoy_growth IS NOT NULL").toPandas()
    got = jobs.growth_breaks(spark, tables).toPandas()
    assert len(growth) and got.n_quarters.sum() == len(growth)
    for key, rows in growth.sort_values("quarter").groupby(["country", "kpi"]):
        own = got[(got.country == key[0]) & (got.kpi == key[1])].sort_values("stretch")
        starts = breaks.stretch_starts(rows.yoy_growth.to_numpy())
        assert list(own.from_quarter) == list(rows.quarter.iloc[starts])
        means = [part.mean() for part in np.split(rows.yoy_growth.to_numpy(), starts[1:])]
        assert np.allclose(own.mean_growth, means) and np.allclose(own.change.iloc[1:], np.diff(means))
        assert math.isnan(own.change.iloc[0])


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
