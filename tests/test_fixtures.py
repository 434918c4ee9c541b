"""Hand-computed values on small panels, including the edge cases of each operator."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sharelens.operators import attribution, concentration, features, market, quality, segments

from helpers import panel

QUARTERS = ["2021Q1", "2021Q2", "2021Q3", "2021Q4", "2022Q1", "2022Q2", "2022Q3", "2022Q4"]
# Invented for these tests; "Late" enters in 2022Q2. Totals: 900, 930, 960, 990, 1039, 1081, 1102, 1152.
SERIES = {
    "Orbit": [400, 410, 420, 430, 430, 420, 390, 380],
    "Lumen": [300, 300, 300, 300, 310, 320, 330, 340],
    "Kestrel": [100, 110, 120, 130, 150, 170, 190, 220],
    "Tidal": [50, 60, 70, 80, 100, 120, 140, 160],
    "Mosaic": [40, 40, 40, 40, 39, 38, 37, 36],
    "Fern": [10, 10, 10, 10, 10, 11, 11, 12],
    "Late": [None, None, None, None, None, 2, 4, 4],
}


@pytest.fixture(scope="module")
def main_panel(spark):
    rows = [
        (a, q, v)
        for a, vals in SERIES.items()
        for q, v in zip(QUARTERS, vals)
        if v is not None
    ]
    return panel(spark, rows)


def by_quarter(df):
    return {r["quarter"]: r for r in df.collect()}


def test_qc_counts(main_panel):
    r = quality.qc_report(main_panel).first()
    assert (r.n_rows, r.n_actors, r.duplicates, r.nulls) == (51, 7, 0, 0)
    assert r.quarters == QUARTERS
    cov = {x.actor: (x.observations, x.status) for x in quality.actor_coverage(main_panel).collect()}
    assert cov["Late"] == (3, "partial") and cov["Orbit"] == (8, "full")


def test_market_summary_and_momentum(main_panel):
    rows = by_quarter(market.momentum(main_panel))
    assert rows["2021Q1"].total_subscribers == 900 and rows["2022Q2"].active_actors == 7
    assert rows["2021Q1"].qoq_growth is None and rows["2021Q4"].yoy_growth is None
    assert rows["2021Q2"].qoq_growth == pytest.approx(30 / 900)
    assert rows["2022Q1"].yoy_growth == pytest.approx(139 / 900)
    assert rows["2021Q2"].qoq_acceleration is None
    assert rows["2021Q3"].qoq_acceleration == pytest.approx(30 / 930 - 30 / 900)
    steep = market.steepest_deceleration(main_panel).collect()
    assert [(r.quarter, round(r.yoy_change, 6)) for r in steep] == [("2022Q3", round(142 / 960 - 151 / 930, 6))]


def test_concentration_values(main_panel):
    rows = by_quarter(concentration.concentration(main_panel))
    assert rows["2021Q1"].hhi == pytest.approx(10_000 * 264_200 / 900**2)
    assert rows["2022Q4"].cr4 == pytest.approx(1100 / 1152)
    assert all(r.cr8 == 1.0 for r in rows.values())


def test_known_hhi(spark):
    p = panel(spark, [("a", "2021Q1", 50), ("b", "2021Q1", 30), ("c", "2021Q1", 15), ("d", "2021Q1", 5)])
    r = concentration.concentration(p).first()
    assert r.hhi == pytest.approx(3650.0) and r.cr4 == 1.0 and r.cr8 == 1.0


def test_hhi_does_not_overflow_and_zero_quarter_is_null(spark):
    big = 4_300_000_000
    p = panel(spark, [("a", "2021Q1", big), ("b", "2021Q1", big), ("a", "2021Q2", 0), ("b", "2021Q2", 0)])
    rows = by_quarter(concentration.concentration(p))
    assert rows["2021Q1"].hhi == pytest.approx(5000.0)
    assert rows["2021Q2"].hhi is None and rows["2021Q2"].cr4 is None
    summary = by_quarter(market.market_summary(p))
    assert summary["2021Q2"].qoq_growth == pytest.approx(-1.0)


def test_lags_are_positional_when_a_quarter_is_absent(spark):
    p = panel(spark, [("a", q, 10 * (i + 1)) for i, q in enumerate(["2021Q1", "2021Q3", "2021Q4"])])
    rows = by_quarter(market.market_summary(p))
    assert rows["2021Q3"].qoq_growth == pytest.approx(1.0)


def test_short_series_has_no_steepest_deceleration(spark):
    p = panel(spark, [("a", "2021Q1", 100), ("a", "2021Q2", 110)])
    assert market.steepest_deceleration(p).count() == 0
    assert not any(r.is_steepest_deceleration for r in market.market_overview(p).collect())


def test_features_of_main_panel(main_panel):
    rows = {r.actor: r for r in features.actor_features(main_panel).collect()}
    assert "Late" not in rows and len(rows) == 6
    assert rows["Kestrel"].log_size == pytest.approx(math.log10(221))
    assert rows["Orbit"].growth_recent == pytest.approx(-50 / 430)
    assert rows["Mosaic"].deceleration == pytest.approx(-0.1)


def test_clipping_and_zero_base(spark):
    series = {
        "Comet": [50, 90, 160, 300, 250, 150, 60, 15],
        "From nothing": [0, 3, 6, 9, 12, 15, 18, 21],
        "Steady": [20, 21, 22, 23, 24, 25, 26, 27],
    }
    rows = [(actor, q, v) for actor, values in series.items() for q, v in zip(QUARTERS, values)]
    out = {r.actor: r for r in features.actor_features(panel(spark, rows)).collect()}
    assert sorted(out) == ["Comet", "Steady"]
    assert out["Comet"].growth_prior == 2.0 and out["Comet"].growth_recent == pytest.approx(-0.95)
    assert out["Comet"].deceleration == pytest.approx(-2.95)


def test_features_fail_on_repeated_key_of_full_actor(spark):
    rows = [("a", q, 10) for q in QUARTERS[:7]] + [("a", "2021Q1", 11)]
    rows += [("b", q, 10) for q in QUARTERS]
    with pytest.raises(PySparkException, match="Repeated"):
        features.actor_features(panel(spark, rows)).collect()


def test_standardize_constant_feature(spark):
    rows = [(a, q, 100 * (i + 1) * (j + 1)) for i, a in enumerate("abc") for j, q in enumerate(QUARTERS)]
    z = features.standardize(features.actor_features(panel(spark, rows))).collect()
    assert all(r.z_growth_prior == 0.0 for r in z)


def test_net_adds_ledger(main_panel):
    rows = attribution.net_adds(main_panel, top=3).orderBy("position").collect()
    assert [r.actor for r in rows] == ["Kestrel", "Tidal", "Lumen", "Mosaic", "Orbit", "Others"]
    assert rows[-1].is_residual and rows[-1].net_adds == 2
    assert sum(r.net_adds for r in rows) == 158
    water = attribution.net_adds_waterfall(main_panel, top=3).orderBy("position").collect()
    assert water[0].level_before == 0 and water[-1].level_after == 158
    assert all(a.level_after == b.level_before for a, b in zip(water, water[1:]))
    movers = {r.kind: (r.actor, r.net_adds) for r in attribution.extreme_movers(main_panel, top=3).collect()}
    assert movers == {"gain": ("Kestrel", 90), "loss": ("Orbit", -50)}


def test_decliners_are_not_capped(main_panel):
    rows = attribution.net_adds(main_panel, top=0).orderBy("position").collect()
    assert [r.actor for r in rows] == ["Mosaic", "Orbit", "Others"]


def test_share_shift_sums(main_panel):
    rows = attribution.share_shift(main_panel, top=3).orderBy("position").collect()
    assert [r.actor for r in rows] == ["Orbit", "Lumen", "Kestrel", "Others"]
    assert sum(r.share_start for r in rows) == pytest.approx(1.0)
    assert sum(r.share_end for r in rows) == pytest.approx(1.0)
    assert sum(r.share_delta for r in rows) == pytest.approx(0.0, abs=1e-12)
    full = attribution.share_shift(main_panel, top=12).orderBy("position").collect()
    assert full[-1].actor == "Others" and full[-1].share_end == 0.0
    tiles = attribution.share_tiles(main_panel, top=3).collect()
    assert {t.actor for t in tiles} == {"Orbit", "Lumen", "Kestrel"}


def test_tie_at_cut_and_real_others(spark):
    rows = [
        ("b", "2021Q4", 10), ("b", "2022Q4", 20),
        ("a", "2021Q4", 10), ("a", "2022Q4", 20),
        ("Others", "2021Q4", 10), ("Others", "2022Q4", 5),
    ]
    ledger = attribution.net_adds(panel(spark, rows), top=1).orderBy("position").collect()
    assert [(r.actor, r.is_residual) for r in ledger] == [("a", False), ("Others", False), ("Others", True)]
    assert ledger[-1].net_adds == 10


def test_cohort_checks(spark):
    p = panel(spark, [("a", "2021Q4", 1), ("a", "2022Q4", 2), ("a", "2022Q4", 3)])
    with pytest.raises(PySparkException, match="Repeated"):
        attribution.period_cohort(p).collect()
    with pytest.raises(ValueError, match="absent"):
        attribution.period_cohort(panel(spark, [("a", "2021Q4", 1)]))


def test_silhouette_of_two_clusters(spark):
    pts = spark.createDataFrame(
        [("p0", 0.0), ("p1", 1.0), ("p4", 4.0), ("p6", 6.0)], "actor string, x double"
    )
    labels = spark.createDataFrame([("p0", 0), ("p1", 0), ("p4", 1), ("p6", 1)], "actor string, cluster int")
    r = segments.silhouette(pts, labels, columns=["x"]).first()
    assert r.silhouette == pytest.approx(0.653734, abs=1e-6) and r.n_points == 4
    one = labels.withColumn("cluster", F.lit(0))
    assert segments.silhouette(pts, one, columns=["x"]).first().silhouette is None


def best_partition(x, k):
    """The least k-means cost over all ways to split the rows of ``x`` in ``k``, and its labels."""
    costs = {}
    for labels in itertools.product(range(k), repeat=len(x)):
        if len(set(labels)) == k:
            groups = [x[np.equal(labels, c)] for c in range(k)]
            costs[labels] = sum(((g - g.mean(0)) ** 2).sum() for g in groups)
    labels = min(costs, key=costs.get)
    return costs[labels], labels


def test_cluster_actors_finds_the_best_partition(main_panel):
    points = features.standardize(features.actor_features(main_panel))
    rows = points.orderBy("actor").collect()
    x = np.array([[r[c] for c in segments.Z_COLUMNS] for r in rows])
    seg = segments.cluster_actors(points)
    selection = {r.k: r for r in seg.selection.collect()}
    assert sorted(selection) == [2, 3, 4, 5]
    best = {k: best_partition(x, k) for k in selection}
    for k, (cost, _) in best.items():
        assert selection[k].cost == pytest.approx(cost, abs=1e-9)
    chosen = [k for k, r in selection.items() if r.chosen]
    assert chosen == [max(selection, key=lambda k: selection[k].silhouette)]
    labels = {r.actor: r.cluster for r in seg.labels.collect()}
    expected = best[chosen[0]][1]
    for (i, a), (j, b) in itertools.combinations(enumerate(r.actor for r in rows), 2):
        assert (labels[a] == labels[b]) == (expected[i] == expected[j])


def test_not_enough_actors(spark):
    rows = [(a, q, 10 * (i + 1) + j) for i, a in enumerate("ab") for j, q in enumerate(QUARTERS)]
    points = features.standardize(features.actor_features(panel(spark, rows)))
    with pytest.raises(ValueError, match="Not enough actors to cluster."):
        segments.cluster_actors(points)


def test_supplier_panel_anchors(spark, tables):
    from sharelens.plans import jobs

    rows = by_quarter(jobs.supplier_market_and_concentration(spark, tables))
    q1, q8 = rows["1996Q1"], rows["1997Q4"]
    assert (q1.total_subscribers, q1.active_actors) == (5400, 10)
    assert q1.hhi == pytest.approx(1086.0117, abs=1e-4) and q1.cr4 == pytest.approx(0.498704, abs=1e-6)
    assert q1.cr8 == pytest.approx(0.889815, abs=1e-6)
    assert q8.total_subscribers == 5850 and q8.hhi == pytest.approx(1075.4124, abs=1e-4)


def test_clip_columns_drops_before_clipping(spark):
    df = spark.createDataFrame(
        [("a", 3.0), ("b", None), ("c", float("nan")), ("d", -5.0), ("e", 0.5)], "actor string, g double"
    )
    out = {r.actor: r.g for r in features.clip_columns(df, ["g"]).collect()}
    assert out == {"a": 2.0, "d": -1.0, "e": 0.5}
