"""Laws of the fitted models: k-means optimality, the silhouette sample, Shapley values."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sharelens.operators import explain, features, segments
from sharelens.plans import jobs


@pytest.fixture(scope="module")
def points(spark, data_dir):
    return features.standardize(features.actor_features(jobs.actor_panel(spark, f"{data_dir}/sf0.01"))).cache()


def test_kmeans_is_a_local_optimum_near_the_best_start(points):
    fit = segments.kmeans(points, [3], n_init=10, seed=0)
    labels = fit.labels.toPandas()
    pdf = points.toPandas().merge(labels, on="actor")
    x = pdf[list(segments.Z_COLUMNS)].to_numpy()
    assert sorted(pdf.cluster.unique()) == [0, 1, 2]
    means = np.stack([x[pdf.cluster == c].mean(axis=0) for c in range(3)])
    d2 = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    assert (d2.argmin(axis=1) == pdf.cluster.to_numpy()).all()
    cost = d2[np.arange(len(x)), pdf.cluster.to_numpy()].sum()
    others = [segments.kmeans(points, [3], n_init=1, seed=s).costs.first().cost for s in range(1, 11)]
    assert cost <= min(others) * 1.01
    sizes = pdf.cluster.value_counts().sort_index().to_numpy()
    assert list(sizes) == sorted(sizes, reverse=True)


def test_every_point_of_a_large_panel_is_nearest_to_its_own_mean(spark):
    x = np.random.default_rng(5).normal(size=(100_000, 2))
    points = spark.createDataFrame(pd.DataFrame({"actor": np.arange(len(x)).astype(str), "a": x[:, 0], "b": x[:, 1]}))
    labels = segments.kmeans(points, [3], n_init=1, columns=["a", "b"]).labels.toPandas()
    label = labels.set_index(labels.actor.astype(int)).cluster.sort_index().to_numpy()
    means = np.stack([x[label == c].mean(0) for c in range(3)])
    assert (((x[:, None] - means) ** 2).sum(-1).argmin(1) == label).all()


def test_few_passes_over_all_points_suffice(spark, monkeypatch):
    from sharelens.operators import kmeans

    steps, one_step = [], kmeans._step
    monkeypatch.setattr(kmeans, "_step", lambda *args: steps.append(1) or one_step(*args))
    x = np.random.default_rng(6).normal(size=(30_000, 2))
    points = spark.createDataFrame(pd.DataFrame({"actor": np.arange(len(x)).astype(str), "a": x[:, 0], "b": x[:, 1]}))
    summary = kmeans.summarize(points.selectExpr("*", "0 k", "0 cluster", "true fine"), [], ["a", "b"]).toPandas()
    assert len(summary) <= kmeans.CELLS and summary.n.sum() == len(x)
    assert np.allclose([(summary.n * summary.x0).mean(), (summary.n * summary.x1).mean()], x.sum(0) / len(summary))
    segments.kmeans(points, [3, 4], n_init=2, columns=["a", "b"])
    assert len(steps) <= 8


def test_points_near_borders_get_finer_cells_than_a_whole_panel(spark, monkeypatch):
    from sharelens.operators import kmeans

    rounds, narrowed = [], kmeans._narrowed
    monkeypatch.setattr(kmeans, "_narrowed", lambda *args: rounds.append(1) or narrowed(*args))
    # Far fewer cells than points at first; near the borders every point has a cell, so one round settles the centres.
    monkeypatch.setattr(kmeans, "CELLS", 40)
    x = np.random.default_rng(8).uniform(-2, 2, 1000)
    points = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate(x)], "actor string, z double")
    segments.kmeans(points, [4], n_init=2, columns=["z"])
    assert len(rounds) == 1


def test_a_market_is_segmented_as_if_it_were_alone(points):
    both = points.withColumn("market", F.lit("whole")).union(
        points.where("actor < 'N'").withColumn("market", F.lit("part"))
    )
    together = segments.kmeans(both, [2, 3], n_init=3, by=["market"]).labels.where("market = 'whole'").drop("market").toPandas()
    alone = segments.kmeans(points, [2, 3], n_init=3).labels.toPandas()
    key = ["k", "actor"]
    a, b = (df.sort_values(key).reset_index(drop=True) for df in (together, alone))
    assert a.equals(b[a.columns])


def test_sampled_silhouette_is_close_to_exact(points):
    pdf = points.toPandas()
    lab = points.select("actor", (points.z_deceleration > 0).cast("int").alias("cluster"))
    exact = segments.silhouette(points, lab).first().silhouette
    sampled = segments.silhouette_sampled(points, lab, sample_size=len(pdf) // 2).first()
    assert sampled.sampled and sampled.n_points == len(pdf) // 2
    assert abs(sampled.silhouette - exact) < 0.02
    full = segments.silhouette_sampled(points, lab, sample_size=len(pdf)).first()
    assert full.silhouette == pytest.approx(exact) and not full.sampled


def test_shapley_values_add_up(spark, data_dir):
    feats = jobs.actor_features(spark, f"{data_dir}/sf0.001").cache()
    labels = feats.select("actor", (feats.deceleration > 0).cast("int").alias("cluster"))
    model = explain.fit_surrogate(feats, labels, num_trees=20, seed=0, max_depth=4)
    values = explain.shap_values(model, feats).toPandas()
    vectors = VectorAssembler(inputCols=list(model.columns), outputCol="_features").transform(feats)
    probs = model.model.setFeaturesCol("_features").transform(vectors).select(
        "actor", vector_to_array("probability").alias("p")).toPandas().set_index("actor")
    totals = values.groupby(["actor", "cluster"]).shap_value.sum().unstack()
    p = np.stack(probs.loc[totals.index].p.to_numpy())
    base = p - totals.to_numpy()
    assert np.abs(base - base.mean(axis=0)).max() < 1e-6
    assert np.abs(values.groupby(["actor", "feature"]).shap_value.sum()).max() < 1e-6
    pred = explain.surrogate_predictions(model, feats, labels).toPandas()
    assert (pred.cluster == pred.predicted_cluster).mean() >= 0.9
    summary = explain.shap_summary(explain.shap_values(model, feats)).toPandas()
    assert (summary.mean_abs_shap >= 0).all() and len(summary) == 2 * 4


def test_unused_feature_scores_zero():
    from sharelens.functions import trees

    # One made-up stump on feature 0; feature 1 is never split on.
    nodes = [
        {"tree": 0, "id": 0, "left": 1, "right": 2, "feature": 0, "threshold": 0.5, "stats": [3.0, 1.0]},
        {"tree": 0, "id": 1, "left": -1, "right": -1, "feature": -1, "threshold": 0.0, "stats": [3.0, 0.0]},
        {"tree": 0, "id": 2, "left": -1, "right": -1, "feature": -1, "threshold": 0.0, "stats": [0.0, 1.0]},
    ]
    forest = trees.forest_leaves(nodes, 2)
    x = np.array([[0.0, 5.0], [1.0, -5.0]])
    phi = trees.shapley_from_values(trees.coalition_values(forest, x))
    assert np.allclose(phi[:, 1, :], 0.0)
    assert np.allclose(phi[0, 0], [0.25, -0.25]) and np.allclose(phi[1, 0], [-0.75, 0.75])


def _walk(nodes, i, x, known):
    """Expected class probabilities below node ``i`` when only ``known`` features are given."""
    n = nodes[i]
    if n["left"] < 0:
        return np.array(n["stats"]) / sum(n["stats"])
    sides = [_walk(nodes, c, x, known) for c in (n["left"], n["right"])]
    if n["feature"] in known:
        return sides[0] if x[n["feature"]] <= n["threshold"] else sides[1]
    part = sum(nodes[n["left"]]["stats"]) / sum(n["stats"])
    return part * sides[0] + (1 - part) * sides[1]


def test_coalition_values_equal_a_walk_of_every_tree():
    from sharelens.functions import trees

    rng = np.random.default_rng(3)
    forest = []
    for tree in range(5):
        # A random full tree of depth 4 over three features, some split on twice along a path.
        nodes = {}
        for i in reversed(range(31)):
            inner = i < 15
            stats = [a + b for a, b in zip(nodes[2 * i + 1]["stats"], nodes[2 * i + 2]["stats"])] if inner else list(
                rng.integers(1, 9, 2).astype(float))
            nodes[i] = {"tree": tree, "id": i, "left": 2 * i + 1 if inner else -1, "right": 2 * i + 2 if inner else -1,
                        "feature": int(rng.integers(3)) if inner else -1, "threshold": float(rng.integers(-2, 3)),
                        "stats": stats}
        forest.append(nodes)
    x = rng.integers(-3, 4, (20, 3)).astype(float)
    got = trees.coalition_values(trees.forest_leaves([n for t in forest for n in t.values()], 3), x)
    for s in range(8):
        known = {f for f in range(3) if s >> f & 1}
        expected = [np.mean([_walk(t, 0, row, known) for t in forest], axis=0) for row in x]
        assert np.allclose(got[:, s], expected)


def test_tabulated_coalition_values_equal_those_of_every_point():
    from sharelens.functions import trees

    rng = np.random.default_rng(5)
    ends = np.sort(rng.integers(-3, 4, (300, 3, 2)).astype(float), 2)
    ends[rng.random(ends.shape[:2]) < 0.3] = -np.inf, np.inf
    forest = {"low": ends[..., 0], "high": ends[..., 1], "share": rng.random((300, 3)), "value": rng.random((300, 2)) / 300}
    # Whole numbers lie on the cuts, where an interval ends but does not begin.
    x = np.concatenate([rng.integers(-4, 5, (50, 3)), rng.normal(size=(50, 3))])
    for points, tabulated in ((100_000, 8), (1, 4)):
        cuts, tables = trees.coalition_tables(forest, points)
        assert len(tables) >= tabulated
        assert np.allclose(trees.tabulated_values(forest, cuts, tables, x), trees.coalition_values(forest, x), atol=1e-12)


def test_points_are_scored_without_visiting_every_leaf(monkeypatch):
    from sharelens.functions import trees

    forest = {"low": np.array([[-np.inf], [0.0]]), "high": np.array([[0.0], [np.inf]]), "share": np.array([[0.5], [0.5]]),
              "value": np.array([[1.0, 0.0], [0.0, 1.0]])}
    monkeypatch.setattr(trees, "coalition_values", None)
    rows = pd.concat(trees.shap_rows([pd.DataFrame({"actor": list("abcd"), "f": [-1.0, 0.0, 1.0, 2.0]})], forest, ["f"], ["actor"]))
    assert rows.query("cluster == 0")["shap_value"].tolist() == [0.5, 0.5, -0.5, -0.5]


def test_sampled_silhouette_is_defined_when_the_sample_misses_a_cluster(spark):
    x = np.r_[np.zeros(400), 50.0] + np.arange(401) * 1e-4
    points = spark.createDataFrame(pd.DataFrame({"actor": np.arange(401).astype(str), "z": x}))
    labels = points.select("actor", (points.z > 40).cast("int").alias("cluster"))
    got = segments.silhouette_sampled(points, labels, sample_size=5, columns=["z"]).first()
    assert got.n_points == 5 and got.silhouette > 0.7


def test_actor_without_a_finite_size_has_no_features(spark):
    # Made-up panel: a last value of -1 is a placeholder, and log10(0) is undefined.
    quarters = ("2021Q1", "2021Q4", "2022Q4")
    rows = [("A", q, v) for q, v in zip(quarters, (10, 20, 30))] + [("B", q, v) for q, v in zip(quarters, (10, 20, -1))]
    panel = spark.createDataFrame(rows, "actor string, quarter string, subscribers long")
    assert [r.actor for r in features.actor_features(panel).collect()] == ["A"]


def test_silhouette_tiles_hold_packed_points(spark):
    # Equal points lie at distance 0, far from the origin too; several blocks and spans give the sums of one.
    rng = np.random.default_rng(0)
    x = np.repeat(rng.normal(size=(150, 2)), 2, axis=0) + 1e3
    pdf = pd.DataFrame({"actor": np.arange(300).astype(str), "a": x[:, 0], "b": x[:, 1], "cluster": rng.integers(0, 3, 300)})
    points = spark.createDataFrame(pdf)
    dist = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    own = pdf.cluster.to_numpy()
    sums = np.stack([dist[:, own == c].sum(1) for c in range(3)], 1)
    sizes = np.bincount(own)
    inner = sums[np.arange(300), own] / (sizes[own] - 1)
    outer = np.where(np.arange(3) == own[:, None], np.inf, sums / sizes).min(1)
    expected = ((outer - inner) / np.maximum(inner, outer)).mean()
    for size in (7, 32768):
        got = segments.silhouette(points, points.select("actor", "cluster"), columns=["a", "b"], block_size=size).first()
        assert got.n_points == 300 and got.silhouette == pytest.approx(expected, abs=1e-9)


def test_distance_sums_have_one_row_for_each_point_and_cluster():
    # However many packed blocks of reference points a tile has, their sums leave it added up.
    from sharelens.functions import geometry

    rng = np.random.default_rng(1)
    q = pd.DataFrame({"actor": np.arange(2000).astype(str), "a": rng.normal(size=2000), "_labels": [[0]] * 2000, "_labelings": [[0]] * 2000})
    r = pd.DataFrame({"_x": [rng.normal(size=1500) for _ in range(2)], "_labels": [np.arange(1500) % 2] * 2})
    assert len(geometry.silhouette_block_sums(q, r, ["a"], [])) == 2000 * 2


def test_silhouette_of_each_market_is_that_of_its_own_points(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"country": np.repeat(["A", "B"], 40), "actor": np.arange(80).astype(str), "z": rng.normal(size=80)})
    points = spark.createDataFrame(pdf)
    labels = points.select("country", "actor", (F.col("z") > 0).cast("int").alias("cluster"))
    both = {r.country: r.silhouette for r in segments.silhouette(points, labels, ["country"], ["z"]).collect()}
    for country in "AB":
        alone = segments.silhouette(points.where(points.country == country), labels.where(labels.country == country), columns=["z"])
        assert both[country] == pytest.approx(alone.first().silhouette)


def test_kmeans_computes_its_points_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        computed.add(1)
        return x

    values = [(str(i), float(i % 7)) for i in range(60)]
    points = spark.createDataFrame(values, "actor string, x double").select("actor", counted("x").alias("z"))
    assert segments.kmeans(points, [2], n_init=2, columns=["z"]).labels.count() == 60
    assert computed.value == 60


def test_kmeans_goes_on_with_the_moving_ks_only(spark, monkeypatch):
    from sharelens.operators import kmeans

    passes, narrowed = [], kmeans._narrowed

    def watched(points, fits, *rest):
        passes.append(fits.select(F.explode("centres").alias("c")).groupBy("c.k").agg(F.max("c.moved").alias("moved")).collect())
        return narrowed(points, fits, *rest)

    monkeypatch.setattr(kmeans, "_narrowed", watched)
    # Coarse cells, so that centres still move when all points are looked at. Two far groups settle at once for k = 2.
    monkeypatch.setattr(kmeans, "CELLS", 16)
    rng = np.random.default_rng(3)
    x = np.r_[rng.normal(-3, 0.3, 300), rng.normal(3, 0.3, 300)]
    points = spark.createDataFrame(pd.DataFrame({"actor": np.arange(600).astype(str), "z": x}))
    fit = segments.kmeans(points, [2, 5], n_init=2, columns=["z"])
    assert {(r.k, r.n) for r in fit.labels.groupBy("k").agg(F.count("*").alias("n")).collect()} == {(2, 600), (5, 600)}
    assert passes and all(r.moved > kmeans.SETTLED for ks in passes for r in ks)
    assert any(len(ks) == 1 for ks in passes)
