"""Silhouette bounds against exact values, and later periods scored with stored segments."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from sharelens.operators import features, membership, segments
from sharelens.plans import jobs


def _mean_distances(x, label):
    """Mean distance of every point to the other points of each cluster."""
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    own = label[:, None] == np.arange(label.max() + 1)
    return (d @ own) / np.maximum(own.sum(0) - own, 1), own


def _check(got, x, label, width=0.05):
    got = got.set_index(got.actor.astype(int)).sort_index()
    assert list(got.index) == list(range(len(x))) and (got.cluster == label).all()
    means, own = _mean_distances(x, label)
    a, others = means[own], np.where(own, np.inf, means)
    b = others.min(1)
    s = np.where((own.sum(0)[label] == 1) | (np.maximum(a, b) == 0), 0, (b - a) / np.maximum(np.maximum(a, b), 1e-300))
    assert (got.silhouette_low <= s + 1e-9).all() and (got.silhouette_high >= s - 1e-9).all()
    assert (got.silhouette_high - got.silhouette_low <= width).all() and got[["silhouette_low", "silhouette_high"]].abs().max().max() <= 1
    assert (got.leans_to != got.cluster).all()
    assert (others[np.arange(len(x)), got.leans_to] <= 1.02 * b + 1e-9).all()


@pytest.mark.parametrize("most_cells", [8, 100_000])
def test_bounds_enclose_the_exact_silhouette(spark, most_cells):
    rng = np.random.default_rng(3)
    # Wide, narrow and repeated points, and one point alone in its cluster.
    x = np.concatenate([rng.normal(size=(700, 2)), rng.normal([3, 0], 0.01, (500, 2)), np.full((200, 2), -2.0), [[9.0, 9.0]]])
    label = np.repeat([0, 1, 2, 3], [700, 500, 200, 1])
    rows = spark.createDataFrame(pd.DataFrame({"actor": np.arange(len(x)).astype(str), "a": x[:, 0], "b": x[:, 1], "cluster": label}))
    rows = rows.withColumn("cluster", rows.cluster.cast("int"))
    got = membership.silhouette_bounds(rows.select("actor", "a", "b"), rows.select("actor", "cluster"), columns=["a", "b"], most_cells=most_cells)
    _check(got.toPandas(), x, label)


def test_points_of_a_single_cluster_lean_nowhere(spark):
    rows = spark.createDataFrame([("m", "a", 0.0, 0), ("m", "b", 1.0, 0), ("n", "a", 0.0, 0), ("n", "b", 1.0, 1)], "market string, actor string, x double, cluster int")
    got = membership.silhouette_bounds(rows.drop("cluster"), rows.drop("x"), ["market"], ["x"]).toPandas().set_index(["market", "actor"])
    assert got.loc["m", ["silhouette_low", "silhouette_high", "leans_to"]].isna().all().all()
    assert (got.loc["n", "silhouette_low"] == 0).all() and list(got.loc["n", "leans_to"].sort_index()) == [1, 0]


def test_scoring_the_same_period_changes_no_segment(spark, tables):
    panel = jobs.actor_panel(spark, tables).selectExpr("'all' market", "*")
    feats = features.actor_features(panel, by=["market"]).cache()
    labels = segments.cluster_actors(features.standardize(feats, by=["market"]), by=["market"]).labels.cache()
    model = membership.segment_model(feats, labels, ["market"]).cache()
    same = membership.segment_migration(labels, feats, model, ["market"]).toPandas()
    assert len(same) == feats.count() and (same.cluster_from == same.cluster_to).all()

    later = features.actor_features(panel, *jobs.YEAR_LATER, by=["market"]).union(feats.limit(1).selectExpr("'other'", "actor", "1D", "0D", "0D", "0D"))
    got = membership.segment_migration(labels, later, model, ["market"]).toPandas()
    first, own, then = (df.toPandas().set_index("actor") for df in (feats, labels, later.where("market = 'all'")))
    columns = list(features.FEATURES)
    mean, sd = first[columns].mean(), first[columns].std(ddof=0).replace(0, 1)
    centres = ((first[columns] - mean) / sd).groupby(own.cluster).mean()
    far = np.sqrt((((then[columns] - mean) / sd).to_numpy()[:, None] - centres.to_numpy()[None]) ** 2 @ np.ones(4))
    expected = pd.DataFrame({"cluster_to": far.argmin(1), "distance": far.min(1)}, then.index).join(own.cluster.rename("cluster_from"), how="outer")
    got = got.set_index("actor").sort_index()[expected.columns].astype(float)
    pd.testing.assert_frame_equal(got, expected.sort_index().astype(float), check_names=False)
