"""Segments, their explanation and the metrics documents of many markets at once."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sharelens.functions import forests
from sharelens.operators import explain, features, segments
from sharelens.plans import jobs, markets, report
from sharelens.session import shared_dir


@pytest.fixture(scope="module")
def panel(spark, tables):
    """Two markets: the whole panel, and the part of it with names up to M."""
    whole = jobs.actor_panel(spark, tables)
    both = whole.withColumn("market", F.lit("whole")).union(whole.where("actor < 'N'").withColumn("market", F.lit("part")))
    return both.cache()


@pytest.fixture(scope="module")
def segmented(panel):
    feats = features.actor_features(panel, by=["market"]).cache()
    points = features.standardize(feats, by=["market"]).cache()
    return feats, points, segments.cluster_actors(points, by=["market"]).labels.cache()


def test_forests_of_all_markets_agree_with_one_fitted_alone(segmented):
    feats, points, labels = segmented
    got = explain.shap_summary_by_market(points, labels, ["market"]).toPandas()
    assert got.mean_abs_shap.between(0, 1).all() and not got.duplicated(["market", "cluster", "feature"]).any()
    own = {df: df_.where("market = 'whole'").drop("market") for df, df_ in (("feats", feats), ("labels", labels))}
    model = explain.fit_surrogate(own["feats"], own["labels"])
    alone = explain.shap_summary(explain.shap_values(model, own["feats"])).toPandas()
    both = alone.merge(got[got.market == "whole"], on=["cluster", "feature"])
    assert len(both) == len(alone) == len(got[got.market == "whole"])
    assert np.abs(both.mean_abs_shap_x - both.mean_abs_shap_y).max() < 0.06


def test_profiles_describe_every_segment(panel, segmented):
    feats, points, labels = segmented
    summary = explain.shap_summary_by_market(points, labels, ["market"], num_trees=20)
    got = explain.segment_profiles(feats, labels, summary, panel, ["market"]).toPandas().sort_values(["market", "cluster"])
    actors = feats.toPandas().merge(labels.toPandas(), on=["market", "actor"])
    total = panel.where("quarter = '2022Q4'").groupBy("market").agg(F.sum("subscribers").alias("n")).toPandas().set_index("market").n
    last = panel.where("quarter = '2022Q4'").toPandas()
    for row in got.itertuples():
        own = actors[(actors.market == row.market) & (actors.cluster == row.cluster)]
        held = last[(last.market == row.market) & last.actor.isin(own.actor)].subscribers.sum()
        assert (row.size, row.n_shrinking) == (len(own), (own.growth_recent < 0).sum())
        assert row.market_share == pytest.approx(held / total[row.market]) and row.log_size == pytest.approx(own.log_size.mean())
        assert row.deceleration == pytest.approx(row.growth_recent - row.growth_prior)
    best = summary.toPandas().sort_values(["mean_abs_shap", "feature"], ascending=[False, True]).drop_duplicates(["market", "cluster"])
    assert set(zip(got.market, got.cluster, got.top_feature)) == set(zip(best.market, best.cluster, best.feature))


def test_a_forest_separates_classes_and_ignores_constant_features():
    rng = np.random.default_rng(1)
    x = np.c_[rng.normal(size=(300, 2)), np.zeros(300)]
    label = (x[:, 0] > 0.3).astype(int) + (x[:, 1] > 0.5)
    leaves = forests.grow_leaves(x, label, np.ones(300), 3, range(40), 40)
    inside = ((x[:, None] > leaves["low"]) & (x[:, None] <= leaves["high"])).all(2)
    assert (inside.sum(1) == 40).all()
    chance = inside @ leaves["value"]
    assert np.allclose(chance.sum(1), 1) and (chance.argmax(1) == label).mean() > 0.97
    assert np.isinf(leaves["low"][:, 2]).all() and (leaves["share"][:, 2] == 1).all()


def test_each_market_in_order_has_one_metrics_document(spark, tables):
    out = shared_dir(spark, "test-exports")
    status = markets.analyze_exports(spark, jobs.kpi_exports(spark, tables), out).toPandas()
    ok = status[status.status == "ok"]
    lines = spark.read.text(f"{out}/metrics").select("country", "kpi", "value", F.input_file_name().alias("file")).toPandas()
    files = lines.groupby(["country", "kpi"]).file.nunique()
    assert len(ok) and len(files) == len(ok) and (files == 1).all()
    sections = lines.assign(section=[json.loads(v)["section"] for v in lines.value]).groupby(["country", "kpi"]).section.agg(set)
    assert all({"summary", "qc", "clusters", "shap_summary"} <= s for s in sections)
    assert ok.k.between(2, 6).all() and ok.silhouette.between(-1, 1).all() and status[status.status != "ok"].k.isna().all()


def test_metrics_of_one_panel_are_one_file_with_nulls(spark):
    table = spark.createDataFrame(pd.DataFrame({"a": range(50)})).select("a", F.lit(None).cast("double").alias("b")).repartition(7)
    path = shared_dir(spark, "test-metrics")
    report.write_metrics(report.Report(table.limit(1), {"rows": table}), path)
    back = spark.read.text(path).select("value", F.input_file_name().alias("file")).toPandas()
    assert back.file.nunique() == 1 and len(back) == 51
    assert all(json.loads(v)["row"]["b"] is None for v in back.value)


def test_merging_spellings_shuffles_the_panel_once(spark):
    from datetime import datetime

    from sharelens.operators import labels

    day = datetime(2022, 3, 31)
    # Made-up deliveries: one row comes twice, and one actor is spelled in two ways.
    rows = [("a", day, 1, "Nova", 5.0), ("a", day, 1, "Nova", 5.0), ("a", day, 2, "Nova", 6.0), ("b", day, 1, "NOVA ", 7.0)]
    raw = spark.createDataFrame(
        [(f, at, n, actor, "Italy", "Subscribers", day, v) for f, at, n, actor, v in rows],
        "export_file string, exported_at timestamp, sheet_row long, Actor_label string, Country_label string, "
        "Kpi_label_corporate string, Fact_date timestamp, Kpi_value double",
    )
    merged = labels.harmonize_panel(raw)
    assert [tuple(r) for r in merged.panel.collect()] == [("Italy", "Subscribers", "Nova", "2022Q1", 7, "b", 2)]
    assert [tuple(r) for r in merged.replaced.collect()] == [("actor", "NOVA ", "Nova")]
    plan = merged.panel._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 3
