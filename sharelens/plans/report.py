"""The full analysis of a panel, per market, and its metrics document.

:func:`build_report` runs every analysis over one panel (or over every market
of a panel with market keys) and returns the named results. The panel is
written once to the shared checkpoint folder and every result reads that
copy, so the input is computed once and a lost executor re-reads files.

:func:`write_metrics` saves all results as one JSON-lines document per
market: one line per result row, ``{"section": <result name>, "row": {...}}``,
with missing values written as ``null``. A market's lines are streamed into one file,
never gathered into one object.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.operators import attribution, concentration, explain, features, market, quality, segments
from sharelens.session import attach, staged


@dataclass
class Report:
    """One summary row per market plus the named result tables."""

    summary: DataFrame
    results: dict[str, DataFrame] = field(default_factory=dict)


def build_report(
    panel: DataFrame,
    first: str = "2021Q1",
    mid: str = "2021Q4",
    last: str = "2022Q4",
    start: str | None = None,
    end: str | None = None,
    top: int = 12,
    by: Sequence[str] = (),
    n_init: int = 10,
    seed: int = 0,
) -> Report:
    """Run every analysis over the panel and return the named results.

    Results: ``qc``, ``coverage``, ``market``, ``momentum``,
    ``concentration``, ``net_adds``, ``share_shift``, ``clusters`` (labels
    with the chosen k and silhouette), ``cluster_centers`` and ``shap_summary``
    (which features define each cluster). The summary
    holds ``n_actors``, ``n_quarters``, ``k`` and ``silhouette`` per market.
    """
    by = list(by)
    start, end = start or mid, end or last
    # As Parquet the copy is a fraction of a checkpoint's size, and each result reads only the columns it needs.
    panel = staged(panel)
    feats = staged(features.actor_features(panel, first, mid, last, by=by))
    points = features.standardize(feats, by=by)
    segmentation = segments.cluster_actors(points, by=by, n_init=n_init, seed=seed)
    labels = staged(segmentation.labels)
    results = {
        "qc": quality.qc_report(panel, by),
        "coverage": quality.actor_coverage(panel, by),
        "market": market.market_summary(panel, by),
        "momentum": market.momentum(panel, by),
        "concentration": concentration.concentration(panel, by),
        "net_adds": attribution.net_adds(panel, start, end, top, by),
        "share_shift": attribution.share_shift(panel, start, end, top, by),
        "clusters": labels,
        "cluster_centers": segments.cluster_centers(feats, labels, by),
        "shap_summary": explain.shap_summary_by_market(points, labels, by, seed=seed),
    }
    return Report(panel_summary(panel, segmentation, by), results)


def panel_summary(panel: DataFrame, segmentation: segments.Segmentation, by: Sequence[str]) -> DataFrame:
    """Distinct actors and quarters per market with the chosen k and silhouette."""
    by = list(by)
    sizes = panel.groupBy(*by).agg(
        F.count_distinct("actor").alias("n_actors"),
        F.count_distinct("quarter").cast("int").alias("n_quarters"),
    )
    chosen = segmentation.selection.where("chosen").select(*by, "k", "silhouette")
    joined = sizes.join(chosen, by, "left") if by else attach(sizes, chosen, ())
    return joined.select(*by, "n_actors", "n_quarters", F.col("k").cast("int").alias("k"), "silhouette")


def metrics_lines(report: Report, by: Sequence[str] = ()) -> DataFrame:
    """The report as JSON lines ``{"section", "row"}``, keeping null fields."""
    by = list(by)
    parts = []
    for name, df in {"summary": report.summary, **report.results}.items():
        cols = [c for c in df.columns if c not in by]
        line = F.to_json(
            F.struct(F.lit(name).alias("section"), F.struct(*cols).alias("row")),
            {"ignoreNullFields": "false"},
        )
        parts.append(df.select(*by, line.alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_metrics(report: Report, path: str, by: Sequence[str] = (), markets: DataFrame | None = None) -> None:
    """Write the metrics document: one file, in a folder per market when ``by`` is given.

    ``markets`` (market keys) restricts the output to those markets.
    """
    lines = metrics_lines(report, by)
    if markets is not None and by:
        lines = lines.join(markets.select(*by), list(by), "left_semi")
    whole = lines.repartition(*by) if by else lines.repartition(1)
    whole.sortWithinPartitions(*by, "value").write.mode("overwrite").partitionBy(*by).text(path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics document back: market folders, ``section`` and the JSON ``record``."""
    lines = spark.read.text(path)
    keys = [c for c in lines.columns if c != "value"]
    return lines.select(
        *keys,
        F.get_json_object("value", "$.section").alias("section"),
        F.col("value").alias("record"),
    )
