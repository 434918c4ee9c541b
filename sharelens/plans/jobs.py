"""Ready-made jobs over a folder of input tables.

Each job takes a Spark session and a folder holding ``<table>.parquet`` inputs
(``actor_panel``, ``kpi_exports``, ``export_workbooks``) and returns a lazy
DataFrame. The panel jobs use the tidy ``actor_panel``; the ``*_by_market``
jobs run the same operators on every (country, kpi) market of the panel store
merged from ``kpi_exports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.operators import (
    actors,
    attribution,
    breaks,
    concentration,
    explain,
    features,
    labels,
    market,
    membership,
    merge,
    names,
    quality,
    segments,
)
from sharelens.operators.merge import merged_panel
from sharelens.session import shared_dir, staged
from sharelens.sources import exports as _exports
from sharelens.sources import workbooks as _workbooks

MARKET = ("country", "kpi")
FIRST, MID, LAST = "2021Q1", "2021Q4", "2022Q4"
YEAR_LATER = ("2022Q1", "2022Q4", "2023Q4")
START, END, TOP = MID, LAST, 12


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def actor_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "actor_panel").select("actor", "quarter", "subscribers")


def kpi_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "kpi_exports")


def store_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged panel store of all export deliveries, as a market panel."""
    return merged_panel(kpi_exports(spark, tables_dir))


# Market size and growth


def market_totals(spark, tables_dir):
    return market.market_totals(actor_panel(spark, tables_dir))


def market_summary(spark, tables_dir):
    return market.market_summary(actor_panel(spark, tables_dir))


def momentum(spark, tables_dir):
    return market.momentum(actor_panel(spark, tables_dir))


def steepest_deceleration(spark, tables_dir):
    return market.steepest_deceleration(actor_panel(spark, tables_dir))


def market_overview(spark, tables_dir):
    return market.market_overview(actor_panel(spark, tables_dir))


def market_summary_by_market(spark, tables_dir):
    return market.momentum(store_panel(spark, tables_dir), by=MARKET)


# Concentration


def market_shares(spark, tables_dir):
    return concentration.market_shares(actor_panel(spark, tables_dir))


def quarter_leaders(spark, tables_dir):
    return concentration.quarter_leaders(actor_panel(spark, tables_dir), top=8)


def hhi(spark, tables_dir):
    return concentration.hhi(actor_panel(spark, tables_dir))


def concentration_table(spark, tables_dir):
    return concentration.concentration(actor_panel(spark, tables_dir))


def concentration_top_n(spark, tables_dir):
    return concentration.concentration_ratios(actor_panel(spark, tables_dir), top_n=(1, 20, 100))


def market_shares_by_market(spark, tables_dir):
    return concentration.market_shares(store_panel(spark, tables_dir), by=MARKET)


def quarter_leaders_by_market(spark, tables_dir):
    return concentration.quarter_leaders(store_panel(spark, tables_dir), by=MARKET)


def concentration_by_market(spark, tables_dir):
    return concentration.concentration(store_panel(spark, tables_dir), by=MARKET)


def market_growth_and_concentration(panel, by=()):
    """Market summary and concentration per quarter, from one aggregate of the panel."""
    by = list(by)
    sums = concentration.quarter_sums(panel, by)
    totals = sums.select(
        *by, "quarter", F.col("_total").alias("total_subscribers"), F.col("_rows").alias("active_actors")
    )
    growth = market.growth_table(totals, by)
    conc = concentration.concentration_table(sums, panel, by)
    return growth.join(conc, [*by, "quarter"], "inner")


def _fell_each_quarter(value: str, periods):
    """Whether ``value`` fell from each of ``periods`` to the next; null if one is missing.

    Expects one column ``<value>_<period>`` each. A relative difference up to
    1e-9 is rounding, not a fall.
    """
    cols = [F.col(f"{value}_{p}") for p in periods]
    fell = F.lit(True)
    for before, after in zip(cols, cols[1:]):
        fell = fell & (before - after > F.lit(1e-9) * F.greatest(F.abs(before), F.abs(after)))
    known = F.lit(True)
    for c in cols:
        known = known & c.isNotNull()
    return F.when(known, fell)


def headlines(panel, first=FIRST, last=LAST, start=START, end=END, top=TOP, by=MARKET):
    """One row per market: size, slowdown, concentration, and who gained and lost most.

    Growth is judged over the four quarters up to ``last``, concentration over
    every quarter from ``first`` to ``last``.
    """
    by = list(by)
    panel = panel.checkpoint(eager=True)
    year, quarter = int(first[:4]), int(first[5:])
    periods = [first]
    while periods[-1] < last:
        year, quarter = (year, quarter + 1) if quarter < 4 else (year + 1, 1)
        periods.append(f"{year}Q{quarter}")
    table = market_growth_and_concentration(panel, by)
    wide = table.groupBy(*by).agg(*[
        F.max(F.when(F.col("quarter") == p, F.col(c))).alias(f"{c}_{p}")
        for c in ("total_subscribers", "yoy_growth", "hhi", "cr4") for p in periods
    ])
    kind = F.col("kind")
    movers = attribution.extreme_movers(panel, start, end, top, by).groupBy(*by).agg(
        F.max(F.when(kind == "gain", F.col("actor"))).alias("top_gainer"),
        F.max(F.when(kind == "gain", F.col("net_adds"))).alias("top_gain"),
        F.max(F.when(kind == "loss", F.col("actor"))).alias("top_loser"),
        F.max(F.when(kind == "loss", F.col("net_adds"))).alias("top_loss"),
    )
    return wide.join(movers, by, "left").select(
        *by,
        F.col(f"total_subscribers_{first}").alias("total_start"),
        F.col(f"total_subscribers_{last}").alias("total_end"),
        F.col(f"yoy_growth_{last}").alias("yoy_end"),
        _fell_each_quarter("yoy_growth", periods[-4:]).alias("slowed_each_quarter"),
        F.col(f"hhi_{first}").alias("hhi_start"),
        F.col(f"hhi_{last}").alias("hhi_end"),
        F.col(f"cr4_{first}").alias("cr4_start"),
        F.col(f"cr4_{last}").alias("cr4_end"),
        _fell_each_quarter("hhi", periods).alias("deconcentrated_each_quarter"),
        "top_gainer", "top_gain", "top_loser", "top_loss",
    )


def market_headlines(spark, tables_dir):
    return headlines(store_panel(spark, tables_dir))


def market_bridge(spark, tables_dir):
    return market.market_bridge(store_panel(spark, tables_dir), by=MARKET)


def market_and_concentration(spark, tables_dir):
    return market_growth_and_concentration(actor_panel(spark, tables_dir))


# Actors and series of every market


def actor_spells(spark, tables_dir):
    return actors.actor_spells(store_panel(spark, tables_dir), by=MARKET)


def actor_retention(spark, tables_dir):
    """Write one summary per market and quarter, then compare all quarters from these alone."""
    return actors.actor_retention(staged(actors.actor_sketches(store_panel(spark, tables_dir), by=MARKET)), by=MARKET)


def suspect_values(spark, tables_dir):
    return actors.suspect_values(staged(store_panel(spark, tables_dir)), by=MARKET)


def merger_screen(spark, tables_dir):
    return actors.merger_screen(staged(store_panel(spark, tables_dir).where(F.col("quarter") == LAST)), LAST, by=MARKET)


def growth_breaks(spark, tables_dir):
    return breaks.growth_breaks(store_panel(spark, tables_dir), by=MARKET)


def actor_name_variants(spark, tables_dir):
    return names.actor_name_variants(staged(store_panel(spark, tables_dir)), by=MARKET)


# Attribution


def period_cohort(spark, tables_dir):
    return attribution.period_cohort(actor_panel(spark, tables_dir), START, END)


def net_adds(spark, tables_dir):
    return attribution.net_adds(actor_panel(spark, tables_dir), START, END, TOP)


def net_adds_waterfall(spark, tables_dir):
    return attribution.net_adds_waterfall(actor_panel(spark, tables_dir), START, END, TOP)


def extreme_movers(spark, tables_dir):
    return attribution.extreme_movers(actor_panel(spark, tables_dir), START, END, TOP)


def share_shift(spark, tables_dir):
    return attribution.share_shift(actor_panel(spark, tables_dir), START, END, TOP)


def share_tiles(spark, tables_dir):
    return attribution.share_tiles(actor_panel(spark, tables_dir), START, END, TOP)


def net_adds_by_market(spark, tables_dir):
    return attribution.net_adds(store_panel(spark, tables_dir), START, END, TOP, by=MARKET)


def share_shift_by_market(spark, tables_dir):
    return attribution.share_shift(store_panel(spark, tables_dir), START, END, TOP, by=MARKET)


# Features


def balanced_panel(spark, tables_dir):
    return features.balanced_panel(actor_panel(spark, tables_dir))


def winsorize(spark, tables_dir):
    return features.winsorize(actor_panel(spark, tables_dir), START, END)


def actor_features(spark, tables_dir):
    return features.actor_features(actor_panel(spark, tables_dir), FIRST, MID, LAST)


def standardize(spark, tables_dir):
    # The means and deviations read the features too.
    return features.standardize(staged(actor_features(spark, tables_dir)))


def actor_features_by_market(spark, tables_dir):
    return features.actor_features(store_panel(spark, tables_dir), FIRST, MID, LAST, by=MARKET)


# Quality


def qc_report(spark, tables_dir):
    return quality.qc_report(actor_panel(spark, tables_dir))


def actor_coverage(spark, tables_dir):
    return quality.actor_coverage(actor_panel(spark, tables_dir))


def duplicate_keys(spark, tables_dir):
    rows = _exports.load_panel(kpi_exports(spark, tables_dir))
    return quality.duplicate_keys(rows, by=MARKET)


def qc_by_market(spark, tables_dir):
    rows = _exports.raw_market_rows(kpi_exports(spark, tables_dir))
    return quality.qc_report(rows, by=MARKET)


def coverage_by_market(spark, tables_dir):
    return quality.actor_coverage(store_panel(spark, tables_dir), by=MARKET, allow_excess=False)


# Export deliveries


def reject_null_values(spark, tables_dir):
    """Check every delivered file, and list the rejected ones in a quarantine table."""
    files = _exports.reject_null_values(kpi_exports(spark, tables_dir)).checkpoint(eager=True)
    _exports.rejected_files(files).write.parquet(shared_dir(spark, "rejected-files"))
    return files


def load_panel(spark, tables_dir):
    return _exports.load_panel(kpi_exports(spark, tables_dir))


def merge_export_revisions(spark, tables_dir):
    """Write the panel store and its quarantine, and read the store back."""
    out = shared_dir(spark, "panel-store")
    merge.save_export_revisions(kpi_exports(spark, tables_dir), out)
    return merge.read_store(spark, f"{out}/store")


def store_changes(spark, tables_dir):
    """What the deliveries since the start of 2023 changed in the panel store."""
    arrivals = table(spark, tables_dir, "export_arrivals")
    return merge.store_changes(kpi_exports(spark, tables_dir), arrivals, "2023-01-01 00:00:00")


def harmonize_panel(spark, tables_dir):
    """Write the panel with one spelling per name and the list of replaced labels; read the panel back."""
    out = shared_dir(spark, "harmonized")
    harmonized = labels.harmonize_panel(kpi_exports(spark, tables_dir))
    harmonized.panel.write.parquet(f"{out}/panel")
    harmonized.replaced.write.parquet(f"{out}/replaced")
    return spark.read.parquet(f"{out}/panel")



# Segmentation


def _points_and_rule_labels(spark, tables_dir):
    feats = staged(actor_features(spark, tables_dir))
    return features.standardize(feats), segments.rule_labels(feats)


def silhouette(spark, tables_dir):
    points, clusters = _points_and_rule_labels(spark, tables_dir)
    return segments.silhouette(points, clusters)


def silhouette_sampled(spark, tables_dir):
    points, clusters = _points_and_rule_labels(spark, tables_dir)
    return segments.silhouette_sampled(points, clusters, sample_size=20000)


def cluster_centers(spark, tables_dir):
    feats = actor_features(spark, tables_dir)
    return segments.cluster_centers(feats, segments.rule_labels(feats))


def cluster_membership(spark, tables_dir):
    feats = actor_features(spark, tables_dir)
    return segments.cluster_membership(segments.rule_labels(feats))


def segment_points(spark, tables_dir):
    feats = actor_features(spark, tables_dir)
    return segments.segment_points(feats, segments.rule_labels(feats))


def kmeans_segments(spark, tables_dir):
    fit = segments.kmeans(standardize(spark, tables_dir), [3], n_init=10, seed=0)
    return fit.labels.select("actor", "cluster")


def cluster_actors(spark, tables_dir):
    return segments.cluster_actors(standardize(spark, tables_dir)).labels


def k_selection(spark, tables_dir):
    return segments.cluster_actors(standardize(spark, tables_dir)).selection


def segments_by_market(spark, tables_dir):
    feats = actor_features_by_market(spark, tables_dir)
    points = features.standardize(feats, by=MARKET)
    return segments.cluster_actors(points, by=MARKET).labels


def segment_fit(spark, tables_dir):
    points = staged(standardize(spark, tables_dir))
    return membership.silhouette_bounds(points, segments.cluster_actors(points).labels)


def segment_migration(spark, tables_dir):
    """Store the segmentation of every market, then score the features of a year later with it."""
    panel = staged(store_panel(spark, tables_dir))
    feats = staged(features.actor_features(panel, FIRST, MID, LAST, by=MARKET))
    clusters = staged(segments.cluster_actors(features.standardize(feats, by=MARKET), by=MARKET).labels)
    model = staged(membership.segment_model(feats, clusters, MARKET))
    later = features.actor_features(panel, *YEAR_LATER, by=MARKET)
    return membership.segment_migration(clusters, later, model, MARKET)


# Segment explanation


def _surrogate(spark, tables_dir):
    # The features feed the segmentation, the forest and the scoring.
    feats = actor_features(spark, tables_dir).checkpoint(eager=True)
    clusters = segments.cluster_actors(features.standardize(feats)).labels
    return feats, clusters, explain.fit_surrogate(feats, clusters, num_trees=200, seed=0)


def fit_surrogate(spark, tables_dir):
    feats, clusters, model = _surrogate(spark, tables_dir)
    return explain.surrogate_predictions(model, feats, clusters)


def shap_values(spark, tables_dir):
    feats, _, model = _surrogate(spark, tables_dir)
    return explain.shap_values(model, feats)


def shap_summary(spark, tables_dir):
    feats, _, model = _surrogate(spark, tables_dir)
    return explain.shap_summary(explain.shap_values(model, feats))



def _explained_markets(spark, tables_dir):
    """Panel, features, segments and Shapley summary of every market."""
    panel = staged(store_panel(spark, tables_dir))
    feats = staged(features.actor_features(panel, by=MARKET))
    points = features.standardize(feats, by=MARKET)
    clusters = staged(segments.cluster_actors(points, by=MARKET).labels)
    summary = explain.shap_summary_by_market(points, clusters, MARKET)
    return panel, feats, clusters, summary


def shap_summary_by_market(spark, tables_dir):
    """Write the summary of every market in a folder of its own and read all of them back."""
    out = shared_dir(spark, "shap-summary")
    summary = _explained_markets(spark, tables_dir)[3]
    summary.repartition(*MARKET).write.partitionBy(*MARKET).parquet(out)
    return spark.read.schema(summary.schema).parquet(out).select(*summary.columns)


def segment_profiles(spark, tables_dir):
    panel, feats, clusters, summary = _explained_markets(spark, tables_dir)
    return explain.segment_profiles(feats, clusters, summary, panel, MARKET, LAST)


# Export workbooks


def _decoded(spark, tables_dir):
    files = table(spark, tables_dir, "export_workbooks")
    return _workbooks.decode_workbooks(files, partitions=spark.sparkContext.defaultParallelism)


def workbook_records(spark, tables_dir):
    """Decoded records of every export workbook, materialized once for reuse."""
    return _decoded(spark, tables_dir).checkpoint(eager=True)


def read_workbooks(spark, tables_dir):
    return _workbooks.read_workbooks(_decoded(spark, tables_dir))


def require_workbook_columns(spark, tables_dir):
    return _workbooks.require_columns(_decoded(spark, tables_dir))


def workbook_validation(spark, tables_dir):
    return _workbooks.workbook_validation(workbook_records(spark, tables_dir))


def load_workbooks_panel(spark, tables_dir):
    """Write the panel rows and the quarantine of the workbooks, and read the rows back."""
    out = shared_dir(spark, "workbooks-panel")
    _workbooks.save_workbooks_panel(workbook_records(spark, tables_dir), f"{out}/panel", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/panel")



# Reports and whole-delivery analyses


def _written_report(spark, tables_dir):
    from sharelens.plans import report

    path = shared_dir(spark, "metrics")
    built = report.build_report(actor_panel(spark, tables_dir), FIRST, MID, LAST, START, END, TOP)
    report.write_metrics(built, path)
    return built, report.read_metrics(spark, path)


def build_report(spark, tables_dir):
    """Run every analysis, write the metrics document and return the summary."""
    return _written_report(spark, tables_dir)[0].summary


def write_metrics(spark, tables_dir):
    """The metrics document of the full report, read back."""
    return _written_report(spark, tables_dir)[1]


def analyze_exports(spark, tables_dir):
    from sharelens.plans.markets import analyze_exports as _analyze

    return _analyze(spark, kpi_exports(spark, tables_dir), shared_dir(spark, "analyze-exports"), TOP)


def analyze_workbooks(spark, tables_dir):
    from sharelens.plans.markets import analyze_workbooks as _analyze

    files = table(spark, tables_dir, "export_workbooks")
    return _analyze(spark, files, shared_dir(spark, "analyze-workbooks"), TOP)



# Panels derived from order lines


def supplier_panel(spark, tables_dir):
    """Quantity shipped per supplier and quarter, from the order lines."""
    from sharelens.sources.panel import to_panel

    lines = table(spark, tables_dir, "lineitem")
    return to_panel(lines, "l_suppkey", "l_shipdate", "l_quantity", aggregate=True, null_keys="drop")


def supplier_market_and_concentration(spark, tables_dir):
    return market_growth_and_concentration(supplier_panel(spark, tables_dir))


MARKET_AND_CONCENTRATION_SQL = f"""
SELECT s.quarter, s.total_subscribers, s.active_actors, s.qoq_growth, s.yoy_growth, c.hhi, c.cr4, c.cr8
FROM ({market.MARKET_SUMMARY_SQL}) s JOIN ({concentration.CONCENTRATION_SQL}) c ON s.quarter = c.quarter
"""


def _store_sql(select: str) -> str:
    from sharelens.operators.merge import MERGE_EXPORT_REVISIONS_SQL

    return f"WITH store AS ({MERGE_EXPORT_REVISIONS_SQL}) {select}"


MARKET_SUMMARY_BY_MARKET_SQL = _store_sql("""
, t AS (SELECT country, kpi, quarter, CAST(SUM(subscribers) AS BIGINT) AS total_subscribers,
               COUNT(*) AS active_actors FROM store GROUP BY ALL),
g AS (
  SELECT *,
    total_subscribers / NULLIF(LAG(total_subscribers, 1) OVER w, 0)::DOUBLE - 1 AS qoq_growth,
    total_subscribers / NULLIF(LAG(total_subscribers, 4) OVER w, 0)::DOUBLE - 1 AS yoy_growth
  FROM t WINDOW w AS (PARTITION BY country, kpi ORDER BY quarter)
)
SELECT *, qoq_growth - LAG(qoq_growth) OVER (PARTITION BY country, kpi ORDER BY quarter) AS qoq_acceleration
FROM g
""")

MARKET_SHARES_BY_MARKET_SQL = _store_sql("""
SELECT country, kpi, actor, quarter, subscribers,
  CASE WHEN SUM(subscribers) OVER q > 0 THEN subscribers::DOUBLE / SUM(subscribers) OVER q END AS share,
  ROW_NUMBER() OVER (PARTITION BY country, kpi, quarter ORDER BY subscribers DESC, actor)::INTEGER AS rank
FROM store WINDOW q AS (PARTITION BY country, kpi, quarter)
""")

QUARTER_LEADERS_BY_MARKET_SQL = f"""
SELECT country, kpi, quarter, rank, actor, subscribers, share FROM ({MARKET_SHARES_BY_MARKET_SQL}) WHERE rank <= 8
"""

CONCENTRATION_BY_MARKET_SQL = _store_sql("""
, r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY country, kpi, quarter ORDER BY subscribers DESC, actor) AS rn
        FROM store)
SELECT country, kpi, quarter,
  CASE WHEN SUM(subscribers) > 0 THEN 10000 * SUM(subscribers::DOUBLE * subscribers::DOUBLE)
       / (SUM(subscribers)::DOUBLE * SUM(subscribers)::DOUBLE) END AS hhi,
  CASE WHEN SUM(subscribers) > 0 THEN SUM(CASE WHEN rn <= 4 THEN subscribers END)::DOUBLE
       / SUM(subscribers)::DOUBLE END AS cr4,
  CASE WHEN SUM(subscribers) > 0 THEN SUM(CASE WHEN rn <= 8 THEN subscribers END)::DOUBLE
       / SUM(subscribers)::DOUBLE END AS cr8
FROM r GROUP BY country, kpi, quarter
""")

COVERAGE_BY_MARKET_SQL = _store_sql("""
, q AS (SELECT country, kpi, COUNT(DISTINCT quarter) AS nq FROM store GROUP BY ALL)
SELECT s.country, s.kpi, s.actor, COUNT(*) AS observations,
       CASE WHEN COUNT(*) = MAX(q.nq) THEN 'full' ELSE 'partial' END AS status
FROM store s JOIN q USING (country, kpi) GROUP BY s.country, s.kpi, s.actor
""")

_COHORT_BY_MARKET = """
, c AS (
  SELECT country, kpi, actor,
         MAX(CASE WHEN quarter = '2021Q4' THEN subscribers END) AS sv,
         MAX(CASE WHEN quarter = '2022Q4' THEN subscribers END) AS ev
  FROM store WHERE quarter IN ('2021Q4', '2022Q4') GROUP BY ALL
  HAVING COUNT(*) FILTER (WHERE quarter = '2021Q4') > 0 AND COUNT(*) FILTER (WHERE quarter = '2022Q4') > 0
), mk AS (
  SELECT country, kpi FROM store WHERE quarter IN ('2021Q4', '2022Q4') GROUP BY ALL
  HAVING COUNT(*) FILTER (WHERE quarter = '2021Q4') > 0 AND COUNT(*) FILTER (WHERE quarter = '2022Q4') > 0
)
"""

NET_ADDS_BY_MARKET_SQL = _store_sql(_COHORT_BY_MARKET + """
, d AS (SELECT country, kpi, actor, ev - sv AS net_adds FROM c),
g AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY country, kpi ORDER BY net_adds DESC, actor) AS rn
      FROM d WHERE net_adds > 0),
gt AS (SELECT country, kpi, COUNT(*) AS ng FROM g WHERE rn <= 12 GROUP BY ALL),
listed AS (
  SELECT country, kpi, actor, net_adds, rn AS pos FROM g WHERE rn <= 12
  UNION ALL
  SELECT d.country, d.kpi, d.actor, d.net_adds,
         COALESCE(gt.ng, 0) + ROW_NUMBER() OVER (PARTITION BY d.country, d.kpi ORDER BY d.net_adds DESC, d.actor)
  FROM d LEFT JOIN gt USING (country, kpi) WHERE d.net_adds < 0
),
lt AS (SELECT country, kpi, COUNT(*) AS nl, SUM(net_adds) AS ls FROM listed GROUP BY ALL),
ct AS (SELECT country, kpi, SUM(net_adds) AS cs FROM d GROUP BY ALL)
SELECT country, kpi, CAST(pos AS INTEGER) AS position, actor, CAST(net_adds AS BIGINT) AS net_adds,
       FALSE AS is_residual FROM listed
UNION ALL
SELECT mk.country, mk.kpi, CAST(COALESCE(lt.nl, 0) + 1 AS INTEGER), 'Others',
       CAST(COALESCE(ct.cs, 0) - COALESCE(lt.ls, 0) AS BIGINT), TRUE
FROM mk LEFT JOIN lt USING (country, kpi) LEFT JOIN ct USING (country, kpi)
""")

SHARE_SHIFT_BY_MARKET_SQL = _store_sql(_COHORT_BY_MARKET + """
, t AS (SELECT country, kpi, SUM(sv) AS ts, SUM(ev) AS te, COUNT(*) AS n FROM c GROUP BY ALL),
s AS (SELECT c.*, sv / NULLIF(t.ts, 0)::DOUBLE AS share_start, ev / NULLIF(t.te, 0)::DOUBLE AS share_end
      FROM c JOIN t USING (country, kpi)),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY country, kpi ORDER BY share_end DESC NULLS LAST, actor) AS pos
      FROM s),
top AS (SELECT * FROM r WHERE pos <= 12),
agg AS (SELECT country, kpi, COUNT(*) AS nl, SUM(sv) AS ls, SUM(ev) AS le FROM top GROUP BY ALL),
res AS (
  SELECT mk.country, mk.kpi, COALESCE(agg.nl, 0) AS nl,
    CASE WHEN COALESCE(t.n, 0) > COALESCE(agg.nl, 0)
         THEN (t.ts - COALESCE(agg.ls, 0)) / NULLIF(t.ts, 0)::DOUBLE ELSE 0.0 END AS ss,
    CASE WHEN COALESCE(t.n, 0) > COALESCE(agg.nl, 0)
         THEN (t.te - COALESCE(agg.le, 0)) / NULLIF(t.te, 0)::DOUBLE ELSE 0.0 END AS se
  FROM mk LEFT JOIN agg USING (country, kpi) LEFT JOIN t USING (country, kpi)
)
SELECT country, kpi, CAST(pos AS INTEGER) AS position, actor, share_start, share_end,
       share_end - share_start AS share_delta, FALSE AS is_residual FROM top
UNION ALL
SELECT country, kpi, CAST(nl + 1 AS INTEGER), 'Others', ss, se, se - ss, TRUE FROM res
""")

ACTOR_FEATURES_BY_MARKET_SQL = _store_sql("""
, q AS (SELECT country, kpi, COUNT(DISTINCT quarter) AS nq FROM store GROUP BY ALL),
a AS (
  SELECT s.country, s.kpi, s.actor, COUNT(*) AS n, MAX(q.nq) AS nq,
         MAX(CASE WHEN quarter = '2021Q1' THEN subscribers END) AS f,
         MAX(CASE WHEN quarter = '2021Q4' THEN subscribers END) AS m,
         MAX(CASE WHEN quarter = '2022Q4' THEN subscribers END) AS l
  FROM store s JOIN q USING (country, kpi) GROUP BY ALL
), g AS (
  SELECT country, kpi, actor, CASE WHEN l + 1 > 0 THEN log10(l + 1) END AS log_size,
         m / NULLIF(f, 0)::DOUBLE - 1 AS gp, l / NULLIF(m, 0)::DOUBLE - 1 AS gr
  FROM a WHERE n = nq
)
SELECT country, kpi, actor, log_size,
       LEAST(GREATEST(gp, -1.0), 2.0) AS growth_prior,
       LEAST(GREATEST(gr, -1.0), 2.0) AS growth_recent,
       LEAST(GREATEST(gr, -1.0), 2.0) - LEAST(GREATEST(gp, -1.0), 2.0) AS deceleration
FROM g WHERE gp IS NOT NULL AND gr IS NOT NULL
""")


def _fell_sql(value: str, periods) -> str:
    v = {p: f"MAX({value}) FILTER (WHERE quarter = '{p}')" for p in periods}
    falls = " AND ".join(
        f"{v[a]} - {v[b]} > 1e-9 * GREATEST(ABS({v[a]}), ABS({v[b]}))" for a, b in zip(periods, periods[1:])
    )
    return f"CASE WHEN COUNT({value}) FILTER (WHERE quarter IN {tuple(periods)}) = {len(periods)} THEN {falls} END"


_HEADLINE_QUARTERS = [f"{y}Q{q}" for y in (2021, 2022) for q in (1, 2, 3, 4)]

MARKET_HEADLINES_SQL = f"""
WITH t AS (SELECT * FROM ({MARKET_SUMMARY_BY_MARKET_SQL}) JOIN ({CONCENTRATION_BY_MARKET_SQL})
           USING (country, kpi, quarter)),
l AS (SELECT * FROM ({NET_ADDS_BY_MARKET_SQL}) WHERE NOT is_residual),
g AS (SELECT country, kpi, actor, net_adds FROM l
      QUALIFY ROW_NUMBER() OVER (PARTITION BY country, kpi ORDER BY net_adds DESC, actor) = 1),
d AS (SELECT country, kpi, actor, net_adds FROM l
      QUALIFY ROW_NUMBER() OVER (PARTITION BY country, kpi ORDER BY net_adds, actor) = 1),
w AS (SELECT country, kpi,
  MAX(total_subscribers) FILTER (WHERE quarter = '2021Q1') AS total_start,
  MAX(total_subscribers) FILTER (WHERE quarter = '2022Q4') AS total_end,
  MAX(yoy_growth) FILTER (WHERE quarter = '2022Q4') AS yoy_end,
  {_fell_sql("yoy_growth", _HEADLINE_QUARTERS[4:])} AS slowed_each_quarter,
  MAX(hhi) FILTER (WHERE quarter = '2021Q1') AS hhi_start,
  MAX(hhi) FILTER (WHERE quarter = '2022Q4') AS hhi_end,
  MAX(cr4) FILTER (WHERE quarter = '2021Q1') AS cr4_start,
  MAX(cr4) FILTER (WHERE quarter = '2022Q4') AS cr4_end,
  {_fell_sql("hhi", _HEADLINE_QUARTERS)} AS deconcentrated_each_quarter
  FROM t GROUP BY country, kpi)
SELECT w.*, g.actor AS top_gainer, g.net_adds AS top_gain, d.actor AS top_loser, d.net_adds AS top_loss
FROM w LEFT JOIN g USING (country, kpi) LEFT JOIN d USING (country, kpi)
"""

MARKET_BRIDGE_SQL = _store_sql("""
, q AS (SELECT country, kpi, quarter, LAG(quarter) OVER (PARTITION BY country, kpi ORDER BY quarter) AS prev
        FROM (SELECT DISTINCT country, kpi, quarter FROM store)),
now AS (SELECT s.*, q.prev FROM store s JOIN q USING (country, kpi, quarter) WHERE prev IS NOT NULL),
before AS (SELECT s.country, s.kpi, s.actor, q.quarter, s.subscribers
           FROM store s JOIN q ON s.country = q.country AND s.kpi = q.kpi AND s.quarter = q.prev),
b AS (SELECT country, kpi, quarter, before.subscribers AS o, now.subscribers AS c
      FROM now FULL JOIN before USING (country, kpi, quarter, actor))
SELECT country, kpi, quarter, SUM(o)::BIGINT AS opening,
  COALESCE(SUM(c - o) FILTER (WHERE c > o), 0)::BIGINT AS gains,
  COALESCE(SUM(c - o) FILTER (WHERE c <= o), 0)::BIGINT AS losses,
  COALESCE(SUM(c) FILTER (WHERE o IS NULL), 0)::BIGINT AS entrants,
  COALESCE(-SUM(o) FILTER (WHERE c IS NULL), 0)::BIGINT AS leavers,
  SUM(c)::BIGINT AS closing,
  COUNT(*) FILTER (WHERE o IS NULL) AS n_entrants, COUNT(*) FILTER (WHERE c IS NULL) AS n_leavers
FROM b GROUP BY country, kpi, quarter
""")

ACTOR_SPELLS_SQL = _store_sql("""
, q AS (SELECT country, kpi, quarter, LAG(quarter) OVER w AS prev, LEAD(quarter) OVER w AS next
        FROM (SELECT DISTINCT country, kpi, quarter FROM store) WINDOW w AS (PARTITION BY country, kpi ORDER BY quarter)),
r AS (SELECT s.country, s.kpi, s.actor, s.quarter, s.subscribers, q.prev, q.next,
             (q.prev IS NULL OR q.prev IS DISTINCT FROM LAG(s.quarter) OVER a)::INTEGER AS starts
      FROM store s JOIN q USING (country, kpi, quarter)
      WINDOW a AS (PARTITION BY s.country, s.kpi, s.actor ORDER BY s.quarter)),
n AS (SELECT *, SUM(starts) OVER (PARTITION BY country, kpi, actor ORDER BY quarter)::INTEGER AS spell FROM r),
g AS (SELECT country, kpi, actor, spell, MIN(quarter) AS from_quarter, MAX(quarter) AS to_quarter,
             COUNT(*)::INTEGER AS n_quarters, BOOL_OR(prev IS NULL) AS initial, BOOL_OR(next IS NULL) AS current,
             ARG_MIN(subscribers, quarter) AS first_value, ARG_MAX(subscribers, quarter) AS last_value
      FROM n GROUP BY ALL)
SELECT country, kpi, actor, spell, from_quarter, to_quarter, n_quarters,
       CASE WHEN initial THEN 'initial' WHEN spell = 1 THEN 'entry' ELSE 'return' END AS began,
       CASE WHEN current THEN 'current' WHEN spell < MAX(spell) OVER (PARTITION BY country, kpi, actor) THEN 'pause'
            ELSE 'exit' END AS ended, first_value, last_value
FROM g
""")

# Exact counts; sketches agree with them up to 65,536 actors a quarter.
ACTOR_RETENTION_SQL = _store_sql("""
, n AS (SELECT country, kpi, quarter, COUNT(*) AS n FROM store GROUP BY ALL),
c AS (SELECT a.country, a.kpi, a.quarter AS f, b.quarter AS t, COUNT(*) AS n FROM store a
      JOIN store b ON a.country = b.country AND a.kpi = b.kpi AND a.actor = b.actor AND a.quarter < b.quarter GROUP BY ALL)
SELECT a.country, a.kpi, a.quarter AS quarter_from, b.quarter AS quarter_to, a.n AS n_from, b.n AS n_to,
       COALESCE(c.n, 0) AS n_common, COALESCE(c.n, 0) / a.n::DOUBLE AS retained
FROM n a JOIN n b ON a.country = b.country AND a.kpi = b.kpi AND a.quarter < b.quarter
LEFT JOIN c ON c.country = a.country AND c.kpi = a.kpi AND c.f = a.quarter AND c.t = b.quarter
""")

SUSPECT_VALUES_SQL = _store_sql("""
, p AS (SELECT * FROM store WHERE subscribers > 0),
t AS (SELECT country, kpi, quarter, SUM(subscribers) AS total FROM store GROUP BY ALL),
r AS (SELECT s.country, s.kpi, s.actor, s.quarter, s.subscribers,
        ARG_MAX(p.subscribers, p.quarter) FILTER (WHERE p.quarter < s.quarter) AS previous,
        ARG_MIN(p.subscribers, p.quarter) FILTER (WHERE p.quarter > s.quarter) AS next
      FROM store s JOIN p USING (country, kpi, actor) GROUP BY ALL),
k AS (SELECT *, (previous + next) / 2.0::DOUBLE AS expected,
        CASE WHEN subscribers <= 0 THEN 'dropout' WHEN subscribers >= 10 * GREATEST(previous, next) THEN 'spike'
             WHEN 10 * subscribers <= LEAST(previous, next) THEN 'dip' END AS kind
      FROM r WHERE previous IS NOT NULL AND next IS NOT NULL)
SELECT country, kpi, actor, quarter, subscribers, kind, previous, next, expected,
       CASE WHEN total > 0 THEN (expected - subscribers) / total::DOUBLE END AS market_effect
FROM k JOIN t USING (country, kpi, quarter) WHERE kind IS NOT NULL
""")

MERGER_SCREEN_SQL = f"""
WITH s AS (SELECT * FROM ({MARKET_SHARES_BY_MARKET_SQL}) JOIN ({CONCENTRATION_BY_MARKET_SQL}) USING (country, kpi, quarter)
           WHERE quarter = '2022Q4' AND share IS NOT NULL)
SELECT a.country, a.kpi, a.actor AS actor_a, b.actor AS actor_b, a.share AS share_a, b.share AS share_b,
       a.hhi AS hhi_before, a.hhi + 20000 * a.share * b.share AS hhi_after, 20000 * a.share * b.share AS hhi_rise
FROM s a JOIN s b ON a.country = b.country AND a.kpi = b.kpi AND a.actor < b.actor
WHERE 20000 * a.share * b.share > 200 AND a.hhi + 20000 * a.share * b.share > 2500
"""


SUPPLIER_MARKET_AND_CONCENTRATION_SQL = (
    "WITH actor_panel AS (SELECT CAST(l_suppkey AS VARCHAR) AS actor, "
    "CAST(year(l_shipdate) AS VARCHAR) || 'Q' || CAST(quarter(l_shipdate) AS VARCHAR) AS quarter, "
    "CAST(trunc(SUM(l_quantity)) AS BIGINT) AS subscribers FROM lineitem "
    "WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY ALL) "
    + MARKET_AND_CONCENTRATION_SQL
)
