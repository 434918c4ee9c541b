"""Every job with a SQL statement of its result matches DuckDB on the input tables."""

from __future__ import annotations

import pytest

from sharelens.operators import attribution, concentration, features, labels, market, merge, quality, segments
from sharelens.plans import jobs
from sharelens.sources import exports

from helpers import assert_same_rows, duckdb_on

CASES = {
    "market_totals": (jobs.market_totals, market.MARKET_TOTALS_SQL),
    "market_summary": (jobs.market_summary, market.MARKET_SUMMARY_SQL),
    "momentum": (jobs.momentum, market.MOMENTUM_SQL),
    "steepest_deceleration": (jobs.steepest_deceleration, market.STEEPEST_DECELERATION_SQL),
    "market_overview": (jobs.market_overview, market.MARKET_OVERVIEW_SQL),
    "market_shares": (jobs.market_shares, concentration.MARKET_SHARES_SQL),
    "quarter_leaders": (jobs.quarter_leaders, concentration.QUARTER_LEADERS_SQL),
    "hhi": (jobs.hhi, concentration.HHI_SQL),
    "concentration": (jobs.concentration_table, concentration.CONCENTRATION_SQL),
    "concentration_top_n": (jobs.concentration_top_n, concentration.CONCENTRATION_TOP_N_SQL),
    "market_and_concentration": (jobs.market_and_concentration, jobs.MARKET_AND_CONCENTRATION_SQL),
    "period_cohort": (jobs.period_cohort, attribution.PERIOD_COHORT_SQL),
    "net_adds": (jobs.net_adds, attribution.NET_ADDS_SQL),
    "net_adds_waterfall": (jobs.net_adds_waterfall, attribution.NET_ADDS_WATERFALL_SQL),
    "extreme_movers": (jobs.extreme_movers, attribution.EXTREME_MOVERS_SQL),
    "share_shift": (jobs.share_shift, attribution.SHARE_SHIFT_SQL),
    "share_tiles": (jobs.share_tiles, attribution.SHARE_TILES_SQL),
    "balanced_panel": (jobs.balanced_panel, features.BALANCED_PANEL_SQL),
    "winsorize": (jobs.winsorize, features.WINSORIZE_SQL),
    "actor_features": (jobs.actor_features, features.ACTOR_FEATURES_SQL),
    "standardize": (jobs.standardize, features.STANDARDIZE_SQL),
    "qc_report": (jobs.qc_report, quality.QC_REPORT_SQL),
    "actor_coverage": (jobs.actor_coverage, quality.ACTOR_COVERAGE_SQL),
    "reject_null_values": (jobs.reject_null_values, exports.REJECT_NULL_VALUES_SQL),
    "load_panel": (jobs.load_panel, exports.LOAD_PANEL_SQL),
    "duplicate_keys": (jobs.duplicate_keys, exports.DUPLICATE_KEYS_SQL),
    "qc_by_market": (jobs.qc_by_market, exports.QC_BY_MARKET_SQL),
    "merge_export_revisions": (jobs.merge_export_revisions, merge.MERGE_EXPORT_REVISIONS_SQL),
    "store_changes": (jobs.store_changes, merge.STORE_CHANGES_SQL),
    "harmonize_panel": (jobs.harmonize_panel, labels.HARMONIZE_PANEL_SQL),
    "market_headlines": (jobs.market_headlines, jobs.MARKET_HEADLINES_SQL),
    "market_bridge": (jobs.market_bridge, jobs.MARKET_BRIDGE_SQL),
    "market_summary_by_market": (jobs.market_summary_by_market, jobs.MARKET_SUMMARY_BY_MARKET_SQL),
    "market_shares_by_market": (jobs.market_shares_by_market, jobs.MARKET_SHARES_BY_MARKET_SQL),
    "quarter_leaders_by_market": (jobs.quarter_leaders_by_market, jobs.QUARTER_LEADERS_BY_MARKET_SQL),
    "concentration_by_market": (jobs.concentration_by_market, jobs.CONCENTRATION_BY_MARKET_SQL),
    "coverage_by_market": (jobs.coverage_by_market, jobs.COVERAGE_BY_MARKET_SQL),
    "net_adds_by_market": (jobs.net_adds_by_market, jobs.NET_ADDS_BY_MARKET_SQL),
    "share_shift_by_market": (jobs.share_shift_by_market, jobs.SHARE_SHIFT_BY_MARKET_SQL),
    "actor_features_by_market": (jobs.actor_features_by_market, jobs.ACTOR_FEATURES_BY_MARKET_SQL),
    "actor_spells": (jobs.actor_spells, jobs.ACTOR_SPELLS_SQL),
    "actor_retention": (jobs.actor_retention, jobs.ACTOR_RETENTION_SQL),
    "suspect_values": (jobs.suspect_values, jobs.SUSPECT_VALUES_SQL),
    "merger_screen": (jobs.merger_screen, jobs.MERGER_SCREEN_SQL),
    "silhouette": (jobs.silhouette, segments.SILHOUETTE_SQL),
    "silhouette_sampled": (jobs.silhouette_sampled, segments.SILHOUETTE_SAMPLED_SQL),
    "cluster_centers": (jobs.cluster_centers, segments.CLUSTER_CENTERS_SQL),
    "cluster_membership": (jobs.cluster_membership, segments.CLUSTER_MEMBERSHIP_SQL),
    "segment_points": (jobs.segment_points, segments.SEGMENT_POINTS_SQL),
    "supplier_market_and_concentration": (
        jobs.supplier_market_and_concentration, jobs.SUPPLIER_MARKET_AND_CONCENTRATION_SQL
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_smallest_tables(spark, tables, name):
    job, sql = CASES[name]
    got = job(spark, tables).toPandas()
    assert_same_rows(got, duckdb_on(tables).execute(sql).df())


# The odd tables hold nulls, repeated rows and repeated keys.
ODD = sorted(CASES)


@pytest.mark.parametrize("name", ODD)
def test_matches_sql_on_odd_tables(spark, odd_tables, name):
    job, sql = CASES[name]
    got = job(spark, odd_tables).toPandas()
    assert_same_rows(got, duckdb_on(odd_tables).execute(sql).df())
