"""Whole-delivery analyses: every market of the export rows, every workbook of an inbox.

Both run :func:`sharelens.plans.report.build_report` with market keys, so all
markets (or all workbooks) are analysed by the same distributed jobs at once,
not one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.operators import features
from sharelens.operators.merge import (
    STORE_KEY,
    pick_winners,
    quarantined_rows,
    read_store,
    store_candidates,
    upsert_store,
)
from sharelens.plans.report import build_report, write_metrics
from sharelens.sources import workbooks

MARKET = ("country", "kpi")
FIRST, MID, LAST = "2021Q1", "2021Q4", "2022Q4"


def _period_presence(panel: DataFrame, by, periods) -> DataFrame:
    q = F.col("quarter")
    return panel.groupBy(*by).agg(
        *[F.max((q == p).cast("int")).alias(f"_has_{i}") for i, p in enumerate(periods)]
    )


def analyze_exports(spark: SparkSession, raw: DataFrame, out_dir: str, top: int = 12) -> DataFrame:
    """Merge, check and analyse every (country, kpi) market of the export rows.

    Writes ``quarantine`` (rows with nulls), ``store`` (the merged panel
    store), ``metrics`` (one document per ``ok`` market) and ``status`` under
    ``out_dir``; returns the status table: ``period_missing`` when 2021Q1,
    2021Q4 or 2022Q4 is absent, ``too_few_actors`` when no k can be tried,
    else ``ok`` with the chosen k and silhouette.
    """
    out = out_dir.rstrip("/")
    quarantined_rows(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    upsert_store(pick_winners(store_candidates(raw)), f"{out}/store")
    panel = read_store(spark, f"{out}/store").select(*STORE_KEY, "subscribers")
    report = build_report(panel, FIRST, MID, LAST, MID, LAST, top, by=MARKET)
    presence = _period_presence(panel, MARKET, (FIRST, MID, LAST))
    has_all = F.col("_has_0") + F.col("_has_1") + F.col("_has_2") == 3
    status_col = (
        F.when(~has_all, "period_missing").when(F.col("k").isNull(), "too_few_actors").otherwise("ok")
    )
    status = report.summary.join(presence, list(MARKET), "inner").select(
        *MARKET,
        status_col.alias("status"),
        "n_actors",
        "n_quarters",
        F.when(status_col == "ok", F.col("k")).alias("k"),
        F.when(status_col == "ok", F.col("silhouette")).alias("silhouette"),
    )
    status = status.checkpoint(eager=True)
    status.write.mode("overwrite").parquet(f"{out}/status")
    write_metrics(report, f"{out}/metrics", MARKET, markets=status.where(F.col("status") == "ok"))
    return status


def analyze_workbooks(spark: SparkSession, files: DataFrame, out_dir: str, top: int = 12) -> DataFrame:
    """Analyse each export workbook on its own; one metrics document per ``ok`` workbook.

    Status per workbook: its validation status if not ``ok``; else
    ``duplicate_keys`` if an (actor, quarter) repeats among fully observed
    actors or in 2021Q4 or 2022Q4; else ``too_few_actors`` when no k can be
    tried; else ``ok``. Country and KPI are ignored, so each workbook is one
    panel. Writes ``status`` and ``metrics`` under ``out_dir``.
    """
    out = out_dir.rstrip("/")
    by = ["path"]
    records = workbooks.decode_workbooks(files, partitions=spark.sparkContext.defaultParallelism)
    records = records.checkpoint(eager=True)
    validation = workbooks.workbook_validation(records)
    rows = workbooks.workbook_panel_rows(records, validation).select("path", "actor", "quarter", "subscribers")
    keys = rows.groupBy("path", "actor", "quarter").agg(F.count("*").alias("_n"))
    per_actor = keys.groupBy("path", "actor").agg(F.sum("_n").alias("_rows"))
    q_per_path = features.quarter_counts(rows, by)
    full = per_actor.join(q_per_path, by, "inner").where(F.col("_rows") == F.col("n_quarters"))
    repeated = keys.where(F.col("_n") > 1)
    dup_full = repeated.join(full.select("path", "actor"), ["path", "actor"], "left_semi")
    dup_period = repeated.where(F.col("quarter").isin(MID, LAST))
    dup_paths = dup_full.select("path").unionByName(dup_period.select("path")).distinct()
    clean = rows.join(dup_paths, "path", "left_anti")
    report = build_report(clean, FIRST, MID, LAST, MID, LAST, top, by=by)
    sizes = rows.groupBy("path").agg(
        F.count_distinct("actor").alias("n_actors"),
        F.count_distinct("quarter").cast("int").alias("n_quarters"),
    )
    summary = report.summary.select("path", "k", "silhouette")
    v = validation.select("path", F.col("status").alias("_v"))
    flagged = (
        v.join(dup_paths.withColumn("_dup", F.lit(True)), "path", "left")
        .join(sizes, "path", "left")
        .join(summary, "path", "left")
    )
    status_col = (
        F.when(F.col("_v") != "ok", F.col("_v"))
        .when(F.col("_dup").isNotNull(), "duplicate_keys")
        .when(F.col("k").isNull(), "too_few_actors")
        .otherwise("ok")
    )
    loaded = F.col("_v") == "ok"
    status = flagged.select(
        "path",
        status_col.alias("status"),
        F.when(loaded, F.coalesce(F.col("n_actors"), F.lit(0).cast("long"))).alias("n_actors"),
        F.when(loaded, F.coalesce(F.col("n_quarters"), F.lit(0))).alias("n_quarters"),
        F.when(status_col == "ok", F.col("k")).alias("k"),
        F.when(status_col == "ok", F.col("silhouette")).alias("silhouette"),
    ).checkpoint(eager=True)
    status.write.mode("overwrite").parquet(f"{out}/status")
    write_metrics(report, f"{out}/metrics", by, markets=status.where(F.col("status") == "ok"))
    return status
