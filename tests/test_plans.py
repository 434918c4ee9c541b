"""Plan shapes and invariances that matter at scale."""

from __future__ import annotations

import io
import contextlib

import pytest
from pyspark.sql import functions as F

from sharelens.operators import concentration, merge
from sharelens.operators.ordering import sequence
from sharelens.plans import jobs
from sharelens.session import shared_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_top_n_is_limited_before_the_shuffle(spark, tables):
    plan = _plan(concentration.concentration(jobs.actor_panel(spark, tables)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_relational_jobs_stay_in_the_jvm(spark, tables):
    for job in (jobs.market_and_concentration, jobs.qc_by_market, jobs.merge_export_revisions,
                jobs.actor_features, jobs.duplicate_keys):
        plan = _plan(job(spark, tables))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(jobs.hhi(spark, tables))
    assert "ReadSchema: struct<quarter:string,subscribers:bigint>" in plan


def test_positions_do_not_depend_on_slices(spark):
    # Made-up ranking input with a heavy tie on the value.
    rows = [(f"m{i % 3}", f"a{i:04d}", i % 7 if i % 2 else 5) for i in range(600)]
    df = spark.createDataFrame(rows, "m string, actor string, v long")
    order = (F.col("v").desc(), F.col("actor").asc())
    results = []
    for n in (1, 3, 16):
        out = sequence(df, ["m"], order, running=["v"], num_slices=n).orderBy("m", "position").collect()
        results.append([(r.m, r.actor, r.position, r.running_v) for r in out])
    assert results[0] == results[1] == results[2]
    pdf = df.toPandas().sort_values(["m", "v", "actor"], ascending=[True, False, True])
    summed = sequence(df, ["m"], order, num_slices=5, totals=["v"]).select("m", "total_v").distinct().collect()
    assert {r.m: r.total_v for r in summed} == pdf.groupby("m").v.sum().to_dict()
    expected = pdf.groupby("m").cumcount() + 1
    assert sorted(p for _, _, p, _ in results[0]) == sorted(expected.tolist())


def test_merge_ignores_order_and_replays(spark, odd_tables):
    raw = spark.read.parquet(f"{odd_tables}/kpi_exports.parquet")
    once = merge.merge_export_revisions(raw)
    shuffled = merge.merge_export_revisions(raw.unionByName(raw).orderBy(F.rand(7)))
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0
    path = shared_dir(spark, "store-test")
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    for part in (halves[1], halves[0], halves[1]):
        merge.upsert_store(merge.pick_winners(merge.store_candidates(part)), path)
    stored = merge.read_store(spark, path)
    assert stored.exceptAll(once).count() == 0 and once.exceptAll(stored).count() == 0
    compact = shared_dir(spark, "store-compact")
    merge.compact_store(spark, path, compact)
    assert spark.read.parquet(compact).count() == once.count()
    assert merge.read_store(spark, compact).exceptAll(once).count() == 0


def test_store_keeps_earlier_batches_when_a_batch_fails(spark, odd_tables):
    raw = spark.read.parquet(f"{odd_tables}/kpi_exports.parquet")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    path = shared_dir(spark, "store-crash")
    merge.upsert_store(merge.pick_winners(merge.store_candidates(first)), path)
    winners = merge.pick_winners(merge.store_candidates(second))
    crash = F.when(F.xxhash64("actor") % 5 == 0, F.raise_error(F.lit("worker lost"))).otherwise(F.col("actor"))
    with pytest.raises(Exception, match="worker lost"):
        merge.upsert_store(winners.withColumn("actor", crash), path)
    expected = merge.merge_export_revisions(first)
    assert merge.read_store(spark, path).exceptAll(expected).count() == 0
    merge.upsert_store(winners, path)
    stored, once = merge.read_store(spark, path), merge.merge_export_revisions(raw)
    assert stored.exceptAll(once).count() == 0 and once.exceptAll(stored).count() == 0
