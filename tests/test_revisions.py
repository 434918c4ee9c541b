"""Market figures kept current by a stream of deliveries equal a plain replay, file by file."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from sharelens.session import shared_dir
from sharelens.streaming import revisions

SCHEMA = (
    "export_file string, exported_at timestamp_ntz, sheet_row long, Actor_label string, Country_label string, "
    "Kpi_label_corporate string, Fact_date timestamp_ntz, Kpi_value double, arrived_at timestamp_ntz"
)


def made_up_deliveries(n_files: int = 24):
    """Files of random rows with restatements, repeated rows, nulls, one huge value and unknown arrivals."""
    rng, files = random.Random(3), []
    for i in range(n_files):
        exported = datetime(2022, 1, 1) + timedelta(days=i)
        arrived = None if i % 9 == 5 else exported + timedelta(days=rng.choice([1, 1, 2, 12]))
        rows = [
            (f"f{i:02d}", exported, r, rng.choice(["A", "B", "C", None]), rng.choice(["IT", "FR"]), "Subs",
             datetime(2021, rng.choice([1, 3, 6]), 28), rng.choice([0.0, -1.0, 5.0, 5.9, 70.0, 3e9, None]), arrived)
            for r in range(2, 8)
        ]
        files.append(rows + rows[:1])
    return sorted(files, key=lambda f: (f[0][8] is None, f[0][8] or f[0][1], f[0][0]))


def replayed(files):
    """The log by definition: apply each file whole, then compare and sum every quarter anew."""
    panel, log, count = {}, [], {}
    for rows in files:
        before = {k: w[-1] for k, w in panel.items()}
        for file, exported, row, actor, country, kpi, date, value, _ in rows:
            if actor is None or value is None:
                continue
            key = (country, kpi, f"{date.year}Q{(date.month + 2) // 3}", actor)
            panel[key] = max(panel.get(key, ()), (exported, date, file, row, int(value)))
        after = {k: w[-1] for k, w in panel.items()}
        for quarter in sorted({k[:3] for k in after if before.get(k) != after[k]}):
            values = [v for k, v in after.items() if k[:3] == quarter]
            total = sum(values)
            count[quarter] = count.get(quarter, 0) + 1
            hhi = 1e4 * sum(v * v for v in values) / total**2 if total > 0 else None
            log.append((*quarter, count[quarter], rows[0][0], rows[0][8], total, len(values), hhi))
    return log


@pytest.mark.parametrize("batches", [1, 4])
def test_log_equals_a_replay_whatever_the_batches(spark, batches):
    files = made_up_deliveries()
    base = shared_dir(spark, "test-revisions")
    for b in range(batches):
        part = files[b * len(files) // batches : (b + 1) * len(files) // batches]
        spark.createDataFrame([r for f in part for r in f], SCHEMA).write.mode("append").parquet(f"{base}/inbox")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{base}/inbox")
        revisions.start_market_revisions(stream, f"{base}/out", f"{base}/progress").awaitTermination()
    expected = sorted(replayed(files), key=lambda r: r[:4])
    got = sorted((tuple(r) for r in revisions.read_revisions(spark, f"{base}/out").collect()), key=lambda r: r[:4])
    assert [r[:8] for r in got] == [r[:8] for r in expected]
    assert [r[8] for r in got] == [pytest.approx(r[8]) for r in expected]
    last = {r[:3]: r[3:4] + r[6:8] for r in expected}
    assert {tuple(r)[:3]: tuple(r)[3:6] for r in revisions.read_figures(spark, f"{base}/out").collect()} == last


def test_a_batch_that_failed_half_way_repeats_nothing(spark, monkeypatch):
    files = made_up_deliveries(8)
    base = shared_dir(spark, "test-revisions")
    pick, calls = revisions.pick_winners, []

    def failing(rows):
        calls.append(rows)
        if len(calls) == 4:
            raise RuntimeError("lost while the winners of the second batch are written")
        return pick(rows)

    monkeypatch.setattr(revisions, "pick_winners", failing)
    for part in (files[:4], files[4:], []):
        if part:
            spark.createDataFrame([r for f in part for r in f], SCHEMA).write.mode("append").parquet(f"{base}/inbox")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{base}/inbox")
        query = revisions.start_market_revisions(stream, f"{base}/out", f"{base}/progress")
        if part == files[4:]:
            with pytest.raises(Exception, match="lost while"):
                query.awaitTermination()
        else:
            query.awaitTermination()
    got = sorted(tuple(r)[:8] for r in revisions.read_revisions(spark, f"{base}/out").drop("hhi").collect())
    assert [r[:5] for r in got] == sorted(r[:5] for r in replayed(files))
