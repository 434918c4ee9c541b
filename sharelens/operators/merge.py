"""Merging overlapping export deliveries into a panel store.

Deliveries overlap: the same (country, kpi, actor, quarter) arrives in several
files, later files restate values, and monthly series put several dates in one
quarter. The store keeps one row per key, the winner under a total order:
latest ``exported_at``, then latest ``Fact_date``, then greatest
``export_file``, then greatest ``sheet_row``. Choosing the maximum of that
order is associative, commutative and idempotent, so

- one ``groupBy`` with a struct ``max`` merges everything, with map-side
  partial aggregation taming hot keys (the global actor reports monthly in
  every market);
- merging batch by batch, in any order and with any batch replayed, gives the
  same store as merging everything at once (see :func:`upsert_store`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.functions import quarter_label, truncated_count
from sharelens.sources.exports import REQUIRED_COLUMNS, require_columns

STORE_KEY = ("country", "kpi", "actor", "quarter")
STORE_COLUMNS = (*STORE_KEY, "subscribers", "fact_date", "export_file", "exported_at")


def _incomplete():
    cols = [F.col(c).isNull() for c in REQUIRED_COLUMNS] + [F.isnan(F.col("Kpi_value"))]
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rows left out of the store: a null business column or a NaN value."""
    return raw.where(_incomplete())


def store_candidates(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Complete rows in store columns, each still carrying its ranking fields and the columns ``keep``."""
    require_columns(raw, ("export_file", "exported_at", "sheet_row", *REQUIRED_COLUMNS))
    return raw.where(~_incomplete()).select(
        F.col("Country_label").alias("country"),
        F.col("Kpi_label_corporate").alias("kpi"),
        F.col("Actor_label").alias("actor"),
        quarter_label("Fact_date").alias("quarter"),
        truncated_count("Kpi_value").alias("subscribers"),
        F.col("Fact_date").alias("fact_date"),
        "export_file",
        "exported_at",
        "sheet_row",
        *keep,
    )


def pick_winners(candidates: DataFrame) -> DataFrame:
    """One row per store key: the maximum under the revision order."""
    winner = F.max(
        F.struct(
            "exported_at", "fact_date", "export_file", "sheet_row", "subscribers"
        )
    ).alias("w")
    return candidates.groupBy(*STORE_KEY).agg(winner).select(
        *STORE_KEY,
        F.col("w.subscribers").alias("subscribers"),
        F.col("w.fact_date").alias("fact_date"),
        F.col("w.export_file").alias("export_file"),
        F.col("w.exported_at").alias("exported_at"),
        F.col("w.sheet_row").alias("sheet_row"),
    )


def merge_export_revisions(raw: DataFrame) -> DataFrame:
    """The panel store: one value per (country, kpi, actor, quarter), latest delivery winning.

    Values are truncated toward zero; zero and negative values are kept.
    """
    return pick_winners(store_candidates(raw)).select(*STORE_COLUMNS)


def merged_panel(raw: DataFrame) -> DataFrame:
    """The store as a panel with market keys: country, kpi, actor, quarter, subscribers."""
    return merge_export_revisions(raw).select(*STORE_KEY, "subscribers")


def upsert_store(winners: DataFrame, path: str) -> None:
    """Add a batch's per-key winners to the store at ``path``.

    The store is a log: a batch appends its own winners and no file is ever
    rewritten or removed, so a crash cannot lose rows of earlier batches, and
    a small batch costs no more than its own size. A batch that failed half
    way or is applied again only repeats rows that :func:`read_store` merges.
    """
    winners.select(*STORE_COLUMNS, "sheet_row").write.mode("append").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's rows, one per key: the winner among all applied batches."""
    return pick_winners(spark.read.parquet(path)).select(*STORE_COLUMNS)


def compact_store(spark: SparkSession, path: str, target: str) -> None:
    """Write the store at ``path`` to the new folder ``target`` with one row per key.

    Later batches go to ``target``; the old folder stays for readers that
    still use it.
    """
    pick_winners(spark.read.parquet(path)).write.mode("errorifexists").parquet(target)


def save_export_revisions(raw: DataFrame, store_dir: str) -> None:
    """Upsert export rows into ``<store_dir>/store`` and add the rows left out to ``<store_dir>/quarantine``."""
    out = store_dir.rstrip("/")
    quarantined_rows(raw).write.mode("append").parquet(f"{out}/quarantine")
    upsert_store(pick_winners(store_candidates(raw)), f"{out}/store")


def store_changes(raw: DataFrame, arrivals: DataFrame, cutoff: str) -> DataFrame:
    """What the deliveries from ``cutoff`` on changed in the store of the earlier ones.

    ``arrivals`` gives ``arrived_at`` per ``export_file``; a file it lacks
    arrived late. One row per key whose winning row is new (``new``) or
    another than before (``restated``, even with an equal value). Both stores
    come from one aggregate: the old winner is the maximum over early files.
    """
    early = (
        arrivals.where(F.col("arrived_at") < F.lit(cutoff).cast("timestamp_ntz"))
        .select("export_file", F.lit(True).alias("_early"))
        .distinct()
    )
    row = F.struct("exported_at", "fact_date", "export_file", "sheet_row", "subscribers")
    winners = (
        store_candidates(raw)
        .join(early, "export_file", "left")
        .groupBy(*STORE_KEY)
        .agg(F.max(row).alias("new"), F.max(F.when(F.col("_early"), row)).alias("old"))
    )
    return winners.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        *STORE_KEY,
        F.when(F.col("old").isNull(), "new").otherwise("restated").alias("change"),
        F.col("old.subscribers").alias("old_subscribers"),
        F.col("new.subscribers").alias("new_subscribers"),
        F.col("old.export_file").alias("old_export_file"),
        F.col("new.export_file").alias("new_export_file"),
    )


MERGE_EXPORT_REVISIONS_SQL = """
WITH c AS (
  SELECT Country_label AS country, Kpi_label_corporate AS kpi, Actor_label AS actor,
         CAST(year(Fact_date) AS VARCHAR) || 'Q' || CAST(quarter(Fact_date) AS VARCHAR) AS quarter,
         CAST(trunc(Kpi_value) AS BIGINT) AS subscribers, Fact_date AS fact_date,
         export_file, exported_at, sheet_row
  FROM kpi_exports
  WHERE Actor_label IS NOT NULL AND Country_label IS NOT NULL AND Kpi_label_corporate IS NOT NULL
    AND Fact_date IS NOT NULL AND Kpi_value IS NOT NULL AND NOT isnan(Kpi_value)
), r AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY country, kpi, actor, quarter
    ORDER BY exported_at DESC, fact_date DESC, export_file DESC, sheet_row DESC) AS rn
  FROM c
)
SELECT country, kpi, actor, quarter, subscribers, fact_date, export_file, exported_at
FROM r WHERE rn = 1
"""


def _winners_sql(rows: str) -> str:
    return (
        "SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY country, kpi, actor, quarter "
        "ORDER BY exported_at DESC, fact_date DESC, export_file DESC, sheet_row DESC) AS rn "
        f"FROM {rows}) WHERE rn = 1"
    )


_CANDIDATES_SQL = MERGE_EXPORT_REVISIONS_SQL[: MERGE_EXPORT_REVISIONS_SQL.index(", r AS (")]

STORE_CHANGES_SQL = f"""
{_CANDIDATES_SQL},
e AS (SELECT * FROM c WHERE export_file IN
      (SELECT export_file FROM export_arrivals WHERE arrived_at < TIMESTAMP '2023-01-01')),
o AS ({_winners_sql("e")}),
n AS ({_winners_sql("c")})
SELECT n.country, n.kpi, n.actor, n.quarter, CASE WHEN o.actor IS NULL THEN 'new' ELSE 'restated' END AS change,
       o.subscribers AS old_subscribers, n.subscribers AS new_subscribers,
       o.export_file AS old_export_file, n.export_file AS new_export_file
FROM n LEFT JOIN o USING (country, kpi, actor, quarter)
WHERE o.actor IS NULL OR o.export_file <> n.export_file OR o.sheet_row <> n.sheet_row
"""
