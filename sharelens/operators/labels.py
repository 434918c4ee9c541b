"""One spelling per name: merging label variants of the export deliveries.

Exports write one actor as ``Nimbus``, ``NIMBUS`` or ``Nimbus`` with a trailing
space. Two labels of a column name the same thing when they are equal after
trimming, collapsing inner white space and lower-casing. The most frequent
spelling then stands for all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.operators.merge import STORE_KEY, store_candidates
from sharelens.session import staged

LABELS = ("country", "kpi", "actor")


@dataclass
class HarmonizedPanel:
    """The store under the chosen spellings, and every label that was replaced."""

    panel: DataFrame
    replaced: DataFrame


def name_of(label: str):
    """The name behind a spelling: trimmed, single spaces, lower case; accents stay."""
    return F.lower(F.trim(F.regexp_replace(label, r"(?U)\s+", " ")))


def _spellings(counts: DataFrame, column: str) -> DataFrame:
    labels = counts.groupBy(F.col(column).alias("label")).agg(F.sum("n").alias("n")).withColumn("name", name_of("label"))
    best = labels.groupBy("name").agg(F.min(F.struct((-F.col("n")).alias("n"), "label")).alias("b"))
    return labels.join(best, "name").select("label", F.col("b.label").alias("spelling"))


def harmonize_panel(raw: DataFrame) -> HarmonizedPanel:
    """The panel store of the export rows with the spellings of each name merged.

    Spellings are counted over all complete rows, a row loaded twice once;
    ties go to the smallest label. Rows are first reduced to one winner per
    delivered key, so labels are replaced on the small table.
    """
    row = F.struct("exported_at", "fact_date", "export_file", "sheet_row", "subscribers")
    # Copies of a row share its key: dealt by key, rows are moved once for both steps.
    delivered = staged(
        store_candidates(raw)
        .repartition(*STORE_KEY)
        .distinct()
        .groupBy(*STORE_KEY)
        .agg(F.max(row).alias("w"), F.count("*").alias("n"))
    )
    renamed, replaced = delivered.withColumn("_actor", F.col("actor")), None
    for column in LABELS:
        # Few labels change. Written down, their size is known, and the panel need not be shuffled to meet them.
        changed = staged(_spellings(delivered, column).where("label <> spelling").select("label", "spelling"))
        renamed = renamed.join(
            changed.withColumnsRenamed({"label": column, "spelling": "_new"}), column, "left"
        ).withColumn(column, F.coalesce("_new", column)).drop("_new")
        listed = changed.select(F.lit(column).alias("column"), "label", "spelling")
        replaced = listed if replaced is None else replaced.unionByName(listed)
    panel = renamed.groupBy(*STORE_KEY).agg(
        F.max("w").alias("w"), F.size(F.collect_set("_actor")).alias("spellings")
    )
    return HarmonizedPanel(
        panel.select(
            *STORE_KEY,
            F.col("w.subscribers").alias("subscribers"),
            F.col("w.export_file").alias("export_file"),
            "spellings",
        ),
        replaced,
    )


def _spelling_sql(column: str) -> str:
    return f"""{column}_s AS (
  SELECT {column}, FIRST_VALUE({column}) OVER (PARTITION BY lower(trim(regexp_replace({column}, '\\s+', ' ', 'g')))
                                               ORDER BY COUNT(*) DESC, {column}) AS spelling
  FROM c GROUP BY {column})"""


HARMONIZE_PANEL_SQL = f"""
WITH c AS (
  SELECT DISTINCT Country_label AS country, Kpi_label_corporate AS kpi, Actor_label AS actor,
         CAST(year(Fact_date) AS VARCHAR) || 'Q' || CAST(quarter(Fact_date) AS VARCHAR) AS quarter,
         CAST(trunc(Kpi_value) AS BIGINT) AS subscribers, Fact_date, export_file, exported_at, sheet_row
  FROM kpi_exports
  WHERE Actor_label IS NOT NULL AND Country_label IS NOT NULL AND Kpi_label_corporate IS NOT NULL
    AND Fact_date IS NOT NULL AND Kpi_value IS NOT NULL AND NOT isnan(Kpi_value)
), {", ".join(_spelling_sql(c) for c in LABELS)},
r AS (
  SELECT country_s.spelling AS country, kpi_s.spelling AS kpi, actor_s.spelling AS actor, quarter,
         subscribers, export_file, c.actor AS delivered,
         ROW_NUMBER() OVER (PARTITION BY country_s.spelling, kpi_s.spelling, actor_s.spelling, quarter
           ORDER BY exported_at DESC, Fact_date DESC, export_file DESC, sheet_row DESC) AS rn
  FROM c JOIN country_s USING (country) JOIN kpi_s USING (kpi) JOIN actor_s USING (actor)
)
SELECT country, kpi, actor, quarter, MAX(subscribers) FILTER (WHERE rn = 1) AS subscribers,
       MAX(export_file) FILTER (WHERE rn = 1) AS export_file, COUNT(DISTINCT delivered)::INTEGER AS spellings
FROM r GROUP BY country, kpi, actor, quarter
"""
