"""Stacked KPI export rows: validation, quarantine and loading into panel rows.

An export delivery is a file of rows with the five business columns
``Actor_label, Country_label, Kpi_label_corporate, Fact_date, Kpi_value`` plus
the file's own ``export_file``, ``exported_at`` and ``sheet_row``. Parquet
and CSV deliveries are read with Spark's built-in readers
(:func:`read_exports`); everything after that is column expressions and
aggregates, so filters and projections reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.functions import quarter_label, truncated_count

REQUIRED_COLUMNS = ("Actor_label", "Country_label", "Kpi_label_corporate", "Fact_date", "Kpi_value")
DELIVERY_COLUMNS = ("export_file", "exported_at", "sheet_row")
MARKET = ("country", "kpi")


def read_exports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read stacked export rows from Parquet (default) or CSV files with a header."""
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    return spark.read.format(fmt).load(path)


def missing_columns(columns: Sequence[str], required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    """The required names absent from ``columns``, sorted; matched exactly."""
    present = set(columns)
    return sorted(c for c in required if c not in present)


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or fail listing the missing required columns, sorted."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")
    return df


def _missing_value(c: str = "Kpi_value"):
    v = F.col(c)
    return v.isNull() | F.isnan(v)


def _missing_key():
    return F.col("Actor_label").isNull() | F.col("Fact_date").isNull()


def reject_null_values(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, missing values, missing keys and whether it is accepted.

    A file with any missing ``Kpi_value`` (null or NaN), ``Actor_label`` or
    ``Fact_date`` is rejected whole, as such a delivery is unusable.
    """
    require_columns(raw, ("export_file", *REQUIRED_COLUMNS))
    per_file = raw.groupBy("export_file").agg(
        F.count("*").alias("n_rows"),
        F.count_if(_missing_value()).alias("null_values"),
        F.count_if(_missing_key()).alias("null_keys"),
    )
    return per_file.withColumn(
        "accepted", (F.col("null_values") == 0) & (F.col("null_keys") == 0)
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """The quarantine list of :func:`reject_null_values`: rejected files with their counts."""
    return files.where(~F.col("accepted"))


def count_missing_values(df: DataFrame, column: str = "Kpi_value") -> int:
    """Number of rows whose ``column`` is null or NaN."""
    return df.select(F.count_if(_missing_value(column)).alias("n")).first()["n"]


def assert_no_missing_values(df: DataFrame, column: str = "Kpi_value") -> DataFrame:
    """Return ``df``, or fail with the number of rows missing ``column``."""
    n = count_missing_values(df, column)
    if n:
        raise ValueError(f"{n} rows with missing {column}")
    return df


def load_panel(raw: DataFrame) -> DataFrame:
    """Panel rows of the accepted export files, one per input row, nothing summed.

    Repeated rows and monthly dates are kept, so (country, kpi, actor,
    quarter) may repeat. The value is truncated toward zero. An accepted file
    has no missing value unless the input changed under the job; the job then
    fails with their number instead of loading a wrong panel.
    """
    require_columns(raw, ("export_file", "sheet_row", *REQUIRED_COLUMNS))
    accepted = reject_null_values(raw).where(F.col("accepted")).select("export_file").checkpoint(eager=True)
    rows = assert_no_missing_values(raw.join(accepted, "export_file", "left_semi"))
    return rows.select(
        "export_file",
        "sheet_row",
        F.col("Country_label").alias("country"),
        F.col("Kpi_label_corporate").alias("kpi"),
        F.col("Actor_label").alias("actor"),
        quarter_label("Fact_date").alias("quarter"),
        truncated_count("Kpi_value").alias("subscribers"),
    )


def raw_market_rows(raw: DataFrame) -> DataFrame:
    """Raw rows in panel column names, before any check: for quality summaries."""
    return raw.select(
        F.col("Country_label").alias("country"),
        F.col("Kpi_label_corporate").alias("kpi"),
        F.col("Actor_label").alias("actor"),
        quarter_label("Fact_date").alias("quarter"),
        F.col("Kpi_value").alias("subscribers"),
    )


REJECT_NULL_VALUES_SQL = """
SELECT export_file, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE Kpi_value IS NULL OR isnan(Kpi_value)) AS null_values,
       COUNT(*) FILTER (WHERE Actor_label IS NULL OR Fact_date IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE Kpi_value IS NULL OR isnan(Kpi_value)) = 0
         AND COUNT(*) FILTER (WHERE Actor_label IS NULL OR Fact_date IS NULL) = 0 AS accepted
FROM kpi_exports GROUP BY export_file
"""

LOAD_PANEL_SQL = f"""
SELECT export_file, sheet_row, Country_label AS country, Kpi_label_corporate AS kpi,
       Actor_label AS actor,
       CAST(year(Fact_date) AS VARCHAR) || 'Q' || CAST(quarter(Fact_date) AS VARCHAR) AS quarter,
       CAST(trunc(Kpi_value) AS BIGINT) AS subscribers
FROM kpi_exports
WHERE export_file IN (SELECT export_file FROM ({REJECT_NULL_VALUES_SQL}) WHERE accepted)
"""

DUPLICATE_KEYS_SQL = f"""
SELECT country, kpi, actor, quarter, COUNT(*) AS n_rows, COUNT(DISTINCT subscribers) AS n_values
FROM ({LOAD_PANEL_SQL})
GROUP BY country, kpi, actor, quarter
HAVING COUNT(*) >= 2
"""

QC_BY_MARKET_SQL = """
WITH r AS (
  SELECT Country_label AS country, Kpi_label_corporate AS kpi, Actor_label AS actor,
         CAST(year(Fact_date) AS VARCHAR) || 'Q' || CAST(quarter(Fact_date) AS VARCHAR) AS quarter,
         Kpi_value
  FROM kpi_exports
), k AS (
  SELECT country, kpi, actor, quarter, COUNT(*) AS n FROM r GROUP BY ALL
)
SELECT m.country, m.kpi, m.n_rows, m.n_actors, d.duplicates, m.nulls, m.quarters
FROM (
  SELECT country, kpi, COUNT(*) AS n_rows, COUNT(DISTINCT actor) AS n_actors,
         COUNT(*) FILTER (WHERE Kpi_value IS NULL) AS nulls,
         COALESCE(LIST(DISTINCT quarter ORDER BY quarter) FILTER (WHERE quarter IS NOT NULL), [])
           AS quarters
  FROM r GROUP BY country, kpi
) m
JOIN (SELECT country, kpi, SUM(n - 1) AS duplicates FROM k GROUP BY country, kpi) d
  ON m.country IS NOT DISTINCT FROM d.country AND m.kpi IS NOT DISTINCT FROM d.kpi
"""
