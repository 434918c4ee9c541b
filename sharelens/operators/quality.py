"""Data-quality summaries of a panel: counts, repeated keys, coverage.

Counts are built bottom-up in three aggregation levels (key, actor, market),
each with map-side partial aggregation, so a hot actor or a hot key is
combined inside every map task before anything is shuffled, and no level
ever collects more than the distinct quarters of a market.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.operators.features import quarter_counts
from sharelens.session import attach, join_null_safe


def qc_report(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One summary row per market (one row in all without market keys).

    - ``n_rows``: rows
    - ``n_actors``: distinct non-null actors
    - ``duplicates``: rows beyond the first for each repeated (actor, quarter);
      null actors and quarters are grouped like any value
    - ``nulls``: rows with a null value
    - ``quarters``: the distinct non-null quarter labels, sorted
    """
    by = list(by)
    keys = panel.groupBy(*by, "actor", "quarter").agg(
        F.count("*").alias("_n"), F.count_if(F.col("subscribers").isNull()).alias("_nulls")
    )
    actors = keys.groupBy(*by, "actor").agg(
        F.sum("_n").alias("_n"), F.count("*").alias("_keys"), F.sum("_nulls").alias("_nulls")
    )
    counts = actors.groupBy(*by).agg(
        F.sum("_n").alias("n_rows"),
        F.count("actor").alias("n_actors"),
        F.sum(F.col("_n") - F.col("_keys")).alias("duplicates"),
        F.sum("_nulls").alias("nulls"),
    )
    quarters = keys.groupBy(*by).agg(F.sort_array(F.collect_set("quarter")).alias("quarters"))
    if by:
        out = join_null_safe(counts, quarters, by)
    else:
        out = attach(counts, quarters, ())
    return out.select(*by, "n_rows", "n_actors", "duplicates", "nulls", "quarters")


def actor_coverage(panel: DataFrame, by: Sequence[str] = (), allow_excess: bool = True) -> DataFrame:
    """Observations per actor and its coverage class.

    ``full`` when the row count equals the market's number of distinct
    quarters, ``partial`` below it, and ``excess`` above it (possible only
    with repeated keys). Rows are counted, not distinct quarters.
    """
    by = list(by)
    counts = panel.groupBy(*by, "actor").agg(F.count("*").alias("observations"))
    n, q = F.col("observations"), F.col("n_quarters")
    status = F.when(n == q, "full").when(n < q, "partial")
    status = status.otherwise("excess" if allow_excess else "partial")
    return attach(counts, quarter_counts(panel, by), by).select(
        *by, "actor", "observations", status.alias("status")
    )


def duplicate_keys(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every (market, actor, quarter) that occurs in two or more rows.

    ``n_values`` counts the distinct values among those rows, which tells a
    harmless repeated delivery (1) from a conflict (2 or more).
    """
    return (
        rows.groupBy(*by, "actor", "quarter")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("subscribers").alias("n_values"))
        .where(F.col("n_rows") >= 2)
    )


QC_REPORT_SQL = """
SELECT (SELECT COUNT(*) FROM actor_panel) AS n_rows,
       (SELECT COUNT(DISTINCT actor) FROM actor_panel) AS n_actors,
       (SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM actor_panel GROUP BY actor, quarter))
         AS duplicates,
       (SELECT COUNT(*) FROM actor_panel WHERE subscribers IS NULL) AS nulls,
       (SELECT LIST(DISTINCT quarter ORDER BY quarter) FROM actor_panel WHERE quarter IS NOT NULL)
         AS quarters
"""

ACTOR_COVERAGE_SQL = """
SELECT actor, COUNT(*) AS observations,
       CASE WHEN COUNT(*) = (SELECT COUNT(DISTINCT quarter) FROM actor_panel) THEN 'full'
            WHEN COUNT(*) < (SELECT COUNT(DISTINCT quarter) FROM actor_panel) THEN 'partial'
            ELSE 'excess' END AS status
FROM actor_panel GROUP BY actor
"""
