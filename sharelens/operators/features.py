"""Per-actor features for segmentation: coverage, growth, clipping, z-scores.

Everything is one ``groupBy`` on (market, actor) with conditional aggregates
for the few quarters needed, instead of a pivot to a wide panel. The
per-market statistics (quarter count, means and deviations) hold one row per
market.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions import clip, growth_rate, ratio
from sharelens.operators.attribution import period_cohort
from sharelens.session import attach

FEATURES = ("log_size", "growth_prior", "growth_recent", "deceleration")
GROWTH_BOUNDS = (-1.0, 2.0)


def quarter_counts(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number of distinct quarters per market (one row without market keys)."""
    return panel.groupBy(*by).agg(F.count_distinct("quarter").alias("n_quarters"))


def balanced_panel(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows of the actors whose row count equals the market's number of quarters."""
    by = list(by)
    counts = panel.groupBy(*by, "actor").agg(F.count("*").alias("_rows"))
    full = attach(counts, quarter_counts(panel, by), by).where(
        F.col("_rows") == F.col("n_quarters")
    )
    return panel.join(full.select(*by, "actor"), [*by, "actor"], "left_semi")


def winsorize(
    panel: DataFrame,
    start: str = "2021Q4",
    end: str = "2022Q4",
    bounds: tuple[float, float] = GROWTH_BOUNDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Growth between two quarters per cohort actor, clipped to fixed bounds.

    Actors with an undefined growth (zero base) are dropped before clipping;
    ``clipped`` tells whether the bound changed the value.
    """
    cohort = period_cohort(panel, start, end, by)
    raw = cohort.select(*by, "actor", growth_rate("end_value", "start_value").alias("raw_growth"))
    kept = raw.where(_finite("raw_growth"))
    growth = clip("raw_growth", *bounds)
    return kept.select(
        *by, "actor", "raw_growth", growth.alias("growth"), (growth != F.col("raw_growth")).alias("clipped")
    )


def clip_columns(
    df: DataFrame, columns: Sequence[str], bounds: tuple[float, float] = GROWTH_BOUNDS
) -> DataFrame:
    """Drop rows with a missing or non-finite value in ``columns``, then clip them to ``bounds``.

    The order matters: clipping first would turn a missing value into the
    lower bound and NaN into the upper bound.
    """
    kept = df
    for c in columns:
        kept = kept.where(_finite(c))
    return kept.select(*[clip(c, *bounds).alias(c) if c in columns else c for c in df.columns])


def _finite(c: str):
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(float("inf")))


def actor_features(
    panel: DataFrame,
    first: str = "2021Q1",
    mid: str = "2021Q4",
    last: str = "2022Q4",
    bounds: tuple[float, float] = GROWTH_BOUNDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Size and growth features per fully observed actor.

    - ``log_size = log10(v[last] + 1)``
    - ``growth_prior = v[mid] / v[first] - 1``
    - ``growth_recent = v[last] / v[mid] - 1``
    - actors with a missing or undefined growth (zero base) are dropped, then
      both growths are clipped to ``bounds``
    - ``deceleration = growth_recent - growth_prior``, after clipping

    Fully observed means a row count equal to the market's number of distinct
    quarters. The job fails if such an actor repeats a quarter.
    """
    by = list(by)
    q, v = F.col("quarter"), F.col("subscribers")
    per_actor = panel.groupBy(*by, "actor").agg(
        F.count("*").alias("_rows"),
        F.size(F.collect_set("quarter")).alias("_distinct"),
        F.max(F.when(q == first, v)).alias("_first"),
        F.max(F.when(q == mid, v)).alias("_mid"),
        F.max(F.when(q == last, v)).alias("_last"),
    )
    full = F.col("_rows") == F.col("n_quarters")
    repeated = full & (F.col("_distinct") < F.col("_rows"))
    message = F.concat(
        F.lit("Repeated (actor, quarter) key for fully observed actor "),
        F.coalesce(F.col("actor"), F.lit("<null>")),
    )
    guarded = attach(per_actor, quarter_counts(panel, by), by).where(
        F.when(repeated, F.raise_error(message).cast("boolean")).otherwise(full)
    )
    raw = guarded.select(
        *by,
        "actor",
        F.log10(F.col("_last").cast("double") + F.lit(1.0)).alias("log_size"),
        growth_rate("_mid", "_first").alias("_prior"),
        growth_rate("_last", "_mid").alias("_recent"),
    ).where(_finite("log_size") & _finite("_prior") & _finite("_recent"))
    prior, recent = clip("_prior", *bounds), clip("_recent", *bounds)
    return raw.select(
        *by,
        "actor",
        "log_size",
        prior.alias("growth_prior"),
        recent.alias("growth_recent"),
        (recent - prior).alias("deceleration"),
    )


def standardize(
    features: DataFrame, by: Sequence[str] = (), columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Z-score each feature within its market with the population deviation.

    A constant feature gets z = 0.
    """
    by = list(by)
    stats = features.groupBy(*by).agg(
        *[F.avg(c).alias(f"_mean_{c}") for c in columns],
        *[F.stddev_pop(c).alias(f"_sd_{c}") for c in columns],
    )
    joined = attach(features, stats, by)
    return joined.select(
        *by,
        "actor",
        *[
            F.when(F.col(f"_sd_{c}") == 0, F.lit(0.0))
            .otherwise(ratio(F.col(c) - F.col(f"_mean_{c}"), f"_sd_{c}"))
            .alias(f"z_{c}")
            for c in columns
        ],
    )


BALANCED_PANEL_SQL = """
SELECT actor, quarter, subscribers FROM actor_panel
WHERE actor IN (
  SELECT actor FROM actor_panel GROUP BY actor
  HAVING COUNT(*) = (SELECT COUNT(DISTINCT quarter) FROM actor_panel)
)
"""

WINSORIZE_SQL = """
WITH c AS (
  SELECT actor,
         MAX(CASE WHEN quarter = '2021Q4' THEN subscribers END) AS s,
         MAX(CASE WHEN quarter = '2022Q4' THEN subscribers END) AS e
  FROM actor_panel WHERE quarter IN ('2021Q4', '2022Q4') GROUP BY actor
  HAVING COUNT(*) FILTER (WHERE quarter = '2021Q4') > 0
     AND COUNT(*) FILTER (WHERE quarter = '2022Q4') > 0
), g AS (SELECT actor, e / NULLIF(s, 0)::DOUBLE - 1 AS raw_growth FROM c)
SELECT actor, raw_growth, LEAST(GREATEST(raw_growth, -1.0), 2.0) AS growth,
       LEAST(GREATEST(raw_growth, -1.0), 2.0) <> raw_growth AS clipped
FROM g WHERE raw_growth IS NOT NULL
"""

ACTOR_FEATURES_SQL = """
WITH a AS (
  SELECT actor, COUNT(*) AS n,
         MAX(CASE WHEN quarter = '2021Q1' THEN subscribers END) AS f,
         MAX(CASE WHEN quarter = '2021Q4' THEN subscribers END) AS m,
         MAX(CASE WHEN quarter = '2022Q4' THEN subscribers END) AS l
  FROM actor_panel GROUP BY actor
  HAVING COUNT(*) = (SELECT COUNT(DISTINCT quarter) FROM actor_panel)
), g AS (
  SELECT actor, log10(l + 1) AS log_size,
         m / NULLIF(f, 0)::DOUBLE - 1 AS gp, l / NULLIF(m, 0)::DOUBLE - 1 AS gr
  FROM a
)
SELECT actor, log_size,
       LEAST(GREATEST(gp, -1.0), 2.0) AS growth_prior,
       LEAST(GREATEST(gr, -1.0), 2.0) AS growth_recent,
       LEAST(GREATEST(gr, -1.0), 2.0) - LEAST(GREATEST(gp, -1.0), 2.0) AS deceleration
FROM g WHERE gp IS NOT NULL AND gr IS NOT NULL
"""

STANDARDIZE_SQL = f"""
WITH f AS ({ACTOR_FEATURES_SQL}),
s AS (
  SELECT AVG(log_size) AS m1, STDDEV_POP(log_size) AS s1,
         AVG(growth_prior) AS m2, STDDEV_POP(growth_prior) AS s2,
         AVG(growth_recent) AS m3, STDDEV_POP(growth_recent) AS s3,
         AVG(deceleration) AS m4, STDDEV_POP(deceleration) AS s4
  FROM f
)
SELECT actor,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (log_size - m1) / s1 END AS z_log_size,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (growth_prior - m2) / s2 END AS z_growth_prior,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (growth_recent - m3) / s3 END AS z_growth_recent,
       CASE WHEN s4 = 0 THEN 0.0 ELSE (deceleration - m4) / s4 END AS z_deceleration
FROM f, s
"""
