"""Market size and growth per quarter.

The panel is reduced to one row per market and quarter before any window, so
the lag windows below see a few dozen rows per market however many actors
report. Lags are positional: "previous" is the previous quarter label present
in the market, even when a whole quarter is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions import growth_rate


def market_totals(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total value and number of rows (active actors) per market and quarter.

    ``active_actors`` counts rows, so zero values and repeated keys count too.
    """
    return panel.groupBy(*by, "quarter").agg(
        F.sum("subscribers").alias("total_subscribers"),
        F.count("*").alias("active_actors"),
    )


def market_summary(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Market totals with quarter-over-quarter and year-over-year growth.

    Growth against a missing row or a zero total is null.
    """
    return growth_table(market_totals(panel, by), by)


def growth_table(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Growth columns for a table of per-quarter ``total_subscribers`` and ``active_actors``."""
    w = Window.partitionBy(*by).orderBy("quarter")
    total = F.col("total_subscribers")
    return totals.select(
        *by,
        "quarter",
        "total_subscribers",
        "active_actors",
        growth_rate(total, F.lag(total, 1).over(w)).alias("qoq_growth"),
        growth_rate(total, F.lag(total, 4).over(w)).alias("yoy_growth"),
    )


def momentum(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Market summary plus ``qoq_acceleration``, the change in quarterly growth.

    Negative acceleration means growth is slowing; the first two quarters of a
    market have none.
    """
    summary = market_summary(panel, by)
    w = Window.partitionBy(*by).orderBy("quarter")
    qoq = F.col("qoq_growth")
    return summary.withColumn("qoq_acceleration", qoq - F.lag(qoq, 1).over(w))


def steepest_deceleration(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The quarter whose year-over-year growth fell most against the quarter before.

    Returns, per market, the smallest ``yoy_change`` even if it is positive,
    with that quarter's ``yoy_growth`` (the rate, not the drop); the earliest
    quarter wins a tie. A market without two consecutive year-over-year rates
    (fewer than six quarters) returns nothing.
    """
    summary = market_summary(panel, by)
    w = Window.partitionBy(*by).orderBy("quarter")
    yoy = F.col("yoy_growth")
    changes = summary.select(
        *by, "quarter", "yoy_growth", (yoy - F.lag(yoy, 1).over(w)).alias("yoy_change")
    ).where(F.col("yoy_change").isNotNull())
    pick = Window.partitionBy(*by).orderBy(F.col("yoy_change").asc(), F.col("quarter").asc())
    return (
        changes.withColumn("_rank", F.row_number().over(pick))
        .where(F.col("_rank") == 1)
        .select(*by, "quarter", "yoy_growth", "yoy_change")
    )


def market_bridge(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Why the total changed from the quarter before: gains, losses, entrants, leavers.

    The quarter before is the market's previous one in the panel, even across
    a calendar gap; an actor back after a gap is an entrant. Each actor's
    neighbouring rows tell whether it stayed, so the panel needs one shuffle
    on its actors; the rest works on one row per market and quarter.
    """
    by = list(by)
    v = F.col("subscribers")
    order = Window.partitionBy(*by).orderBy("quarter")
    quarters = panel.select(*by, "quarter").distinct().withColumn("_pos", F.row_number().over(order))
    own = Window.partitionBy(*by, "actor").orderBy("_pos")
    stayed = F.lag("_pos").over(own).eqNullSafe(F.col("_pos") - 1)
    stays = F.lead("_pos").over(own).eqNullSafe(F.col("_pos") + 1)
    rows = panel.join(quarters, [*by, "quarter"]).select(
        *by, "quarter", "subscribers", stayed.alias("stayed"), stays.alias("stays"), (v - F.lag(v).over(own)).alias("d")
    )
    stayed, stays, d = F.col("stayed"), F.col("stays"), F.col("d")

    def total(condition, value):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0).cast("long"))

    sums = rows.groupBy(*by, "quarter").agg(
        F.sum(v).alias("closing"),
        total(stayed & (d > 0), d).alias("gains"),
        total(stayed & (d <= 0), d).alias("losses"),
        total(~stayed, v).alias("entrants"),
        F.count_if(~stayed).alias("n_entrants"),
        total(~stays, -v).alias("_leaving"),
        F.count_if(~stays).alias("_n_leaving"),
    )
    bridge = sums.select(
        *by, "quarter", F.lag("closing").over(order).alias("opening"), "gains", "losses", "entrants",
        F.lag("_leaving").over(order).alias("leavers"), "closing", "n_entrants",
        F.lag("_n_leaving").over(order).alias("n_leavers"),
    )
    return bridge.where(F.col("opening").isNotNull())


def market_overview(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Market summary with the steepest-deceleration quarter flagged, for charts."""
    summary = market_summary(panel, by)
    flagged = steepest_deceleration(panel, by).select(
        *by, "quarter", F.lit(True).alias("_flag")
    )
    return summary.join(flagged, [*by, "quarter"], "left").select(
        *by,
        "quarter",
        "total_subscribers",
        "active_actors",
        "qoq_growth",
        "yoy_growth",
        F.coalesce(F.col("_flag"), F.lit(False)).alias("is_steepest_deceleration"),
    )


MARKET_TOTALS_SQL = """
SELECT quarter,
       CAST(SUM(subscribers) AS BIGINT) AS total_subscribers,
       COUNT(*) AS active_actors
FROM actor_panel
GROUP BY quarter
"""

MARKET_SUMMARY_SQL = """
WITH t AS (
  SELECT quarter, CAST(SUM(subscribers) AS BIGINT) AS total_subscribers, COUNT(*) AS active_actors
  FROM actor_panel GROUP BY quarter
)
SELECT quarter, total_subscribers, active_actors,
       total_subscribers / NULLIF(LAG(total_subscribers, 1) OVER (ORDER BY quarter), 0)::DOUBLE - 1
         AS qoq_growth,
       total_subscribers / NULLIF(LAG(total_subscribers, 4) OVER (ORDER BY quarter), 0)::DOUBLE - 1
         AS yoy_growth
FROM t
"""

MOMENTUM_SQL = f"""
WITH s AS ({MARKET_SUMMARY_SQL})
SELECT *, qoq_growth - LAG(qoq_growth) OVER (ORDER BY quarter) AS qoq_acceleration
FROM s
"""

STEEPEST_DECELERATION_SQL = f"""
WITH s AS ({MARKET_SUMMARY_SQL}),
c AS (
  SELECT quarter, yoy_growth, yoy_growth - LAG(yoy_growth) OVER (ORDER BY quarter) AS yoy_change
  FROM s
)
SELECT quarter, yoy_growth, yoy_change FROM c
WHERE yoy_change IS NOT NULL
ORDER BY yoy_change, quarter
LIMIT 1
"""

MARKET_OVERVIEW_SQL = f"""
WITH s AS ({MARKET_SUMMARY_SQL}),
d AS ({STEEPEST_DECELERATION_SQL})
SELECT s.*, (d.quarter IS NOT NULL) AS is_steepest_deceleration
FROM s LEFT JOIN d ON s.quarter = d.quarter
"""
