"""Two-period attribution: who gained or lost, in units and in share.

The cohort is the actors with a row in both the start and the end quarter;
entrants and leavers are dropped. Ledgers close on the cohort's change, not
the market's.

Decliners are not capped (half of a large cohort may decline), so ledger
positions and running levels come from the range-sliced index in
:mod:`sharelens.operators.ordering`; the top gainers and the share leaders
are a ``WindowGroupLimit`` top-k. Per-market statistics are tiny (one row
per market) and are attached by :func:`sharelens.session.attach`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions import ratio
from sharelens.operators.ordering import sequence
from sharelens.session import attach

RESIDUAL = "Others"


def require_periods(panel: DataFrame, *periods: str) -> None:
    """Fail with a clear error if any of ``periods`` has no row in the panel."""
    for p in periods:
        if panel.where(F.col("quarter") == p).isEmpty():
            raise ValueError(f"Period {p} is absent from the panel.")


def period_cohort(
    panel: DataFrame, start: str = "2021Q4", end: str = "2022Q4", by: Sequence[str] = ()
) -> DataFrame:
    """Start and end values side by side for actors present in both quarters.

    Without market keys an absent period is an error raised at once. A key
    repeated in either quarter fails the job when it runs: the guard sits in
    the filter that every cohort row passes, so the optimizer cannot drop it.
    With market keys, markets lacking either quarter simply contribute nothing.
    """
    if start == end:
        raise ValueError("start and end must be different quarters")
    by = list(by)
    if not by:
        require_periods(panel, start, end)
    q, v = F.col("quarter"), F.col("subscribers")
    pairs = panel.where(q.isin(start, end)).groupBy(*by, "actor").agg(
        F.count_if(q == start).alias("_n_start"),
        F.count_if(q == end).alias("_n_end"),
        F.max(F.when(q == start, v)).alias("start_value"),
        F.max(F.when(q == end, v)).alias("end_value"),
    )
    repeated = (F.col("_n_start") > 1) | (F.col("_n_end") > 1)
    message = F.concat(
        F.lit(f"Repeated (actor, quarter) key in {start} or {end} for actor "),
        F.coalesce(F.col("actor"), F.lit("<null>")),
    )
    keep = F.when(repeated, F.raise_error(message).cast("boolean")).otherwise(
        (F.col("_n_start") > 0) & (F.col("_n_end") > 0)
    )
    return pairs.where(keep).select(*by, "actor", "start_value", "end_value")


def _markets_with_both(panel: DataFrame, start: str, end: str, by: Sequence[str]) -> DataFrame:
    q = F.col("quarter")
    return (
        panel.where(q.isin(start, end))
        .groupBy(*by)
        .agg(F.count_if(q == start).alias("_s"), F.count_if(q == end).alias("_e"))
        .where((F.col("_s") > 0) & (F.col("_e") > 0))
        .select(*by)
    )


def net_adds_ledger(
    panel: DataFrame,
    start: str = "2021Q4",
    end: str = "2022Q4",
    top: int = 12,
    by: Sequence[str] = (),
) -> DataFrame:
    """The net-adds ledger with the running level before and after each row.

    Rows in position order: the ``top`` gainers by net adds descending, then
    every decliner, also descending (the worst is last), ties by actor; then
    one residual row ``Others`` (``is_residual``) that closes the ledger on the
    cohort's total change. Unchanged actors are never listed.
    """
    if top < 0:
        raise ValueError("top must not be negative")
    by = list(by)
    # Gainers, decliners and every per-market total read the cohort: write it
    # once (one row per surviving actor) instead of rescanning the panel.
    cohort = (
        period_cohort(panel, start, end, by)
        .select(*by, "actor", (F.col("end_value") - F.col("start_value")).alias("net_adds"))
        .checkpoint(eager=True)
    )
    delta = F.col("net_adds")
    order = (delta.desc(), F.col("actor").asc())

    gain_rank = Window.partitionBy(*by).orderBy(*order)
    gainers = (
        cohort.where(delta > 0)
        .withColumn("position", F.row_number().over(gain_rank))
        .where(F.col("position") <= top)
    )
    upto = Window.partitionBy(*by).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    gainers = gainers.withColumn("level_after", F.sum(delta).over(upto))

    markets = _markets_with_both(panel, start, end, by)
    cohort_stats = cohort.groupBy(*by).agg(F.sum(delta).alias("_change"))
    gain_stats = gainers.groupBy(*by).agg(
        F.count("*").alias("_n_gain"), F.sum(delta).alias("_gain")
    )
    decliners = cohort.where(delta < 0)
    decline_stats = decliners.groupBy(*by).agg(
        F.count("*").alias("_n_decline"), F.sum(delta).alias("_decline")
    )
    stats = markets
    for part in (cohort_stats, gain_stats, decline_stats):
        stats = stats.join(part, by, "left") if by else _one_row_merge(stats, part)
    stats = stats.select(
        *by,
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("_change", "_n_gain", "_gain", "_n_decline", "_decline")],
    )

    ranked = sequence(decliners, by, order, running=["net_adds"])
    decline_rows = attach(ranked, stats.select(*by, "_n_gain", "_gain"), by).select(
        *by,
        (F.col("_n_gain") + F.col("position")).cast("int").alias("position"),
        "actor",
        "net_adds",
        (F.col("_gain") + F.col("running_net_adds")).alias("level_after"),
    )
    gain_rows = gainers.select(
        *by, F.col("position").cast("int").alias("position"), "actor", "net_adds", "level_after"
    )
    listed = F.col("_gain") + F.col("_decline")
    residual = stats.select(
        *by,
        (F.col("_n_gain") + F.col("_n_decline") + 1).cast("int").alias("position"),
        F.lit(RESIDUAL).alias("actor"),
        (F.col("_change") - listed).alias("net_adds"),
        F.col("_change").alias("level_after"),
        F.lit(True).alias("is_residual"),
    )
    rows = gain_rows.unionByName(decline_rows).withColumn("is_residual", F.lit(False))
    return rows.unionByName(residual).select(
        *by,
        "position",
        "actor",
        "net_adds",
        "is_residual",
        (F.col("level_after") - F.col("net_adds")).alias("level_before"),
        "level_after",
    )


def _one_row_merge(left: DataFrame, right: DataFrame) -> DataFrame:
    # Both sides hold exactly one row (global aggregates), so the right side's
    # columns are attached as one scalar subquery.
    return attach(left, right, ())


def net_adds(
    panel: DataFrame,
    start: str = "2021Q4",
    end: str = "2022Q4",
    top: int = 12,
    by: Sequence[str] = (),
) -> DataFrame:
    """Who gained and lost between two quarters; see :func:`net_adds_ledger`."""
    ledger = net_adds_ledger(panel, start, end, top, by)
    return ledger.select(*by, "position", "actor", "net_adds", "is_residual")


def net_adds_waterfall(
    panel: DataFrame,
    start: str = "2021Q4",
    end: str = "2022Q4",
    top: int = 12,
    by: Sequence[str] = (),
) -> DataFrame:
    """Running level before and after each ledger row, for a waterfall chart.

    Every bar is relative, the residual included; the level starts at 0 and
    ends at the cohort's total change. Every row is returned.
    """
    return net_adds_ledger(panel, start, end, top, by)


def extreme_movers(
    panel: DataFrame,
    start: str = "2021Q4",
    end: str = "2022Q4",
    top: int = 12,
    by: Sequence[str] = (),
) -> DataFrame:
    """The largest gain and the largest loss among the listed ledger rows.

    ``loss`` is the smallest net adds even when that is a gain. Ties go to the
    smaller actor. Nothing is returned when only the residual row exists.
    """
    if top < 0:
        raise ValueError("top must not be negative")
    # The listed rows without their ledger positions, which would order every decliner.
    delta = F.col("net_adds")
    cohort = (
        period_cohort(panel, start, end, by)
        .select(*by, "actor", (F.col("end_value") - F.col("start_value")).alias("net_adds"))
        .checkpoint(eager=True)
    )
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(delta.desc(), F.col("actor").asc()))
    gainers = cohort.where(delta > 0).withColumn("_rank", rank).where(F.col("_rank") <= top).drop("_rank")
    rows = gainers.unionByName(cohort.where(delta < 0))
    item = F.struct("actor", "net_adds")
    best = rows.groupBy(*by).agg(
        F.min_by(item, F.struct((-F.col("net_adds")).alias("k"), F.col("actor"))).alias("gain"),
        F.min_by(item, F.struct(F.col("net_adds").alias("k"), F.col("actor"))).alias("loss"),
    )
    picked = best.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit("gain").alias("kind"), F.col("gain").alias("row")),
                F.struct(F.lit("loss").alias("kind"), F.col("loss").alias("row")),
            )
        ).alias("m"),
    )
    return picked.where(F.col("m.row").isNotNull()).select(
        *by,
        F.col("m.kind").alias("kind"),
        F.col("m.row.actor").alias("actor"),
        F.col("m.row.net_adds").alias("net_adds"),
    )


def share_shift(
    panel: DataFrame,
    start: str = "2021Q4",
    end: str = "2022Q4",
    top: int = 12,
    by: Sequence[str] = (),
) -> DataFrame:
    """Cohort share at start and end, and its change, for the ``top`` largest at the end.

    Shares divide by the cohort's totals (null when a total is 0), so they
    differ from market shares. The residual row ``Others`` sums everyone not
    listed (zeros when nobody is left), so each share column sums to 1.
    """
    if top < 0:
        raise ValueError("top must not be negative")
    by = list(by)
    cohort = period_cohort(panel, start, end, by).checkpoint(eager=True)
    totals = cohort.groupBy(*by).agg(
        F.sum("start_value").alias("_total_start"),
        F.sum("end_value").alias("_total_end"),
        F.count("*").alias("_n"),
    )
    shares = attach(cohort, totals, by).select(
        *by,
        "actor",
        "start_value",
        "end_value",
        ratio("start_value", "_total_start").alias("share_start"),
        ratio("end_value", "_total_end").alias("share_end"),
    )
    w = Window.partitionBy(*by).orderBy(F.col("share_end").desc_nulls_last(), F.col("actor").asc())
    listed = shares.withColumn("position", F.row_number().over(w)).where(F.col("position") <= top)
    listed_sums = listed.groupBy(*by).agg(
        F.count("*").alias("_n_listed"),
        F.sum("start_value").alias("_listed_start"),
        F.sum("end_value").alias("_listed_end"),
    )
    markets = _markets_with_both(panel, start, end, by)
    if by:
        stats = markets.join(totals, by, "left").join(listed_sums, by, "left")
    else:
        stats = attach(attach(markets, totals, ()), listed_sums, ())
    n_listed = F.coalesce(F.col("_n_listed"), F.lit(0))
    rest = F.coalesce(F.col("_n"), F.lit(0)) - n_listed

    def rest_share(total: str, listed_sum: str):
        remaining = F.col(total) - F.coalesce(F.col(listed_sum), F.lit(0))
        return F.when(rest > 0, ratio(remaining, total)).otherwise(F.lit(0.0))

    residual = stats.select(
        *by,
        (n_listed + 1).cast("int").alias("position"),
        F.lit(RESIDUAL).alias("actor"),
        rest_share("_total_start", "_listed_start").alias("share_start"),
        rest_share("_total_end", "_listed_end").alias("share_end"),
        F.lit(True).alias("is_residual"),
    )
    rows = listed.select(
        *by,
        F.col("position").cast("int").alias("position"),
        "actor",
        "share_start",
        "share_end",
        F.lit(False).alias("is_residual"),
    )
    return rows.unionByName(residual).select(
        *by,
        "position",
        "actor",
        "share_start",
        "share_end",
        (F.col("share_end") - F.col("share_start")).alias("share_delta"),
        "is_residual",
    )


def share_tiles(
    panel: DataFrame,
    start: str = "2021Q4",
    end: str = "2022Q4",
    top: int = 12,
    by: Sequence[str] = (),
) -> DataFrame:
    """Treemap table: listed actors sized by end share and coloured by share change."""
    return share_shift(panel, start, end, top, by).where(~F.col("is_residual")).select(
        *by, "actor", "share_end", "share_delta"
    )


PERIOD_COHORT_SQL = """
SELECT actor,
       MAX(CASE WHEN quarter = '2021Q4' THEN subscribers END) AS start_value,
       MAX(CASE WHEN quarter = '2022Q4' THEN subscribers END) AS end_value
FROM actor_panel
WHERE quarter IN ('2021Q4', '2022Q4')
GROUP BY actor
HAVING COUNT(*) FILTER (WHERE quarter = '2021Q4') > 0
   AND COUNT(*) FILTER (WHERE quarter = '2022Q4') > 0
"""

NET_ADDS_WATERFALL_SQL = f"""
WITH c AS (SELECT actor, end_value - start_value AS net_adds FROM ({PERIOD_COHORT_SQL})),
g AS (SELECT actor, net_adds, ROW_NUMBER() OVER (ORDER BY net_adds DESC, actor) AS rn
      FROM c WHERE net_adds > 0),
listed AS (
  SELECT actor, net_adds, rn AS pos FROM g WHERE rn <= 12
  UNION ALL
  SELECT actor, net_adds,
         (SELECT COUNT(*) FROM g WHERE rn <= 12)
           + ROW_NUMBER() OVER (ORDER BY net_adds DESC, actor) AS pos
  FROM c WHERE net_adds < 0
),
ledger AS (
  SELECT pos, actor, net_adds, FALSE AS is_residual FROM listed
  UNION ALL
  SELECT (SELECT COUNT(*) FROM listed) + 1, 'Others',
         (SELECT COALESCE(SUM(net_adds), 0) FROM c) - (SELECT COALESCE(SUM(net_adds), 0) FROM listed),
         TRUE
)
SELECT CAST(pos AS INTEGER) AS position, actor, CAST(net_adds AS BIGINT) AS net_adds, is_residual,
       CAST(COALESCE(SUM(net_adds) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS BIGINT) AS level_before,
       CAST(SUM(net_adds) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS level_after
FROM ledger
"""

NET_ADDS_SQL = f"""
SELECT position, actor, net_adds, is_residual FROM ({NET_ADDS_WATERFALL_SQL})
"""

EXTREME_MOVERS_SQL = f"""
WITH l AS (SELECT actor, net_adds FROM ({NET_ADDS_SQL}) WHERE NOT is_residual)
SELECT * FROM (SELECT 'gain' AS kind, actor, net_adds FROM l ORDER BY net_adds DESC, actor LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'loss' AS kind, actor, net_adds FROM l ORDER BY net_adds ASC, actor LIMIT 1)
"""

SHARE_SHIFT_SQL = f"""
WITH c AS ({PERIOD_COHORT_SQL}),
t AS (SELECT SUM(start_value) AS ts, SUM(end_value) AS te, COUNT(*) AS n FROM c),
s AS (
  SELECT actor, start_value, end_value,
         start_value / NULLIF(t.ts, 0)::DOUBLE AS share_start,
         end_value / NULLIF(t.te, 0)::DOUBLE AS share_end
  FROM c, t
),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY share_end DESC NULLS LAST, actor) AS pos FROM s),
top AS (SELECT * FROM r WHERE pos <= 12),
agg AS (SELECT COUNT(*) AS nl, COALESCE(SUM(start_value), 0) AS ls, COALESCE(SUM(end_value), 0) AS le
        FROM top)
SELECT CAST(pos AS INTEGER) AS position, actor, share_start, share_end,
       share_end - share_start AS share_delta, FALSE AS is_residual
FROM top
UNION ALL
SELECT CAST(agg.nl + 1 AS INTEGER), 'Others',
       CASE WHEN t.n > agg.nl THEN (t.ts - agg.ls) / NULLIF(t.ts, 0)::DOUBLE ELSE 0.0 END,
       CASE WHEN t.n > agg.nl THEN (t.te - agg.le) / NULLIF(t.te, 0)::DOUBLE ELSE 0.0 END,
       (CASE WHEN t.n > agg.nl THEN (t.te - agg.le) / NULLIF(t.te, 0)::DOUBLE ELSE 0.0 END)
       - (CASE WHEN t.n > agg.nl THEN (t.ts - agg.ls) / NULLIF(t.ts, 0)::DOUBLE ELSE 0.0 END),
       TRUE
FROM agg, t
"""

SHARE_TILES_SQL = f"""
SELECT actor, share_end, share_delta FROM ({SHARE_SHIFT_SQL}) WHERE NOT is_residual
"""
