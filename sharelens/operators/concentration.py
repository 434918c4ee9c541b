"""Market concentration: shares, ranks, HHI and top-N concentration ratios.

Quarters are few and actors many, so nothing here sorts a whole quarter in one
task. HHI is a plain aggregate of partial sums. Concentration ratios need only
the N largest rows per quarter: a ``row_number() <= N`` filter becomes a
``WindowGroupLimit`` that keeps N rows per quarter in every map task before the
shuffle. Only the full ranking of ``market_shares`` orders every row, and it
uses the range-sliced index of :mod:`sharelens.operators.ordering`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions import ratio
from sharelens.operators.ordering import sequence


def size_order():
    """Largest value first, ties by the smaller actor label (byte order)."""
    return (F.col("subscribers").desc(), F.col("actor").asc())


def _quarter_totals(panel: DataFrame, by: Sequence[str]) -> DataFrame:
    return panel.groupBy(*by, "quarter").agg(F.sum("subscribers").alias("_total"))


def _share(total: str = "_total"):
    # A share is only defined against a positive market total.
    return F.when(F.col(total) > 0, ratio("subscribers", total))


def market_shares(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each row's share of its quarter's total and its size rank in the quarter.

    Rank 1 is the largest value; ties go to the smaller actor label, so ranks
    run 1..n without gaps.
    """
    rows = panel.select(*by, "actor", "quarter", "subscribers")
    ranked = sequence(rows, [*by, "quarter"], size_order(), position="rank", totals=["subscribers"])
    return ranked.select(*by, "actor", "quarter", "subscribers", _share("total_subscribers").alias("share"), "rank")


def _top_rows(panel: DataFrame, by: Sequence[str], n: int) -> DataFrame:
    w = Window.partitionBy(*by, "quarter").orderBy(*size_order())
    return panel.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def quarter_leaders(panel: DataFrame, by: Sequence[str] = (), top: int = 8) -> DataFrame:
    """The ``top`` largest actors of every quarter with their share of the quarter."""
    leaders = _top_rows(panel, by, top)
    return leaders.join(_quarter_totals(panel, by), [*by, "quarter"], "inner").select(
        *by, "quarter", "rank", "actor", "subscribers", _share().alias("share")
    )


def quarter_sums(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per market and quarter: total, sum of squares (as doubles) and row count.

    One aggregate feeds HHI, the concentration ratios and market growth, so
    the panel is read once for all of them.
    """
    v = F.col("subscribers").cast("double")
    return panel.groupBy(*by, "quarter").agg(
        F.sum("subscribers").alias("_total"),
        F.sum(v * v).alias("_squares"),
        F.count("*").alias("_rows"),
    )


def _hhi(total: str = "_total", squares: str = "_squares"):
    t = F.col(total).cast("double")
    return F.when(F.col(total) > 0, F.lit(1e4) * F.col(squares) / (t * t))


def hhi(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Herfindahl-Hirschman index per quarter, ``10000 * sum(share^2)``.

    Values are squared as doubles, so counts above 3 billion cannot overflow.
    Null when the quarter total is not positive.
    """
    return quarter_sums(panel, by).select(*by, "quarter", _hhi().alias("hhi"))


def _top_sums(panel: DataFrame, by: Sequence[str], top_n: Sequence[int]) -> DataFrame:
    leaders = _top_rows(panel, by, max(top_n))
    return leaders.groupBy(*by, "quarter").agg(
        *[F.sum(F.when(F.col("rank") <= n, F.col("subscribers"))).alias(f"_top{n}") for n in top_n]
    )


def _ratio_cols(top_n: Sequence[int]):
    return [F.when(F.col("_total") > 0, ratio(f"_top{n}", "_total")).alias(f"cr{n}") for n in top_n]


def concentration_ratios(
    panel: DataFrame, by: Sequence[str] = (), top_n: Sequence[int] = (4, 8)
) -> DataFrame:
    """Combined share of the N largest rows per quarter, one ``crN`` column per N.

    Ties at the cut cannot change the value. With at most N rows crN is 1;
    null when the quarter total is not positive.
    """
    top_n = sorted(set(int(n) for n in top_n))
    joined = quarter_sums(panel, by).join(_top_sums(panel, by, top_n), [*by, "quarter"], "inner")
    return joined.select(*by, "quarter", *_ratio_cols(top_n))


def concentration(panel: DataFrame, by: Sequence[str] = (), top_n: Sequence[int] = (4, 8)) -> DataFrame:
    """HHI with the top-N concentration ratios (CR4 and CR8 by default) per quarter."""
    return concentration_table(quarter_sums(panel, by), panel, by, top_n)


def concentration_table(
    sums: DataFrame, panel: DataFrame, by: Sequence[str] = (), top_n: Sequence[int] = (4, 8)
) -> DataFrame:
    """HHI and ratios from precomputed :func:`quarter_sums` and the panel's largest rows."""
    top_n = sorted(set(int(n) for n in top_n))
    joined = sums.join(_top_sums(panel, by, top_n), [*by, "quarter"], "inner")
    return joined.select(*by, "quarter", _hhi().alias("hhi"), *_ratio_cols(top_n))


MARKET_SHARES_SQL = """
SELECT actor, quarter, subscribers,
       CASE WHEN SUM(subscribers) OVER (PARTITION BY quarter) > 0
            THEN subscribers / (SUM(subscribers) OVER (PARTITION BY quarter))::DOUBLE END AS share,
       CAST(ROW_NUMBER() OVER (PARTITION BY quarter ORDER BY subscribers DESC, actor) AS INTEGER)
         AS rank
FROM actor_panel
"""

QUARTER_LEADERS_SQL = f"""
SELECT quarter, rank, actor, subscribers, share FROM ({MARKET_SHARES_SQL}) WHERE rank <= 8
"""

HHI_SQL = """
SELECT quarter,
       CASE WHEN SUM(subscribers) > 0
            THEN 10000 * SUM(subscribers::DOUBLE * subscribers::DOUBLE)
                 / (SUM(subscribers)::DOUBLE * SUM(subscribers)::DOUBLE) END AS hhi
FROM actor_panel GROUP BY quarter
"""


def _ratios_sql(top_n: Sequence[int]) -> str:
    cols = ",\n       ".join(
        f"CASE WHEN SUM(subscribers) > 0 THEN SUM(CASE WHEN rn <= {n} THEN subscribers END)::DOUBLE"
        f" / SUM(subscribers)::DOUBLE END AS cr{n}"
        for n in top_n
    )
    return f"""
SELECT quarter,
       {cols}
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY quarter ORDER BY subscribers DESC, actor) AS rn
      FROM actor_panel)
GROUP BY quarter
"""


CONCENTRATION_SQL = f"""
SELECT h.quarter, h.hhi, r.cr4, r.cr8
FROM ({HHI_SQL}) h JOIN ({_ratios_sql((4, 8))}) r ON h.quarter = r.quarter
"""

CONCENTRATION_TOP_N_SQL = _ratios_sql((1, 20, 100))
