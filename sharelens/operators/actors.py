"""How actors come and go in a market, which values break their series, and which mergers would matter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.functions import ratio
from sharelens.operators.concentration import quarter_sums

#: Log2 of the hashes a sketch keeps: up to 65,536 actors are counted exactly, beyond that with a standard
#: error of 0.4% of the actors of both quarters together.
SKETCH_SIZE = 16


def actor_spells(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each longest run of neighbouring market quarters in which an actor has a row.

    ``began`` is ``initial`` in the market's first quarter, else ``entry`` for
    the actor's first spell and ``return`` for later ones. ``ended`` is
    ``current`` in the market's last quarter, else ``pause`` if another spell
    follows and ``exit`` if none does. A quarter that the whole market lacks
    interrupts nothing. (actor, quarter) must not repeat in a market.
    """
    by = list(by)
    market = Window.partitionBy(*by)
    quarters = panel.select(*by, "quarter").distinct().select(
        *by, "quarter", F.row_number().over(market.orderBy("quarter")).alias("_at"), F.count("*").over(market).alias("_all")
    )
    own = Window.partitionBy(*by, "actor")
    # Within a run the quarter's number and the row's number grow together, so their difference names the run.
    run = F.col("_at") - F.row_number().over(own.orderBy("_at"))
    spells = panel.join(quarters, [*by, "quarter"]).withColumn("_run", run).groupBy(*by, "actor", "_run").agg(
        F.min("quarter").alias("from_quarter"),
        F.max("quarter").alias("to_quarter"),
        F.count("*").cast("int").alias("n_quarters"),
        F.min_by("subscribers", "_at").alias("first_value"),
        F.max_by("subscribers", "_at").alias("last_value"),
        F.min("_at").alias("_first"),
        (F.max("_at") == F.max("_all")).alias("_current"),
    )
    spell = F.row_number().over(own.orderBy("_run"))
    follows = F.lead("_run").over(own.orderBy("_run")).isNotNull()
    return spells.select(
        *by, "actor", spell.alias("spell"), "from_quarter", "to_quarter", "n_quarters",
        F.when(F.col("_first") == 1, "initial").when(spell == 1, "entry").otherwise("return").alias("began"),
        F.when(F.col("_current"), "current").when(follows, "pause").otherwise("exit").alias("ended"),
        "first_value", "last_value",
    )


def actor_sketches(panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One summary per market and quarter: its number of actors and a theta sketch of them.

    Store it once; :func:`actor_retention` then compares any two quarters
    without the panel. (actor, quarter) must not repeat in a market.
    """
    # Sketches pass over empty strings, so they take a hash of the label.
    return panel.groupBy(*by, "quarter").agg(
        F.count("*").alias("n_actors"), F.theta_sketch_agg(F.xxhash64("actor"), SKETCH_SIZE).alias("sketch")
    )


def actor_retention(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """How many actors each two quarters of a market share, from :func:`actor_sketches`."""
    by = list(by)
    names = {"quarter": "quarter_{}", "n_actors": "n_{}", "sketch": "_{}"}
    start, end = (sketches.withColumnsRenamed({k: v.format(side) for k, v in names.items()}) for side in ("from", "to"))
    if by:
        pairs = start.join(end, by).where("quarter_from < quarter_to")
    else:
        pairs = start.join(end, F.col("quarter_from") < F.col("quarter_to"))
    estimate = F.theta_sketch_estimate(F.theta_intersection("_from", "_to"))
    common = F.least(estimate, "n_from", "n_to").cast("long")
    return pairs.withColumn("n_common", common).select(
        *by, "quarter_from", "quarter_to", "n_from", "n_to", "n_common", ratio("n_common", "n_from").alias("retained")
    )


def suspect_values(panel: DataFrame, by: Sequence[str] = (), factor: int = 10) -> DataFrame:
    """Values that break their own series: ``dropout``, ``spike`` or ``dip``.

    A value is judged against the nearest positive ones before and after it; a
    row that lacks either is not. ``dropout`` is 0 or less, ``spike`` at least
    ``factor`` times the larger neighbour, ``dip`` at most the ``factor``-th
    part of the smaller. ``market_effect`` is what the mean of both neighbours
    would add to the quarter's total, relative to it.
    """
    by = list(by)
    value, previous, following = F.col("subscribers"), F.col("previous"), F.col("next")
    own = Window.partitionBy(*by, "actor").orderBy("quarter")
    positive = F.when(value > 0, value)
    judged = panel.select(
        *by, "actor", "quarter", "subscribers",
        F.last(positive, ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, -1)).alias("previous"),
        F.first(positive, ignorenulls=True).over(own.rowsBetween(1, Window.unboundedFollowing)).alias("next"),
    ).where(previous.isNotNull() & following.isNotNull())

    def times(column):
        return column.cast("decimal(38,0)") * factor

    kind = (
        F.when(value <= 0, "dropout")
        .when(value >= times(F.greatest(previous, following)), "spike")
        .when(times(value) <= F.least(previous, following), "dip")
    )
    totals = panel.groupBy(*by, "quarter").agg(F.sum("subscribers").alias("_total"))
    expected = (previous.cast("double") + following.cast("double")) / 2
    return judged.withColumn("kind", kind).where("kind IS NOT NULL").join(totals, [*by, "quarter"]).select(
        *by, "actor", "quarter", "subscribers", "kind", "previous", "next", expected.alias("expected"),
        F.when(F.col("_total") > 0, ratio(expected - value, "_total")).alias("market_effect"),
    )


def merger_screen(panel: DataFrame, quarter: str, by: Sequence[str] = (), rise: float = 200, level: float = 2500) -> DataFrame:
    """Pairs of actors whose merger would raise the HHI by more than ``rise`` and leave it above ``level``.

    A merger adds 20,000 times the product of both shares. So only actors whose
    share, times the market's largest, reaches that product can take part; with
    the default ``rise`` these are at most 100 a market unless values are
    negative. Only they are paired. Markets whose total is not positive are left out.
    """
    by = list(by)
    rows = panel.where(F.col("quarter") == quarter)
    sums = quarter_sums(rows, by).where("_total > 0").withColumn("hhi_before", 1e4 * ratio("_squares", F.col("_total").cast("double") ** 2))
    largest = rows.groupBy(*by, "quarter").agg(F.max(F.abs("subscribers")).alias("_largest"))
    markets = sums.join(largest, [*by, "quarter"])
    share = ratio("subscribers", "_total")
    able = F.abs(share) * ratio("_largest", "_total") * 2e4 > rise
    shares = rows.join(markets, [*by, "quarter"]).where(able).select(*by, "quarter", "actor", share.alias("share"), "hhi_before")
    a = shares.withColumnsRenamed({"actor": "actor_a", "share": "share_a"})
    b = shares.drop("hhi_before").withColumnsRenamed({"actor": "actor_b", "share": "share_b"})
    gain = F.col("share_a") * F.col("share_b") * 2e4
    after = F.col("hhi_before") + gain
    return a.join(b, [*by, "quarter"]).where((F.col("actor_a") < F.col("actor_b")) & (gain > rise) & (after > level)).select(
        *by, "actor_a", "actor_b", "share_a", "share_b", "hhi_before", after.alias("hhi_after"), gain.alias("hhi_rise")
    )
