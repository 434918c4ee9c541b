"""Seeded k-means for every market at once, whatever its size.

1. The points of a market are summarized as cells of a grid, each with its number of points and
   their mean. The grid is as fine as a bounded number of cells allows; in a
   small market every point has a cell of its own.
2. All starts settle on the cells, inside one task for each market and k.
3. The centres of the best start take a step over all points. If they move, only points near a border
   between clusters can still change sides. Those get a finer grid, the others count as
   one cell for each cluster, and the centres settle on these cells. No round raises the cost. The
   last one moves no centre, so every point ends nearest to the mean of its own cluster.

Centres stay in a table with a row for each market; none of them pass through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import pi

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharelens.functions import cells
from sharelens.session import attach, staged

register_pickle_by_value(cells)

#: Most cells of a market, and the grids to choose from: bits of each coordinate.
CELLS = 4096
#: How many times as many cells there may be near borders, where a single start settles.
FINER = 32
GRIDS = (24, 12, 10, 8, 7, 6, 5, 4)
#: A centre that moves by less than this squared distance has not moved: it is above
#: rounding errors and below what one point does to the mean of 10 billion others.
SETTLED = 1e-24
#: How many times its last step a centre is expected to move in all.
REACH = 20


@dataclass
class KMeansFit:
    """Result of fitting every candidate k in every market.

    ``costs`` has one row per (market, k); ``labels`` the cluster of every point for
    each (market, k), numbered by size descending, ties by their smallest actor.
    """

    costs: DataFrame
    labels: DataFrame


def _places(columns: Sequence[str], steps: Column) -> list[Column]:
    """Grid coordinates. Any number has one of ``steps`` places, finest near 0."""
    return [F.floor((F.atan(c) / pi + 0.5) * steps) for c in columns]


def summarize(points: DataFrame, by: Sequence[str], columns: Sequence[str], seed: int = 0, most: int | None = None) -> DataFrame:
    """The cells of every market and k: ``(by..., k, cluster, n, h, x0, x1, ...)``, where ``x`` is the mean of ``n`` points.

    ``points`` has ``by``, ``k``, ``cluster``, ``fine``, ``actor`` and ``columns``. The points of a cluster that are not
    ``fine`` share one cell. ``h`` is a hash that draws are made from, the same however the points are partitioned.
    """
    most = most or CELLS
    coarsest = max(1, most.bit_length() // len(columns))
    grids = [g for g in GRIDS if g > coarsest]
    # No filter: it would be moved below the columns that `fine` is made from and repeat all of them.
    found = points.groupBy(*by, "k").agg(
        *[F.approx_count_distinct(F.when(F.col("fine"), F.xxhash64(*_places(columns, F.lit(2.0**g))))).alias(f"_{g}") for g in grids]
    )
    steps = F.coalesce(*[F.when(F.col(f"_{g}") <= most, 2.0**g) for g in grids], F.lit(2.0**coarsest))
    # One map a market, so that no shuffle of the points hangs on the few values of k.
    chosen = found.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("k", steps))).alias("_steps"))
    gridded = attach(points, chosen, by)
    places = [F.when(F.col("fine"), p).alias(f"_p{j}") for j, p in enumerate(_places(columns, F.col("_steps")[F.col("k")]))]
    return gridded.groupBy(*by, "k", "cluster", *places).agg(
        F.count("*").alias("n"), F.min(F.xxhash64("actor", F.lit(seed))).alias("h"), *[F.avg(c).alias(f"x{j}") for j, c in enumerate(columns)],
    ).drop(*[f"_p{j}" for j in range(len(columns))])


def _settled(summary: DataFrame, n_init: int, by: list[str], dims: int) -> DataFrame:
    """Centres that have settled on cells: one row per market, ``centres array<struct<k, cluster, x, moved>>``.

    Cells without a cluster get ``n_init`` random starts, of which the best stays; others go on from their clusters.
    """
    schema = T.StructType([*(summary.schema[c] for c in by), T.StructField("k", T.IntegerType()), T.StructField("cluster", T.IntegerType()),
                           T.StructField("x", T.ArrayType(T.DoubleType()))])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["h", "n"])
        k, weight = int(pdf["k"].iloc[0]), pdf["n"].to_numpy(np.float64)
        x = pdf[[f"x{j}" for j in range(dims)]].to_numpy(np.float64)
        if pdf["cluster"].isna().any():
            best = cells.best_centers(x, weight, pdf["h"].to_numpy(np.int64).view(np.uint64), k, n_init)
        else:
            best = cells.settle(x, weight, np.full((1, k, dims), np.inf), pdf["cluster"].to_numpy(np.int64)[:, None])[0][0]
        return pd.DataFrame({**{c: [pdf[c].iloc[0]] * k for c in by}, "k": k, "cluster": range(k), "x": list(best)})

    # The work exceeds its bytes by far, so tasks are counted out.
    tasks = 4 * summary.sparkSession.sparkContext.defaultParallelism
    fitted = summary.repartition(tasks, *by, "k").groupBy(*by, "k").applyInPandas(fit, schema)
    centre = F.struct("k", "cluster", "x", F.lit(None).cast("double").alias("moved"))
    return fitted.groupBy(*by).agg(F.collect_list(centre).alias("centres"))


def _assigned(points: DataFrame, fits: DataFrame, ks: Sequence[int], by: list[str], columns: list[str]) -> DataFrame:
    """A row for each point and k with its nearest ``cluster`` at the squared distance ``d2``.

    ``gap`` is how much further the next centre is, ``moved`` the largest step that a centre of this k has taken.
    """
    def flat(k: int) -> Column:
        own = F.array_sort(F.filter("centres", lambda c: c["k"] == k))
        return F.struct(F.lit(k).alias("k"), F.flatten(F.transform(own, lambda c: c["x"])).alias("at"), F.array_max(F.transform(own, lambda c: c["moved"])).alias("moved"))

    # Numbers in one flat array, sorted once a market: plain arithmetic on them is compiled, functions of arrays are not.
    packed = fits.select(*by, F.filter(F.array(*[flat(k) for k in ks]), lambda f: F.size(f["at"]) > 0).alias("_fits"))
    found = attach(points, packed, by).select(*by, "actor", *columns, F.explode("_fits").alias("_f")).select(*by, "actor", *columns, "_f.*")
    numbers, dims = range(max(ks)), len(columns)

    def distance(cluster: int) -> Column:
        away = [F.col(c) - F.get("at", F.lit(cluster * dims + j)) for j, c in enumerate(columns)]
        return sum((a * a for a in away), F.lit(0.0))

    def least(distances: list[Column]) -> Column:
        return F.least(*distances, F.lit(None).cast("double"))

    # A centre that a k lacks has no distance.
    found = found.select(*by, "actor", *columns, "k", "moved", *[distance(i).alias(f"_d{i}") for i in numbers])
    found = found.withColumn("d2", least([F.col(f"_d{i}") for i in numbers]))
    nearest = F.coalesce(*[F.when(F.col(f"_d{i}") == F.col("d2"), i) for i in numbers], F.lit(0))
    found = found.withColumn("cluster", nearest)
    second = least([F.when(F.col("cluster") != i, F.col(f"_d{i}")) for i in numbers])
    return found.select(*by, "actor", *columns, "k", "moved", "d2", "cluster", (F.sqrt(second) - F.sqrt("d2")).alias("gap"))


def _step(points: DataFrame, fits: DataFrame, ks: Sequence[int], by: list[str], columns: list[str]) -> DataFrame:
    """One Lloyd step over all points: the means of all clusters, numbered, with ``cost`` and how far they ``moved``."""
    clusters = _assigned(points, fits, ks, by, columns).groupBy(*by, "k", "cluster").agg(
        F.count("*").alias("n"), F.min("actor").alias("first"), F.sum("d2").alias("cost"), F.array(*[F.avg(c) for c in columns]).alias("x"),
    )
    before = F.filter("centres", lambda c: (c["k"] == F.col("k")) & (c["cluster"] == F.col("cluster")))[0]["x"]
    squares = F.zip_with("x", before, lambda new, old: (new - old) * (new - old))
    clusters = attach(clusters, fits.select(*by, "centres"), by).withColumn("moved", F.aggregate(squares, F.lit(0.0), lambda total, s: total + s))
    number = F.row_number().over(Window.partitionBy(*by, "k").orderBy(F.desc("n"), "first")) - 1
    entry = F.struct("k", number.cast("int").alias("cluster"), "x", "cost", "moved")
    return clusters.select(*by, entry.alias("entry")).groupBy(*by).agg(F.collect_list("entry").alias("centres"))


def _narrowed(points: DataFrame, fits: DataFrame, ks: Sequence[int], by: list[str], columns: list[str]) -> DataFrame:
    """Centres after they settled on fine cells near the borders of clusters."""
    near = F.coalesce(F.col("gap") <= 2 * REACH * F.sqrt("moved"), F.lit(False))
    cut = _assigned(points, fits, ks, by, columns).withColumn("fine", near)
    return _settled(summarize(cut, by, columns, most=FINER * CELLS), 1, by, len(columns))


def kmeans(points: DataFrame, ks: Sequence[int], n_init: int, seed: int, by: Sequence[str], columns: Sequence[str], spare: int = 0) -> KMeansFit:
    """Fit every k of ``ks`` in every market with ``n_init`` k-means++ starts.

    A market takes part with the ks that leave ``spare`` of its points over. ``points`` has ``by``, ``actor`` and
    ``columns`` of about unit scale, such as z-scores; rows with a null market key are left out.
    """
    by, columns = list(by), list(columns)
    points = points.select(*by, "actor", *columns)
    # Every step reads all points; what they are computed from is read once.
    points = staged(points.dropna(subset=by) if by else points)
    sizes = points.groupBy(*by).agg(F.count("*").alias("_n"))
    wanted = F.filter(F.array(*[F.lit(k) for k in ks]), lambda k: k + spare <= F.col("_n"))
    # The starts of every k draw on the same cells.
    whole = points.select("*", F.lit(0).alias("k"), F.lit(None).cast("int").alias("cluster"), F.lit(True).alias("fine"))
    summary = attach(summarize(whole, by, columns, seed).drop("k"), sizes, by).withColumn("k", F.explode(wanted))
    fits = staged(_settled(summary, n_init, by, len(columns)))
    done = []
    while True:
        steps = staged(_step(points, fits, ks, by, columns)).withColumn(
            "_moving", F.transform(F.filter("centres", lambda c: c["moved"] > SETTLED), lambda c: c["k"])
        )
        # Only the ks that still move are worth another pass over the points.
        done.append(steps.select(*by, F.filter("centres", lambda c: ~F.array_contains("_moving", c["k"])).alias("centres")))
        fits = steps.where(F.size("_moving") > 0).select(
            *by, F.filter("centres", lambda c: F.array_contains("_moving", c["k"])).alias("centres")
        )
        if fits.isEmpty():
            break
        fits = staged(_narrowed(points, fits, ks, by, columns))
    fits = staged(reduce(DataFrame.unionByName, done).groupBy(*by).agg(F.flatten(F.collect_list("centres")).alias("centres")))
    costs = fits.select(*by, F.explode("centres").alias("c")).groupBy(*by, F.col("c.k").alias("k")).agg(F.sum("c.cost").alias("cost"))
    return KMeansFit(costs, _assigned(points, fits, ks, by, columns).select(*by, "k", "actor", "cluster"))
