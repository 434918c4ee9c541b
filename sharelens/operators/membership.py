"""How firmly points belong to their clusters, and which cluster new points belong to.

Silhouettes within a bound
    The points of each cluster are summarized as cells of a grid, each with its number of points, their
    mean and their variance. For a point at distance ``d`` from the mean of a cell with variance ``v``, the mean
    distance to the points of the cell lies between ``d`` and ``sqrt(d^2 + v)``. Summed over all cells, this
    encloses the silhouette of the point. Points whose bounds are too far apart are scored again on
    finer cells, in the end on the points themselves. The cells a point needs depend on the
    precision, not on the number of points, so the work grows in proportion to them.

Stored segmentations
    A segmentation is kept as one row for each market, with the scale of its features and the centres of its
    segments. Features of any later period can be scored with it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharelens.functions import geometry
from sharelens.operators.features import FEATURES
from sharelens.operators.segments import Z_COLUMNS
from sharelens.session import attach, staged

register_pickle_by_value(geometry)

#: Cells of a cluster in the first round; each later round may have ``FINER`` times as many.
CELLS, FINER = 2048, 8
#: Grids to choose from, as cells to a unit of length. A cluster takes the finest that its number of cells allows.
GRIDS = tuple(2.0**g for g in (12, 8, 6, 5, 4, 3, 2, 1, 0, -1))
#: Points, and cells, that are compared at once.
BLOCK = 4096


def _summary(points: DataFrame, by: list[str], columns: list[str], most: int) -> DataFrame:
    """Cells ``(by..., cluster, columns, n, spread)`` of every cluster: mean, number and variance of their points."""
    def places(steps: Column) -> list[Column]:
        return [F.floor(F.col(c) * steps) for c in columns]

    counted = points.groupBy(*by, "cluster").agg(
        F.approx_count_distinct(F.xxhash64(*columns)).alias("_all"),
        *[F.approx_count_distinct(F.xxhash64(*places(F.lit(g)))).alias(f"_{i}") for i, g in enumerate(GRIDS)],
    )
    fitting = F.coalesce(*[F.when(F.col(f"_{i}") <= most, g) for i, g in enumerate(GRIDS)], F.lit(GRIDS[-1]))
    # No grid: every point is a cell of its own.
    steps = F.when(F.col("_all") > most, fitting)
    # One map a market, so that no shuffle of the points hangs on the few cluster numbers.
    chosen = counted.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("cluster", steps))).alias("_steps"))
    own = F.col("_steps")[F.col("cluster")]
    cell = [F.coalesce(p.cast("double"), F.col(c)).alias(f"_p{j}") for j, (c, p) in enumerate(zip(columns, places(own), strict=True))]
    return attach(points, chosen, by).groupBy(*by, "cluster", *cell).agg(
        *[F.avg(c).alias(c) for c in columns], F.count("*").alias("n"), sum((F.var_pop(c) for c in columns), F.lit(0.0)).alias("spread"),
    ).drop(*[f"_p{j}" for j in range(len(columns))])


def _distance_sums(queries: DataFrame, cells: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """Bounds of the summed distance from each point to each cluster: ``(by..., actor, cluster, other, low, high)``."""
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    counts = attach(blocks(queries, "_qs"), blocks(cells, "_cs"), by)
    counts = staged(counts)

    def dealt(rows: DataFrame, own: str, across: str, names: tuple[str, str]) -> DataFrame:
        block = F.pmod(F.xxhash64(*columns, "actor"), F.col(own)).cast("int")
        return attach(rows, counts, by).withColumn(names[0], block).withColumn(names[1], F.explode(F.sequence(F.lit(0), F.col(across) - 1)))

    fields = [*by, "_q", "_c", "actor", "cluster", *columns, "n", "spread"]
    both = dealt(queries.withColumns({"n": F.lit(None).cast("long"), "spread": F.lit(None).cast("double")}), "_qs", "_cs", ("_q", "_c")).select(*fields).unionByName(
        dealt(cells.withColumn("actor", F.lit(None).cast("string")), "_cs", "_qs", ("_c", "_q")).select(*fields)
    )
    schema = T.StructType([*(queries.schema[c] for c in [*by, "actor", "cluster"]), T.StructField("other", T.IntegerType()),
                           T.StructField("low", T.DoubleType()), T.StructField("high", T.DoubleType())])

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        asked, cell = pdf[pdf["n"].isna()], pdf[pdf["n"].notna()]
        names, low, high = geometry.distance_sum_bounds(
            asked[columns].to_numpy(float), cell[columns].to_numpy(float), cell["n"].to_numpy(float), cell["spread"].to_numpy(float), cell["cluster"].to_numpy()
        )
        parts = [asked[[*by, "actor", "cluster"]].assign(other=name, low=low[:, j], high=high[:, j]) for j, name in enumerate(names)]
        return pd.concat(parts) if parts else pd.DataFrame(columns=schema.names)

    # The work of a tile far exceeds its bytes, by which adaptive execution would pack many into one task.
    tiles = counts.agg(F.sum(F.col("_qs") * F.col("_cs"))).first()[0] or 1
    tasks = min(tiles, max(queries.sparkSession.sparkContext.defaultParallelism, math.ceil(tiles / 16)))
    sums = both.repartition(tasks, *by, "_q", "_c").groupBy(*by, "_q", "_c").applyInPandas(compare, schema)
    return sums.repartition(*by, "actor").groupBy(*by, "actor", "cluster", "other").agg(F.sum("low").alias("low"), F.sum("high").alias("high"))


def _silhouette(own: Column, other: Column) -> Column:
    return F.coalesce(F.try_divide(other - own, F.greatest(own, other)), F.lit(0.0))


def silhouette_bounds(points: DataFrame, labels: DataFrame, by: Sequence[str] = (), columns: Sequence[str] = Z_COLUMNS,
                      width: float = 0.05, lean: float = 0.02, most_cells: int = CELLS) -> DataFrame:
    """``(by..., actor, cluster, silhouette_low, silhouette_high, leans_to)`` for every labelled point.

    The exact silhouette value of the point lies between the two bounds, which are at most ``width`` apart. ``leans_to``
    is another cluster whose mean distance to the point exceeds the smallest one by a share of ``lean`` at most. A point
    alone in its cluster has the value 0. Without a second cluster, bounds and ``leans_to`` are null. ``points`` has one
    row for each actor of a market and ``columns`` of about unit scale; rows with a null key are left out.
    """
    by, columns = list(by), list(columns)
    points = staged(points.select(*by, "actor", *columns).join(labels.select(*by, "actor", "cluster"), [*by, "actor"]))
    counts = points.groupBy(*by, "cluster").agg(F.count("*").alias("_n"))
    sizes = staged(counts.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("cluster", "_n"))).alias("_sizes")))
    size, is_own = F.col("_sizes")[F.col("other")], F.col("other") == F.col("cluster")
    means = {b: F.try_divide(b, size - is_own.cast("int")) for b in ("low", "high")}

    queries, settled = points, []
    while True:
        sums = _distance_sums(queries, staged(_summary(points, by, columns, most_cells)), by, columns)
        nearest = F.min(F.when(~is_own, F.struct("high", "other")))
        bounds = attach(sums, sizes, by).withColumns(means).groupBy(*by, "actor", "cluster").agg(
            F.max(F.when(is_own, F.col("low"))).alias("own_low"), F.max(F.when(is_own, F.col("high"))).alias("own_high"),
            F.min(F.when(~is_own, F.col("low"))).alias("low"), nearest["high"].alias("high"), nearest["other"].alias("leans_to"),
        )
        alone, single = F.col("own_low").isNull(), F.col("leans_to").isNull()

        def value(own: str, other: str, alone=alone, single=single) -> Column:
            return F.when(single, None).when(alone, 0.0).otherwise(_silhouette(F.col(own), F.col(other)))

        scored = bounds.withColumns({"silhouette_low": value("own_high", "low"), "silhouette_high": value("own_low", "high")})
        close = (F.col("silhouette_high") - F.col("silhouette_low") <= width) & (F.col("high") <= (1 + lean) * F.col("low"))
        scored = staged(scored.select(*by, "actor", "cluster", "silhouette_low", "silhouette_high", "leans_to", (single | close).alias("_close")))
        settled.append(scored.where("_close").drop("_close"))
        left = scored.where("not _close")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        queries = points.join(left.select(*by, "actor"), [*by, "actor"], "left_semi")
        most_cells *= FINER


def segment_model(features: DataFrame, labels: DataFrame, by: Sequence[str] = (), columns: Sequence[str] = FEATURES) -> DataFrame:
    """What later periods are scored with: one row for each market, ``(by..., scale, centres)``.

    ``scale`` has the mean and the population deviation of each feature over all rows of ``features``, with 1 in place
    of a deviation of 0. ``centres`` has the mean of each segment on that scale. Markets without segments have no row.
    """
    by, columns = list(by), list(columns)
    deviation = {c: F.stddev_pop(c) for c in columns}
    scale = features.groupBy(*by).agg(F.array(*[
        F.struct(F.avg(c).alias("mean"), F.when(d == 0, 1.0).otherwise(d).alias("deviation")) for c, d in deviation.items()
    ]).alias("scale"))
    means = features.join(labels.select(*by, "actor", "cluster"), [*by, "actor"]).groupBy(*by, "cluster").agg(
        F.array(*[F.avg(c) for c in columns]).alias("means")
    )
    scaled = F.zip_with("means", "scale", lambda m, s: (m - s["mean"]) / s["deviation"])
    return attach(means, scale, by).groupBy(*by).agg(
        F.first("scale").alias("scale"), F.array_sort(F.collect_list(F.struct("cluster", scaled.alias("x")))).alias("centres")
    ).where(F.size("centres") > 0)


def assign_segments(features: DataFrame, model: DataFrame, by: Sequence[str] = (), columns: Sequence[str] = FEATURES) -> DataFrame:
    """``(by..., actor, cluster, distance)``: the nearest segment of a stored model for each row of ``features``.

    The smaller number wins a tie. Rows of markets that the model lacks are left out.
    """
    by = list(by)
    z = [(F.col(c) - F.col("scale")[j]["mean"]) / F.col("scale")[j]["deviation"] for j, c in enumerate(columns)]

    def distance(centre: Column) -> Column:
        return F.sqrt(sum(((F.col("_z")[j] - centre["x"][j]) ** 2 for j in range(len(z))), F.lit(0.0)))

    nearest = F.array_min(F.transform("centres", lambda c: F.struct(distance(c).alias("distance"), c["cluster"].alias("cluster"))))
    located = attach(features, model, by).where(F.col("centres").isNotNull()).withColumn("_z", F.array(*z))
    return located.withColumn("_near", nearest).select(*by, "actor", "_near.cluster", "_near.distance")


def segment_migration(labels: DataFrame, later: DataFrame, model: DataFrame, by: Sequence[str] = (), columns: Sequence[str] = FEATURES) -> DataFrame:
    """``(by..., actor, cluster_from, cluster_to, distance)``: who changed segment between two periods.

    ``labels`` are the segments of the period that ``model`` describes, ``later`` the features of the other one. An actor
    that one of the periods lacks has nulls there.
    """
    before = labels.select(*by, "actor", F.col("cluster").alias("cluster_from"))
    after = assign_segments(later, model, by, columns).withColumnRenamed("cluster", "cluster_to")
    return before.join(after, [*by, "actor"], "full").select(*by, "actor", "cluster_from", "cluster_to", "distance")
