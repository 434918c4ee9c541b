"""Growth segmentation: k-means, Euclidean silhouette and the choice of k.

Silhouette
    The exact silhouette needs every pairwise distance. Points are hashed
    into blocks of bounded size. A tile sets one block of query points against
    up to ``SPAN`` packed blocks of reference points and emits only distance
    sums per point and reference cluster, never pairs. The sampled variant
    scores a hash-chosen sample against all points with the same tiles.

k-means itself is in :mod:`sharelens.operators.kmeans`. Clusters are numbered 0..k-1 by
size descending, then by smallest actor.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharelens.functions import geometry
from sharelens.operators import ordering
from sharelens.operators.features import FEATURES
from sharelens.operators.kmeans import KMeansFit
from sharelens.operators.kmeans import kmeans as fit_kmeans
from sharelens.session import attach, staged

register_pickle_by_value(geometry)

Z_COLUMNS = tuple(f"z_{c}" for c in FEATURES)

#: Blocks of reference points in one tile of the silhouette.
SPAN = 32


# Rule labels and per-cluster summaries


def rule_labels(features: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A fixed two-segment labelling: 1 where the actor decelerates above 0, else 0."""
    cluster = F.when(F.col("deceleration") > 0, 1).otherwise(0).cast("int")
    return features.select(*by, "actor", cluster.alias("cluster"))


def cluster_centers(features: DataFrame, labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Size and mean feature values of each non-empty cluster, in original units."""
    joined = features.join(labels.select(*by, "actor", "cluster"), [*by, "actor"], "inner")
    return joined.groupBy(*by, "cluster").agg(
        F.count("*").alias("size"), *[F.avg(c).alias(c) for c in FEATURES]
    )


def cluster_membership(labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each actor's cluster and the size of that cluster."""
    sizes = labels.groupBy(*by, "cluster").agg(F.count("*").alias("size")).groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", "size"))).alias("_sizes")
    )
    # One map a market, so that no shuffle of the actors hangs on the few cluster numbers.
    return attach(labels, sizes, by).select(*by, "actor", "cluster", F.col("_sizes")[F.col("cluster")].alias("size"))


def segment_points(features: DataFrame, labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Scatter table: each labelled actor's cluster, size and deceleration."""
    joined = features.join(labels.select(*by, "actor", "cluster"), [*by, "actor"], "inner")
    return joined.select(*by, "actor", "cluster", "log_size", "deceleration")


# Silhouette


def silhouette_values(
    points: DataFrame,
    labels: DataFrame,
    by: Sequence[str] = (),
    columns: Sequence[str] = Z_COLUMNS,
    sample_size: int | None = None,
    block_size: int = 32768,
) -> DataFrame:
    """Per-point silhouette ``s`` for one or more labellings of the same points.

    ``labels`` has ``(by..., actor, cluster)`` and optionally ``labeling``
    (an integer naming each labelling). With ``sample_size``, only a sample of
    at most that many points per market is scored, each against all points;
    the sample takes the smallest hashes of the actor, so it ignores feature
    values and labels.
    """
    by = list(by)
    cols = list(columns)
    if "labeling" not in labels.columns:
        labels = labels.withColumn("labeling", F.lit(0))
    wide = labels.groupBy(*by, "actor").agg(
        F.sort_array(F.collect_list(F.struct("labeling", "cluster"))).alias("_l")
    )
    pts = points.select(*by, "actor", *cols).join(wide, [*by, "actor"], "inner").select(
        *by,
        "actor",
        *cols,
        F.transform("_l", lambda s: s["cluster"]).alias("_labels"),
        F.transform("_l", lambda s: s["labeling"]).alias("_labelings"),
    )
    # Queries, references and counts all read the labelled points: write them once.
    pts = pts.checkpoint(eager=True)
    if sample_size is not None:
        # The sample is larger than Spark's limit for pushing a top-k below
        # a window, so a plain window would sort a whole market in one task;
        # the two-level sequence ranks it across range slices instead.
        order = [F.xxhash64("actor"), F.col("actor")]
        ranked = ordering.sequence(pts, by, order, position="_r")
        queries = ranked.where(F.col("_r") <= sample_size).drop("_r")
    else:
        queries = pts
    n_ref = pts.groupBy(*by).agg(F.count("*").alias("_n_ref"))
    n_query = queries.groupBy(*by).agg(F.count("*").alias("_n_query"))
    sizes = n_ref.join(n_query, by, "inner") if by else attach(n_ref, n_query, ())
    # Blocks hold about block_size points. The queries of a market big enough
    # (256 points per block or more) also get blocks for every core.
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    most = F.ceil(F.col("_n_query") / block_size)
    blocks = sizes.select(
        *by,
        F.greatest(F.lit(1), most, F.least(F.lit(4 * parallelism), F.ceil(F.col("_n_query") / 256))).cast("int").alias("_bq"),
        F.greatest(F.lit(1), F.ceil(F.col("_n_ref") / block_size)).cast("int").alias("_br"),
    ).checkpoint(eager=True)
    last = F.floor((F.col("_br") - 1) / SPAN).cast("int")
    q = attach(queries, blocks, by).select(
        *by, "actor", *cols, "_labels", "_labelings",
        F.pmod(F.xxhash64("actor"), F.col("_bq")).cast("int").alias("_qb"),
        F.explode(F.sequence(F.lit(0), last)).alias("_span"),
    )
    packed = attach(pts, blocks, by).groupBy(
        *by, "_bq", F.pmod(F.xxhash64("actor", F.lit(1)), F.col("_br")).cast("int").alias("_rb")
    ).agg(
        F.flatten(F.collect_list(F.array(*cols))).alias("_x"), F.flatten(F.collect_list("_labels")).alias("_labels")
    )
    # Keys of their own, since both sides of a tile stem from the same points.
    r = packed.select(
        *[F.col(c).alias(c) for c in by], "_x", "_labels",
        F.explode(F.sequence(F.lit(0), F.col("_bq") - 1)).alias("_qb"),
        F.floor(F.col("_rb") / SPAN).cast("int").alias("_span"),
    )
    key_fields = [f for f in pts.schema.fields if f.name in by]
    out_schema = T.StructType(
        key_fields
        + [
            T.StructField("actor", T.StringType()),
            T.StructField("labeling", T.IntegerType()),
            T.StructField("cluster", T.IntegerType()),
            T.StructField("ref_cluster", T.IntegerType()),
            T.StructField("dist_sum", T.DoubleType()),
        ]
    )

    def block_sums(own, others):
        return geometry.silhouette_block_sums(own, others, cols, by)

    # A tile's work grows with its pairs of points, not with its shuffle bytes, so tasks are counted out.
    n_tiles = blocks.select(F.sum(F.col("_bq") * (last + 1))).first()[0] or 1
    n_parts = int(min(n_tiles, max(4 * parallelism, math.ceil(n_tiles / 16))))
    tile = [*by, "_qb", "_span"]
    own, others = (side.repartition(n_parts, *tile).groupBy(*tile) for side in (q, r))
    sums = (
        own.cogroup(others)
        .applyInPandas(block_sums, out_schema)
        .groupBy(*by, "labeling", "actor", "cluster", "ref_cluster")
        .agg(F.sum("dist_sum").alias("dist_sum"))
    )
    counts = labels.groupBy(*by, "labeling", F.col("cluster").alias("ref_cluster")).agg(
        F.count("*").alias("_n_c")
    )
    own = F.col("ref_cluster") == F.col("cluster")
    means = sums.join(counts, [*by, "labeling", "ref_cluster"], "inner").select(
        *by, "labeling", "actor", "cluster", own.alias("_own"), "_n_c",
        F.try_divide(F.col("dist_sum"), F.col("_n_c") - F.when(own, 1).otherwise(0)).alias("_mean"),
    )
    per_point = means.groupBy(*by, "labeling", "actor", "cluster").agg(
        F.max(F.when(F.col("_own"), F.col("_n_c"))).alias("_n_own"),
        F.max(F.when(F.col("_own"), F.col("_mean"))).alias("a"),
        F.min(F.when(~F.col("_own"), F.col("_mean"))).alias("b"),
    )
    a, b = F.col("a"), F.col("b")
    s = (
        F.when(b.isNull(), F.lit(None).cast("double"))
        .when(F.col("_n_own") <= 1, F.lit(0.0))
        .when(F.greatest(a, b) == 0, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    return per_point.select(*by, "labeling", "actor", "cluster", s.alias("s"))


def silhouette(
    points: DataFrame,
    labels: DataFrame,
    by: Sequence[str] = (),
    columns: Sequence[str] = Z_COLUMNS,
    block_size: int = 32768,
) -> DataFrame:
    """Mean Euclidean silhouette per market and labelling, with the number of points.

    Null when fewer than two clusters are non-empty.
    """
    values = silhouette_values(points, labels, by, columns, None, block_size)
    return _mean_silhouette(values, by).select(*by, *_labeling_col(labels), "silhouette", "n_points")


def _labeling_col(labels: DataFrame) -> list[str]:
    return ["labeling"] if "labeling" in labels.columns else []


def _mean_silhouette(values: DataFrame, by: Sequence[str]) -> DataFrame:
    grouped = values.groupBy(*by, "labeling").agg(
        F.count("*").alias("n_points"),
        F.count_distinct("cluster").alias("_k"),
        F.avg("s").alias("_mean"),
    )
    return grouped.select(
        *by, "labeling", F.when(F.col("_k") >= 2, F.col("_mean")).alias("silhouette"), "n_points"
    )


def silhouette_sampled(
    points: DataFrame,
    labels: DataFrame,
    sample_size: int = 20000,
    by: Sequence[str] = (),
    columns: Sequence[str] = Z_COLUMNS,
    block_size: int = 32768,
) -> DataFrame:
    """Silhouette of a hash sample of at most ``sample_size`` points, scored against all points.

    Equal to the exact value when a market has no more points than the sample.
    """
    by = list(by)
    values = silhouette_values(points, labels, by, columns, sample_size, block_size)
    means = values.groupBy(*by, "labeling").agg(F.count("*").alias("n_points"), F.avg("s").alias("silhouette"))
    # The sample may miss a small cluster, so clusters are counted among all labels.
    totals = labels.groupBy(*by).agg(F.count("*").alias("n_total"), F.count_distinct("cluster").alias("_k"))
    joined = means.join(totals, by, "inner") if by else attach(means, totals, ())
    return joined.select(
        *by,
        *(["labeling"] if "labeling" in labels.columns else []),
        F.when(F.col("_k") >= 2, F.col("silhouette")).alias("silhouette"),
        "n_points",
        "n_total",
        (F.col("n_total") > sample_size).alias("sampled"),
    )


# k-means and the choice of k


def kmeans(
    points: DataFrame,
    ks: Sequence[int],
    n_init: int = 10,
    seed: int = 0,
    by: Sequence[str] = (),
    columns: Sequence[str] = Z_COLUMNS,
) -> KMeansFit:
    """Seeded k-means with the best of ``n_init`` starts for each k, in every market at once.

    Every point ends nearest to the mean of its own cluster. See :mod:`sharelens.operators.kmeans`.
    """
    return fit_kmeans(points, ks, n_init, seed, by, columns)


@dataclass
class Segmentation:
    """The chosen segmentation of every market.

    ``labels``: ``(by..., actor, cluster, k, silhouette)``;
    ``selection``: ``(by..., k, cost, silhouette, chosen)``.
    """

    labels: DataFrame
    selection: DataFrame


def cluster_actors(
    points: DataFrame,
    by: Sequence[str] = (),
    k_min: int = 2,
    k_max: int = 6,
    n_init: int = 10,
    seed: int = 0,
    columns: Sequence[str] = Z_COLUMNS,
) -> Segmentation:
    """Choose k per market by the best Euclidean silhouette of its k-means labelling.

    Candidates run from ``k_min`` to ``min(k_max, n - 1)``; a tie goes to the
    smaller k, and a k with fewer than two non-empty clusters is skipped.
    Without market keys, too few points is an error; with them, such markets
    give no rows.
    """
    by = list(by)
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not by and points.count() <= k_min:
            raise ValueError("Not enough actors to cluster.")
        fit = fit_kmeans(points, range(k_min, k_max + 1), n_init, seed, by, columns, spare=1)
        # Both results below read the labels; write them once.
        all_labels = staged(fit.labels)
        scores = silhouette(points, all_labels.withColumnRenamed("k", "labeling"), by, columns)
        scores = scores.withColumnRenamed("labeling", "k")
        table = fit.costs.join(scores.select(*by, "k", "silhouette"), [*by, "k"], "left")
        pick = Window.partitionBy(*by).orderBy(F.col("silhouette").desc_nulls_last(), F.col("k").asc())
        ranked = table.withColumn("_r", F.row_number().over(pick))
        chosen_flag = (F.col("_r") == 1) & F.col("silhouette").isNotNull()
        selection = ranked.select(*by, "k", "cost", "silhouette", chosen_flag.alias("chosen"))
        selection = staged(selection)
    finally:
        points.unpersist()
    chosen = selection.where("chosen").select(*by, "k", "silhouette")
    out = all_labels.join(chosen, [*by, "k"], "inner").select(*by, "actor", "cluster", "k", "silhouette")
    return Segmentation(out, selection)


def _rule_points_sql() -> str:
    from sharelens.operators.features import ACTOR_FEATURES_SQL, STANDARDIZE_SQL

    return f"""
WITH f AS ({ACTOR_FEATURES_SQL}), z AS ({STANDARDIZE_SQL})
SELECT z.*, f.log_size, f.growth_prior, f.growth_recent, f.deceleration,
       CASE WHEN f.deceleration > 0 THEN 1 ELSE 0 END AS cluster
FROM z JOIN f USING (actor)
"""


SILHOUETTE_SQL = f"""
WITH p AS ({_rule_points_sql()}),
d AS (
  SELECT a.actor, a.cluster, b.cluster AS rc,
         AVG(sqrt((a.z_log_size - b.z_log_size) ^ 2 + (a.z_growth_prior - b.z_growth_prior) ^ 2
                  + (a.z_growth_recent - b.z_growth_recent) ^ 2 + (a.z_deceleration - b.z_deceleration) ^ 2))
           AS m
  FROM p a JOIN p b ON a.actor <> b.actor
  GROUP BY a.actor, a.cluster, b.cluster
),
s AS (
  SELECT p.actor, p.cluster,
         (SELECT m FROM d WHERE d.actor = p.actor AND d.rc = p.cluster) AS a,
         (SELECT MIN(m) FROM d WHERE d.actor = p.actor AND d.rc <> p.cluster) AS b
  FROM p
)
SELECT CASE WHEN COUNT(DISTINCT cluster) >= 2 THEN AVG(
         CASE WHEN b IS NULL THEN NULL WHEN a IS NULL THEN 0.0 WHEN GREATEST(a, b) = 0 THEN 0.0
              ELSE (b - a) / GREATEST(a, b) END) END AS silhouette,
       COUNT(*) AS n_points
FROM s
"""

CLUSTER_CENTERS_SQL = f"""
SELECT CAST(cluster AS INTEGER) AS cluster, COUNT(*) AS size, AVG(log_size) AS log_size,
       AVG(growth_prior) AS growth_prior, AVG(growth_recent) AS growth_recent,
       AVG(deceleration) AS deceleration
FROM ({_rule_points_sql()}) GROUP BY cluster
"""

CLUSTER_MEMBERSHIP_SQL = f"""
SELECT actor, CAST(cluster AS INTEGER) AS cluster, COUNT(*) OVER (PARTITION BY cluster) AS size
FROM ({_rule_points_sql()})
"""

SEGMENT_POINTS_SQL = f"""
SELECT actor, CAST(cluster AS INTEGER) AS cluster, log_size, deceleration FROM ({_rule_points_sql()})
"""

SILHOUETTE_SAMPLED_SQL = f"""
SELECT silhouette, n_points, n_points AS n_total, n_points > 20000 AS sampled FROM ({SILHOUETTE_SQL})
"""
