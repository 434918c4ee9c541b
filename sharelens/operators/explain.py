"""Explaining segments with a surrogate random forest and exact Shapley values.

The forest is MLlib's ``RandomForestClassifier``, fit on the unscaled
features. Its trees are read back from the saved model (a Parquet table of
nodes in the shared checkpoint folder), turned into NumPy arrays of bounded
size (one row per leaf, fixed by ``num_trees`` and ``max_depth``) and broadcast;
a ``mapInPandas`` kernel then scores every actor's Shapley values where the
actor's rows already are.

MLlib fits one forest a job. For many markets, :func:`shap_summary_by_market` grows
all forests at once from a bounded number of cells for each market, whose split
histograms stand in for the points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharelens.functions import forests, trees
from sharelens.operators.features import FEATURES
from sharelens.operators.kmeans import summarize
from sharelens.session import attach, shared_dir, staged

register_pickle_by_value(trees)
register_pickle_by_value(forests)

#: Tasks that grow the trees of one market, and the most points that are scored together.
TREE_BLOCKS, POINT_BLOCK = 8, 65536


@dataclass
class Surrogate:
    """A fitted forest with the location of its saved copy."""

    model: RandomForestClassificationModel
    path: str
    columns: tuple[str, ...]


def fit_surrogate(
    features: DataFrame,
    labels: DataFrame,
    num_trees: int = 200,
    seed: int = 0,
    max_depth: int = 8,
    columns: Sequence[str] = FEATURES,
) -> Surrogate:
    """Fit a random forest that predicts each actor's cluster from its features."""
    cols = tuple(columns)
    data = features.join(labels.select("actor", "cluster"), "actor", "inner").withColumn(
        "label", F.col("cluster").cast("double")
    )
    vectors = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(data)
    forest = RandomForestClassifier(
        featuresCol="_features",
        labelCol="label",
        numTrees=num_trees,
        seed=seed,
        maxDepth=max_depth,
    )
    model = forest.fit(vectors)
    path = shared_dir(features.sparkSession, "surrogate")
    model.write().overwrite().save(path)
    return Surrogate(model, path, cols)


def surrogate_predictions(surrogate: Surrogate, features: DataFrame, labels: DataFrame) -> DataFrame:
    """Each actor's cluster, the forest's predicted cluster and that class's probability.

    The prediction is the class of highest mean probability, the smaller
    label on a tie.
    """
    data = features.join(labels.select("actor", "cluster"), "actor", "inner")
    vectors = VectorAssembler(inputCols=list(surrogate.columns), outputCol="_features").transform(data)
    scored = surrogate.model.setFeaturesCol("_features").transform(vectors)
    p = vector_to_array("probability")
    return scored.select("actor", "cluster", p.alias("_p")).select(
        "actor",
        "cluster",
        (F.array_position("_p", F.array_max("_p")) - 1).cast("int").alias("predicted_cluster"),
        F.array_max("_p").alias("probability"),
    )


def shap_values(surrogate: Surrogate, features: DataFrame) -> DataFrame:
    """Exact Shapley value of each feature for each actor and class of the forest.

    Per actor and class, the base value (the cover-weighted mean prediction)
    plus the values equals the predicted probability; a feature no tree
    splits on scores 0; per actor and feature the values sum to 0 over classes.
    """
    spark = features.sparkSession
    nodes = (
        spark.read.parquet(f"{surrogate.path}/data")
        .select(
            F.col("treeID").alias("tree"),
            F.col("nodeData.id").alias("id"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.coalesce(F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)), F.lit(0.0)).alias(
                "threshold"
            ),
            F.col("nodeData.impurityStats").alias("stats"),
        )
        .collect()
    )
    cols = list(surrogate.columns)
    bc = spark.sparkContext.broadcast(trees.forest_leaves([r.asDict() for r in nodes], len(cols)))
    schema = T.StructType(
        [
            T.StructField("actor", T.StringType()),
            T.StructField("cluster", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("shap_value", T.DoubleType()),
        ]
    )

    def score(batches, bc=bc):
        return trees.shap_rows(batches, bc.value, cols, ["actor"])

    # Scoring costs far more per row than the row weighs, so the features are
    # spread over twice the cores by actor rather than left in the few
    # partitions that byte-based coalescing gives a small table.
    parts = 2 * spark.sparkContext.defaultParallelism
    return features.select("actor", *cols).repartition(parts, "actor").mapInPandas(score, schema)


def shap_summary(values: DataFrame) -> DataFrame:
    """Mean absolute Shapley value per cluster and feature."""
    return values.groupBy("cluster", "feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))


def shap_summary_by_market(
    points: DataFrame,
    labels: DataFrame,
    by: Sequence[str],
    num_trees: int = 200,
    seed: int = 0,
    max_depth: int = 8,
    columns: Sequence[str] = FEATURES,
) -> DataFrame:
    """Mean absolute Shapley value per market, cluster and feature: ``(by..., cluster, feature, mean_abs_shap)``.

    ``points`` has the standardized features ``z_<column>``; scaling a feature changes neither the splits of a
    forest nor its Shapley values. Each market gets a forest of its own, grown on all its labelled actors and
    averaged over all of them. Markets without labels give no rows.
    """
    by, cols, zs = list(by), list(columns), [f"z_{c}" for c in columns]
    known = staged(points.join(labels.select(*by, "actor", "cluster"), [*by, "actor"]).select(
        *by, "actor", F.col("cluster").cast("int").alias("cluster"), *[F.coalesce(z, F.lit(0.0)).alias(z) for z in zs]
    ))
    cells = summarize(known.select("*", F.lit(0).alias("k"), F.lit(True).alias("fine")), by, zs, seed)
    keys = [T.StructField(c, known.schema[c].dataType) for c in by]
    parts = ("low", "high", "share", "value")
    schema = T.StructType([*keys, T.StructField("classes", T.IntegerType()), T.StructField("points", T.LongType()), *[T.StructField(p, T.ArrayType(T.DoubleType())) for p in parts]])

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["h", "cluster"])
        x, label = pdf[[f"x{j}" for j in range(len(zs))]].to_numpy(np.float64), pdf["cluster"].to_numpy(np.int64)
        block, classes = int(pdf["block"].iloc[0]), int(label.max()) + 1
        leaves = forests.grow_leaves(x, label, pdf["n"].to_numpy(np.float64), classes, range(block, num_trees, TREE_BLOCKS), num_trees, seed, max_depth)
        return pd.DataFrame([{**{c: pdf[c].iloc[0] for c in by}, "classes": classes, "points": int(pdf["n"].sum()), **{p: leaves[p].ravel() for p in parts}}])

    blocks = F.explode(F.sequence(F.lit(0), F.lit(min(TREE_BLOCKS, num_trees) - 1)))
    cores = known.sparkSession.sparkContext.defaultParallelism
    # The work grows with trees and depth, not with bytes, so tasks are counted out.
    forest = staged(cells.withColumn("block", blocks).repartition(4 * cores, *by, "block").groupBy(*by, "block").applyInPandas(grow, schema))

    # Points are scored in blocks of a market, each beside a copy of its forest.
    sizes = known.groupBy(*by).agg(F.floor(F.count("*") / POINT_BLOCK).cast("int").alias("_last"))
    spread = attach(known, sizes, by).withColumn("_block", F.pmod(F.xxhash64("actor"), F.col("_last") + 1).cast("int"))
    copies = forest.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor(F.col("points") / POINT_BLOCK).cast("int"))))
    summed = T.StructType([*keys, T.StructField("cluster", T.IntegerType()), T.StructField("feature", T.StringType()),
                           T.StructField("total", T.DoubleType()), T.StructField("n", T.LongType())])

    def score(own: pd.DataFrame, grown: pd.DataFrame) -> pd.DataFrame:
        x, m, total = own[zs].to_numpy(np.float64), len(zs), 0.0
        classes = int(grown["classes"].iloc[0])
        leaves = {p: np.concatenate(grown[p].to_numpy()).reshape(-1, classes if p == "value" else m) for p in parts}
        tables = trees.coalition_tables(leaves, len(x))
        for low in range(0, len(x), 256):
            values = trees.tabulated_values(leaves, *tables, x[low : low + 256])
            total = total + np.abs(trees.shapley_from_values(values)).sum(0)
        rows = [(c, cols[f], float(total[f, c]), len(x)) for c in range(classes) for f in range(m)]
        out = pd.DataFrame(rows, columns=["cluster", "feature", "total", "n"])
        return out.assign(**{c: own[c].iloc[0] for c in by})[[*by, *out.columns]]

    parted = [df.repartition(4 * cores, *by, "_block").groupBy(*by, "_block") for df in (spread, copies)]
    scored = parted[0].cogroup(parted[1]).applyInPandas(score, summed)
    return scored.groupBy(*by, "cluster", "feature").agg((F.sum("total") / F.sum("n")).alias("mean_abs_shap"))


def segment_profiles(features: DataFrame, labels: DataFrame, summary: DataFrame, panel: DataFrame, by: Sequence[str], last: str = "2022Q4") -> DataFrame:
    """Size, weight in the market, mean features and defining feature of every segment.

    ``market_share`` is what the segment's actors hold of the market's whole total in ``last``, null if that is
    not above 0. ``top_feature`` has the largest value in ``summary``, the first by name on a tie.
    """
    by = list(by)
    at_last = panel.where(F.col("quarter") == last).select(*by, "actor", "subscribers")
    totals = at_last.groupBy(*by).agg(F.sum("subscribers").alias("_total"))
    actors = features.join(labels.select(*by, "actor", "cluster"), [*by, "actor"]).join(at_last, [*by, "actor"], "left")
    profiles = actors.groupBy(*by, "cluster").agg(
        F.count("*").alias("size"), F.sum("subscribers").alias("_held"), *[F.avg(c).alias(c) for c in FEATURES],
        F.count_if(F.col("growth_recent") < 0).alias("n_shrinking"),
    )
    first = Window.partitionBy(*by, "cluster").orderBy(F.desc("mean_abs_shap"), "feature")
    top = summary.withColumn("_r", F.row_number().over(first)).where("_r = 1").select(*by, "cluster", F.col("feature").alias("top_feature"))
    share = F.when(F.col("_total") > 0, F.col("_held") / F.col("_total")).alias("market_share")
    return attach(profiles, totals, by).join(top, [*by, "cluster"], "left").select(
        *by, "cluster", "size", share, *FEATURES, "n_shrinking", "top_feature"
    )
