"""Mixing sources to target weights with capped water-filling.

Everything here is DataFrame code without Python functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.llm.rows import join_counted, staged

#: Shares of a source that its documents are first dealt into; only the share at the cut is sorted.
SHARES = 4096


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources (source_size, weight, ...)``.

    Sources share ``total`` by weight. Those above ``max_epochs`` times their size are
    clamped there and the excess is dealt to the others by weight, again
    until none is above. A source without words gets 0. If ``total`` is more than all
    clamps together, every source is clamped.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        # Words per unit of weight: what clamped sources leave, over the weight of the rest.
        over = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(
            F.sum(F.when(over, 1).otherwise(0)).alias("clamped"),
            F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)).alias("full"),
            F.sum(F.when(~over, F.col("weight"))).alias("weight"),
        ).first()
        if not row["weight"]:
            level = float("inf")
            break
        level = max(0.0, total - row["full"]) / float(row["weight"])
        if row["clamped"] == clamped:
            break
        clamped = row["clamped"]
    share = cap if level == float("inf") else F.least(cap, F.col("weight") * F.lit(level))
    return sources.withColumn("target", F.coalesce(share, F.lit(0.0)).cast("double"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0,
                id: str = "doc_id", source: str = "source", seed: int = 0) -> DataFrame:
    """How much of each document a mix takes.

    ``docs`` has ``id``, ``source`` and ``size``; ``weights`` has ``source`` and ``weight``,
    one row for each source, null included. The mix has ``share`` times all sizes, and each
    source its ``target`` by ``water_fill``. Every document is taken as many whole times as its
    source's target holds its size. The rest of the target takes documents once more in a
    seeded random order; the one at the cut is taken in part, so the
    source's sum meets its target but for rounding.

    Returns ``docs`` with ``source_size``, ``target`` and ``taken``, in units of
    ``size``. Documents of size 0 take 0. A null id is an id like others; rows that
    repeat are taken each for itself, in any order. Other columns are kept, but for those
    that share a name with a new one.
    """
    own = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    docs = docs.select(*own).withColumn("_mix_order", F.xxhash64(F.lit(seed), F.col(id), F.col("size")))
    docs = docs.withColumn("_mix_share", F.pmod("_mix_order", F.lit(SHARES)))
    shares = staged(docs.groupBy(F.col(source).alias("_mix_source"), "_mix_share").agg(F.sum("size").alias("size")))
    sources = shares.groupBy("_mix_source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col(source).alias("_mix_of"), "weight")
    sources = staged(sources.join(weights, F.col("_mix_source").eqNullSafe(F.col("_mix_of")), "left").drop("_mix_of").fillna(0, ["weight"]))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = water_fill(sources, total, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = staged(sources.select(
        "_mix_source", "source_size", "target", whole.alias("_mix_whole"),
        F.round(F.col("target") - whole * F.col("source_size")).cast("long").alias("_mix_rest"),
    ))

    upto = Window.partitionBy("_mix_source").orderBy("_mix_share").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        shares.withColumn("_mix_before", F.coalesce(F.sum("size").over(upto), F.lit(0)))
        .withColumnRenamed("_mix_source", "_mix_of")
        .join(sources, F.col("_mix_of").eqNullSafe(F.col("_mix_source")))
        .where((F.col("_mix_before") < F.col("_mix_rest")) & (F.col("_mix_before") + F.col("size") >= F.col("_mix_rest")))
        .select("_mix_source", F.col("_mix_share").alias("_mix_cut"), "_mix_before")
    )
    plan = staged(sources.join(cuts.withColumnRenamed("_mix_source", "_mix_of"), F.col("_mix_source").eqNullSafe(F.col("_mix_of")), "left").drop("_mix_of"))
    dealt = join_counted(docs, plan, docs[source].eqNullSafe(plan["_mix_source"]))

    columns = [*own, "source_size", "target"]
    extra = F.when(F.col("_mix_share") < F.coalesce("_mix_cut", F.lit(-1)), F.col("size")).otherwise(0)
    at_cut = F.coalesce(F.col("_mix_share") == F.col("_mix_cut"), F.lit(False))
    clear = dealt.where(~at_cut).select(*columns, (F.col("_mix_whole") * F.col("size") + extra).cast("long").alias("taken"))
    running = Window.partitionBy("_mix_source").orderBy("_mix_order", id).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_mix_rest") - F.col("_mix_before") - F.coalesce(F.sum("size").over(running), F.lit(0))
    sorted_out = dealt.where(at_cut).select(
        *columns, (F.col("_mix_whole") * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("long").alias("taken")
    )
    return clear.unionByName(sorted_out)


def mixed_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The texts of a mix: a row for each repetition of documents with ``size`` and ``taken``.

    The last repetition ends after the words that are left to take. Documents
    of which nothing is taken are left out.
    """
    repeated = docs.where("taken > 0").withColumn(
        "repetition", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    )
    left = F.col("taken") - (F.col("repetition") - 1) * F.col("size")
    words = F.split(F.col(text), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    part = F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")
    return repeated.withColumn(text, F.when(left >= F.col("size"), F.col(text)).otherwise(part))
