"""Positions and running sums over a total order, without a single-task window.

A window with an ``ORDER BY`` but no (or a coarse) ``PARTITION BY`` sorts all of
its rows in one task. Ledgers and rankings here can hold millions of rows per
market, so positions are computed in two levels instead:

1. ``repartitionByRange`` cuts the ordered rows into slices of similar size.
   Spark samples the whole sort key, which includes a unique tie-breaker, so a
   value shared by a third of the rows is still spread over many slices. A
   range shuffle with an explicit partition count is never coalesced by
   adaptive execution, so ``spark_partition_id()`` names the slice.
   The sliced rows are written once with a reliable ``checkpoint()`` to the
   shared checkpoint folder: the range sampler is seeded per plan, so two
   branches that each re-ran the shuffle could cut different slices. Reading
   one materialized copy keeps the counts and the rows consistent, and it
   cuts the lineage, so a lost executor re-reads files instead of re-running
   the upstream job.
2. Each slice numbers its rows and sums them locally in a window partitioned
   by the slice.
3. A small table of per-slice counts and sums (at most one row per slice and
   market) gives every slice its offset, which is added back by a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _slices(df: DataFrame, num_slices: int | None) -> int:
    if num_slices:
        return num_slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sequence(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    running: Sequence[str] = (),
    position: str = "position",
    num_slices: int | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each ``by`` group 1..n in ``order`` and add running sums.

    ``order`` must be a total order within a group (end it with a unique
    column). For every column ``c`` in ``running`` the result has
    ``running_<c>``, the inclusive sum of ``c`` over the rows up to and including
    the row itself. For every column ``c`` in ``totals`` it has ``total_<c>``, the
    sum over the whole group, which comes from the sums of the slices.
    """
    by = list(by)
    n = _slices(df, num_slices)
    ranged = (
        df.repartitionByRange(n, *[F.col(c) for c in by], *order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_slice", *by).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.select(
        "*",
        F.row_number().over(local).alias("_local_position"),
        *[F.sum(c).over(upto).alias(f"_local_{c}") for c in running],
    )
    sizes = ranged.groupBy("_slice", *by).agg(
        F.count("*").alias("_n"), *[F.sum(c).alias(f"_sum_{c}") for c in dict.fromkeys([*running, *totals])]
    )
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        "_slice",
        *by,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[
            F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_offset_{c}")
            for c in running
        ],
        *[F.sum(f"_sum_{c}").over(Window.partitionBy(*by)).alias(f"total_{c}") for c in totals],
    )
    out = ranged.join(offsets, ["_slice", *by], "inner")
    extra = [
        (F.col(f"_offset_{c}") + F.col(f"_local_{c}")).alias(f"running_{c}") for c in running
    ]
    keep = [c for c in df.columns]
    return out.select(
        *keep, (F.col("_offset") + F.col("_local_position")).cast("int").alias(position), *extra, *[f"total_{c}" for c in totals]
    )
