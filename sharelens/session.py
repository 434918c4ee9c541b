"""Session helpers: shared scratch locations and one-row statistics."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared ``spark.checkpoint.dir``.

    Models, staged tables and other intermediate files go there, so that every
    executor sees them and they survive the loss of any one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir must name a shared folder for intermediate files")
    return f"{base.rstrip('/')}/sharelens/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage.

    An executor that is lost later costs no more than reading files again.
    """
    path = shared_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the columns of a per-market statistics table to every row of ``df``.

    With market keys this is an equi-join on them; the statistics hold one row
    per market, which adaptive execution broadcasts when it is small. Without
    keys ``stats`` has exactly one row and becomes a single scalar subquery,
    so it is computed once and no join is planned at all.
    """
    by = list(by)
    if by:
        return df.join(stats, by, "left")
    cols = stats.columns
    packed = stats.select(F.struct(*cols).alias("_s")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in cols])


def join_null_safe(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``by`` treating null keys as equal values (``<=>``), keeping one copy of the keys."""
    by = list(by)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in by], *[c for c in right.columns if c not in by])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in by]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{c}" for c in by])
