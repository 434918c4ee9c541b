"""Turning any fact table into a tidy panel.

Every analysis reads the canonical columns ``actor, quarter, subscribers``
(plus optional market keys). :func:`to_panel` maps a fact table onto them:
the actor and value columns are renamed and cast, the date becomes its
calendar quarter, and, when several facts fall into one (market, actor,
quarter), ``aggregate=True`` sums them so the panel has one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.functions import quarter_label, truncated_count


def to_panel(
    facts: DataFrame,
    actor: str,
    date: str,
    value: str,
    by: Sequence[str] = (),
    aggregate: bool = False,
    null_keys: str = "fail",
) -> DataFrame:
    """A panel ``(by..., actor, quarter, subscribers)`` from a fact table.

    The actor becomes a string (so ties break lexically), the value a whole
    count truncated toward zero. Without ``aggregate`` every fact stays a row,
    so keys may repeat; with it, values are summed per key before truncation.
    A fact without an actor or a date cannot be placed in the panel:
    ``null_keys="fail"`` fails the job on one, ``"drop"`` leaves such facts
    out (use :func:`unplaced_facts` to list them).
    """
    by = list(by)
    missing_key = F.col(actor).isNull() | F.col(date).isNull()
    if null_keys == "drop":
        checked = facts.where(~missing_key)
    else:
        checked = facts.where(
            F.when(missing_key, F.raise_error(F.lit(f"Null {actor} or {date} in the fact table")).cast("boolean"))
            .otherwise(F.lit(True))
        )
    rows = checked.select(
        *by,
        F.col(actor).cast("string").alias("actor"),
        quarter_label(date).alias("quarter"),
        F.col(value).alias("_value"),
    )
    if aggregate:
        rows = rows.groupBy(*by, "actor", "quarter").agg(F.sum("_value").alias("_value"))
    return rows.select(*by, "actor", "quarter", truncated_count("_value").alias("subscribers"))


def unplaced_facts(facts: DataFrame, actor: str, date: str) -> DataFrame:
    """The facts that :func:`to_panel` cannot place: a null actor or date."""
    return facts.where(F.col(actor).isNull() | F.col(date).isNull())
