"""Column expressions used by several jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_label(date: ColumnOrName) -> Column:
    """Calendar quarter of a date or timestamp as ``YYYYQn``, e.g. ``2021Q4``."""
    d = _col(date)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def truncated_count(value: ColumnOrName) -> Column:
    """A fractional KPI value as a whole count, truncated toward zero."""
    return _col(value).cast("long")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def growth_rate(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Relative growth ``current / previous - 1``; null for a missing or zero base."""
    return ratio(current, previous) - F.lit(1.0)


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a column to the closed range ``[low, high]``.

    Callers drop null and NaN values first: ``greatest`` skips nulls and
    orders NaN above every number, so neither would survive clamping as such.
    """
    return F.least(F.greatest(_col(value), F.lit(float(low))), F.lit(float(high)))
