"""Column expressions shared by the panel jobs."""

from sharelens.functions.columns import (
    clip,
    growth_rate,
    quarter_label,
    ratio,
    truncated_count,
)

__all__ = ["clip", "growth_rate", "quarter_label", "ratio", "truncated_count"]
