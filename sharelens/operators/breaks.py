"""When a market's growth shifted to a new level: change points of its yearly growth."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame

from sharelens.functions import breaks
from sharelens.operators.market import market_summary


def growth_breaks(panel: DataFrame, by: Sequence[str] = (), shortest: int = 4) -> DataFrame:
    """Stretches of steady year-over-year growth in every market, with the change from one to the next.

    Stretches have at least ``shortest`` quarters and are cut where that lowers
    the squared deviations from their means by more than a penalty, which grows
    with the noise between neighbouring quarters. The panel is summed to one row
    per market and quarter first; each market's few dozen rates are then cut in one task.
    """
    by = list(by)
    growth = market_summary(panel, by).where("yoy_growth IS NOT NULL").select(*by, "quarter", "yoy_growth")
    keys = [growth.schema[c] for c in by]
    schema = ", ".join(
        [f"`{k.name}` {k.dataType.simpleString()}" for k in keys]
        + ["stretch int", "from_quarter string", "to_quarter string", "n_quarters int", "mean_growth double", "change double"]
    )

    def stretches(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("quarter")
        values, quarters = rows.yoy_growth.to_numpy(), rows.quarter.to_numpy()
        starts = breaks.stretch_starts(values, shortest)
        found, before = [], None
        for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(values)]), 1):
            mean = values[a:b].mean()
            found.append((*key, i, quarters[a], quarters[b - 1], b - a, mean, None if before is None else mean - before))
            before = mean
        return pd.DataFrame(found)

    return growth.groupBy(*by).applyInPandas(stretches, schema)
