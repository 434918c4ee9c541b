"""Comparison helpers for tests."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ("actor_panel", "kpi_exports", "export_workbooks", "export_arrivals", "lineitem")


def duckdb_on(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(6)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda x: tuple(x) if hasattr(x, "__len__") and not isinstance(x, str) else x)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    a, b = _norm(got), _norm(expected[list(got.columns)])
    assert len(a) == len(b)
    for c in a.columns:
        same = (a[c] == b[c]) | (a[c].isna() & b[c].isna())
        assert same.all(), f"column {c} differs:\n{a[~same].head()}\n{b[~same].head()}"


def panel(spark, rows):
    """A panel DataFrame from ``(actor, quarter, subscribers)`` tuples."""
    return spark.createDataFrame(rows, "actor string, quarter string, subscribers long")
