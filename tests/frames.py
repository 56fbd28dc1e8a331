"""Comparison of result tables as multisets of rows, with float tolerance."""

from __future__ import annotations

import math

import pandas as pd


def _canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        if v.is_integer():
            # Integer columns holding nulls arrive as floats from pandas.
            return str(int(v))
        return f"{round(v, 6) + 0.0:.6f}"
    if isinstance(v, bool):
        return str(v)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return str(v)


def canonical_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_canon(x.item() if hasattr(x, "item") else x) for x in rec))
    return sorted(rows)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    cols = columns or list(actual.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    a, e = canonical_rows(actual, cols), canonical_rows(expected, cols)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    diff = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
