"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _norm(v, digits: int = 9):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        # Dates come back from pandas as midnight timestamps; render both the same way.
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int = 9) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, digits) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df, digits: int = 9) -> list[tuple]:
    rows = [tuple(_norm(x, digits) for x in r) for r in df.collect()]
    return sorted(rows, key=repr)


def diff(spark_df, duck_pdf: pd.DataFrame, digits: int = 9, show: int = 5) -> str:
    """'' when both hold the same rows, else a short report of the differences."""
    cols = spark_df.columns
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return f"expected result lacks columns {missing}"
    a = spark_rows(spark_df, digits)
    b = rows_of(duck_pdf, cols, digits)
    if a == b:
        return ""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:show]
    only_b = list((cb - ca).elements())[:show]
    return (f"rows spark={len(a)} expected={len(b)}\n only in spark: {only_a}\n only in expected: {only_b}")
