"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:020.6f}")
                 for v in row)


def assert_same_rows(actual, expected, rel=1e-9, context=""):
    """Rows equal as multisets; doubles equal within a relative tolerance."""
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), f"{context}: {ra} != {re_}"
            else:
                assert va == ve, f"{context}: {ra} != {re_}"


def spark_rows(df):
    cols = df.columns
    return rows_of([r.asDict() for r in df.collect()], cols), cols


def duckdb_rows(con, sql, columns):
    pdf = con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    out = []
    for rec in pdf.to_dict("records"):
        row = []
        for c in columns:
            v = _norm(rec[c])
            if hasattr(v, "date") and type(v).__name__ == "datetime" and c == "day":
                v = v.date()
            row.append(v)
        out.append(tuple(row))
    return out
