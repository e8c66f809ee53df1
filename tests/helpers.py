"""Comparison helpers: run DuckDB statements over Parquet tables and compare row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).to_arrow_table().to_pandas()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else None
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and getattr(value, "ndim", 0) > 0):
        return tuple(_norm(v) for v in (value.tolist() if hasattr(value, "tolist") else value))
    if hasattr(value, "item"):
        return _norm(value.item())
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", str(v)) for v in row)


def _canonical(value, as_float: bool):
    """Numbers outside float columns become normalised Decimals, so 2, 2.0 and Decimal('2.00') agree."""
    if value is None or isinstance(value, bool):
        return value
    if isinstance(value, (int, float, decimal.Decimal)):
        if as_float:
            return float(value)
        return decimal.Decimal(repr(value) if isinstance(value, float) else value).normalize()
    return value


def rows_of(df: pd.DataFrame, columns, float_columns=()) -> list[tuple]:
    flags = [c in float_columns for c in columns]
    out = [
        tuple(_canonical(_norm(v), f) for v, f in zip(rec, flags))
        for rec in df[list(columns)].itertuples(index=False, name=None)
    ]
    return sorted(out, key=_key)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            a = a.date() if isinstance(a, dt.datetime) else a
            b = b.date() if isinstance(b, dt.datetime) else b
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, float_columns=()) -> None:
    """The Spark result and the expected rows hold the same multiset of rows, same columns."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    left = rows_of(got, got.columns, float_columns)
    right = rows_of(expected, expected.columns, float_columns)
    assert len(left) == len(right), (len(left), len(right))
    # Sorting may place float-noise rows differently; match on the non-float columns first.
    cols = list(got.columns)
    exact_idx = [i for i, c in enumerate(cols) if c not in float_columns]
    if float_columns:
        keyf = lambda r: _key(tuple(r[i] for i in exact_idx))
        left, right = sorted(left, key=keyf), sorted(right, key=keyf)
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{len(bad)} differing rows, e.g. {bad[:3]}"
