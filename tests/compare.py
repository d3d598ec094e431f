"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("retail_txn", "txn_lines", "code_lists", "member_txn", "price_list")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime(value.year, value.month, value.day)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, list):
        return tuple(_normal(v) for v in value)
    return value


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False) -> int:
    """Assert that the Spark DataFrame and the SQL give the same bag of rows."""
    got_pdf = spark_df.toPandas()
    want_pdf = duckdb_result(sql, data_dir)
    assert list(got_pdf.columns) == list(want_pdf.columns), (
        list(got_pdf.columns),
        list(want_pdf.columns),
    )
    got, want = _rows(got_pdf), _rows(want_pdf)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=lambda r: _key(_rounded(r)))
        want = sorted(want, key=lambda r: _key(_rounded(r)))
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
    return len(got)
