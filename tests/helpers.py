"""Helpers shared by the tests: DuckDB runs of equivalent SQL and frame comparison."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("raw_payments", "fraud_label_updates", "payment_types", "payment_csv_lines")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pandas()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, Decimal):
        return ("D", str(v.quantize(Decimal("0.01"))) if v == v else None)
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return ("T", ts.value // 1000)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC") if ts.tzinfo else ts.tz_localize("UTC")
        return ("T", ts.value // 1000)
    if isinstance(v, bool):
        return ("B", v)
    if isinstance(v, (int,)) or (hasattr(v, "dtype") and "int" in str(getattr(v, "dtype", ""))):
        return ("N", float(v))
    if isinstance(v, float) or (hasattr(v, "dtype") and "float" in str(getattr(v, "dtype", ""))):
        return ("N", float(v))
    return ("S", str(v))


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "N" and b[0] == "N":
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "D" and b[0] == "N":
        return abs(float(a[1]) - b[1]) <= tol * max(1.0, abs(b[1]))
    if a[0] == "N" and b[0] == "D":
        return abs(float(b[1]) - a[1]) <= tol * max(1.0, abs(a[1]))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9, columns=None):
    """The Spark result and the expected frame hold the same multiset of rows."""
    columns = list(columns or spark_df.columns)
    got = spark_df.toPandas()
    assert list(expected.columns)[: len(columns)] == columns or set(columns) <= set(expected.columns), (
        f"columns differ: {list(expected.columns)} vs {columns}")
    a = sorted(rows_of(got, columns), key=_key)
    b = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
