"""Comparing a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ["currency_seed", "stock_files", "price_bars", "indicator_values", "rate_responses", "extract_lines"]


def duck_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return pd.DataFrame(cursor.fetchall(), columns=columns, dtype=object)


def spark_result(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)


def _norm(v):
    import datetime as dt

    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    from decimal import Decimal
    if isinstance(v, Decimal):
        return float(v)
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, root: str, sql: str, columns: list[str] | None = None) -> None:
    """The Spark result and the DuckDB result hold the same rows (doubles to 9 decimals)."""
    got = spark_result(spark_df)
    want = duck_result(root, sql)
    columns = columns or list(got.columns)
    assert list(want.columns)[:len(columns)] == columns or set(columns) <= set(want.columns)
    g, w = rows_of(got, columns), rows_of(want, columns)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
