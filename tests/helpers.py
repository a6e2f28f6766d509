"""Comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9) + 0.0
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item") and not isinstance(value, (list, tuple, dict)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            return value
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(records):
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df: DataFrame):
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str):
    return _rows(con.execute(sql).fetchall())


def assert_same(df: DataFrame, con, sql: str, tol: float = 1e-6):
    """Same columns, same row count, same rows (floats within ``tol``, order ignored)."""
    got = spark_rows(df)
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = _rows(rel.fetchall())
    assert df.columns == want_cols, (df.columns, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(a), abs(b)), (g, w)
            else:
                assert a == b, (g, w)


TABLE_NAMES = ("weather_sites", "region_weights", "weather_archive", "weather_payloads",
               "market_payloads", "market_areas", "scenarios", "workbook_cells")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view, clock on UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
