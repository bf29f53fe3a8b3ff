"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("scenes", "draws", "transects", "chip_files", "experiments", "epoch_log", "chip_scores")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places=6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places) + 0.0
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), places)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), places)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    return value


def rows_of_spark(df, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql, places=6):
    res = con.execute(sql)
    return sorted((tuple(_norm(v, places) for v in r) for r in res.fetchall()), key=repr)


def assert_matches(df, sql, folder, places=6):
    got = rows_of_spark(df, places)
    want = rows_of_sql(duck(folder), sql, places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"row differs:\n got  {a}\n want {b}"
