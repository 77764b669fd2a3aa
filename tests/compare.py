"""Compare a DataFrame with a DuckDB query over the same Parquet folder, as bags of
rows (order ignored, floats to 6 decimals, decimals by value)."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (datetime.datetime, datetime.date, bool, int, str)):
        return v
    return v


def rows_of(seq):
    out = [tuple(norm(x) for x in r) for r in seq]
    return sorted(out, key=repr)


def assert_same(df, folder: str, sql: str, check_names: bool = True):
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = rows_of(res.fetchall())
    actual = rows_of(df.collect())
    if check_names:
        assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"\nactual   {a}\nexpected {e}"
