"""Compare a Spark DataFrame with a DuckDB statement over the same landed tables."""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con


def norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=9):
    return [tuple(norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql, digits=9):
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x, digits) for x in r) for r in rel.fetchall()]


def assert_same(df, sql, tables_dir, ordered=False, digits=9):
    con = duck(tables_dir)
    cols, expected = rows_of_duck(con, sql, digits)
    got = rows_of_spark(df, digits)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (
            f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
