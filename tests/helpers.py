"""Result comparison helpers for the tests."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view of its own name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def assert_same_rows(df, con, sql: str) -> None:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = normalized(result.fetchall())
    assert df.columns == names, (df.columns, names)
    actual = spark_rows(df)
    if actual != expected:
        missing = [r for r in expected if r not in actual][:5]
        extra = [r for r in actual if r not in expected][:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected\nmissing: {missing}\nextra: {extra}"
        )
