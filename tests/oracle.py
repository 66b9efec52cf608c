"""Comparison of a DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TABLES = ("sheet_exports", "journal_rows", "sector_listings")

_DUCK_TYPES = {
    T.IntegerType: "INTEGER", T.LongType: "BIGINT", T.StringType: "VARCHAR", T.BooleanType: "BOOLEAN",
    T.DateType: "DATE", T.TimestampNTZType: "TIMESTAMP", T.DoubleType: "DOUBLE",
}


def duck_type(dt: T.DataType) -> str:
    if isinstance(dt, T.DecimalType):
        return f"DECIMAL({dt.precision},{dt.scale})"
    if isinstance(dt, T.ArrayType):
        return duck_type(dt.elementType) + "[]"
    return _DUCK_TYPES[type(dt)]


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("n", "")
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", repr(v))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (_dt.datetime, _dt.date)):
        return ("t", v.isoformat())
    return ("v", v)


def _key(row) -> str:
    return repr(row)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    rel = con.sql(sql)
    rows = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    return rel.columns, [str(t) for t in rel.types], rows


def assert_matches_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Asserts equal column names, types and rows (as multisets); returns the row count."""
    cols, types, expected = sql_rows(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    mine = [duck_type(f.dataType) for f in df.schema.fields]
    assert mine == types, list(zip(cols, mine, types))
    got = rows_of(df)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:3]
        extra = [r for r in got if r not in set(expected)][:3]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
    return len(got)
