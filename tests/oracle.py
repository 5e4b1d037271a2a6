"""Comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def rows_of(records, places: int = 4) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in records)


def spark_rows(df, places: int = 4) -> Counter:
    return rows_of([tuple(r) for r in df.collect()], places)


def duck_rows(data_dir: str, sql: str, columns: list[str], places: int = 4) -> Counter:
    con = duck(data_dir)
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    return rows_of(con.execute(f"SELECT {cols} FROM ({sql}) q").fetchall(), places) if rel is not None else Counter()


def assert_same(spark_df, data_dir: str, sql: str, places: int = 4):
    got = spark_rows(spark_df, places)
    want = duck_rows(data_dir, sql, spark_df.columns, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}"
    )
    return sum(got.values())
