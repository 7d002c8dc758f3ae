"""Comparing a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import calendar
import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["variety", "replacement", "cart_box", "cart_box_item", "cart_box_update",
          "stream_messages", "box_export_json"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc)
        return calendar.timegm(v.utctimetuple()) * 10**6 + v.microsecond
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return df.columns, [tuple(_norm(x) for x in r) for r in rows]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}; has {names}"
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def diff(spark_df: DataFrame, con, sql: str, limit: int = 5) -> str | None:
    """None when both give the same multiset of rows, else a short description."""
    columns, got = spark_rows(spark_df)
    want = duck_rows(con, sql, columns)
    if Counter(got) == Counter(want):
        return None
    gs, ws = set(got), set(want)
    extra = sorted(gs - ws, key=_key)[:limit]
    lost = sorted(ws - gs, key=_key)[:limit]
    return (f"rows spark={len(got)} duckdb={len(want)}; columns={columns}\n"
            f"only in spark: {extra}\nonly in duckdb: {lost}")
