"""Comparing a Spark DataFrame with the result of reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["edit_log", "edit_events", "corpus_lines", "tally_lines", "article_history"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def assert_same(df: DataFrame, sql: str, tables_dir: str, ordered: bool = False, digits: int = 9) -> None:
    """Assert that ``df`` and ``sql`` return the same columns and rows."""
    con = duck(tables_dir)
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    want = [tuple(_norm(v, digits) for v in r) for r in rel.fetchall()]
    got = [tuple(_norm(v, digits) for v in r) for r in _spark_rows(df)]
    if ordered:
        assert got == want
    else:
        gc, wc = Counter(got), Counter(want)
        missing = list((wc - gc).elements())[:5]
        extra = list((gc - wc).elements())[:5]
        assert gc == wc, f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}"
