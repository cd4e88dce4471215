"""Compare a Spark result with an independent DuckDB statement over the same Parquet tables.

Rows are compared as multisets after normalising types: timestamps become
epoch microseconds, dates ISO text, floating point values are rounded to six
places and arrays become tuples (their order is kept, since it is part of the
answer).
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["movies", "movie_genres", "ratings", "genre_sample", "landing_lines", "rating_arrivals"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        raise TypeError("timestamps must be converted before comparison")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(sql: str, folder: str, tables=TABLES) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(f"SELECT * FROM ({sql})")
    names = [d[0] for d in rel.description]
    types = [str(d[1]) for d in rel.description]
    out = []
    for r in rel.fetchall():
        row = []
        for v, t in zip(r, types):
            if isinstance(v, dt.datetime):
                if v.tzinfo is None:
                    v = v.replace(tzinfo=dt.timezone.utc)
                delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
                v = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
            row.append(_norm(v))
        out.append(tuple(row))
    del names
    return out


def assert_same(df: DataFrame, sql: str, folder: str) -> int:
    got = Counter(spark_rows(df))
    want = Counter(duck_rows(sql, folder))
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows from Spark, {sum(want.values())} expected;\n"
            f"unexpected: {extra}\nmissing: {missing}")
    return sum(got.values())
