"""Compare a Spark result with a DuckDB statement over the same stored tables, as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["log_records", "firewall_lines", "access_lines", "threat_history", "geo_ranges", "alert_channels"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.unix_date(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(cols).collect()]


def _duck_rows(con, sql: str, df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        q = '"' + f.name + '"'
        if isinstance(f.dataType, T.TimestampType):
            cols.append(f"epoch_us({q})")
        elif isinstance(f.dataType, T.DateType):
            cols.append(f"CAST(datediff('day', DATE '1970-01-01', {q}) AS INTEGER)")
        else:
            cols.append(q)
    return con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) q").fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def differences(df: DataFrame, con, sql: str) -> tuple[Counter, Counter]:
    """(rows only Spark returned, rows only DuckDB returned)."""
    got = Counter(tuple(_norm(v) for v in r) for r in _spark_rows(df))
    ref = Counter(tuple(_norm(v) for v in r) for r in _duck_rows(con, sql, df))
    return got - ref, ref - got
