"""Helpers shared by the tests: small line tables and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import Row


def lines_df(spark, lines, file="/t/f.txt"):
    """A raw line table from Python strings, offsets counted in UTF-8 bytes."""
    rows, offset = [], 0
    for line in lines:
        rows.append((file, offset, line))
        offset += len(line.encode("utf-8")) + 1 if line is not None else 1
    return spark.createDataFrame(rows, "file string, offset bigint, line string")


def _value(v):
    if isinstance(v, Row):
        return tuple(sorted((k, _value(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows):
    """Rows as a sorted list of comparable tuples (order ignored)."""
    out = [tuple(_value(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((0, "") if x is None else (1, repr(x)) for x in r))


def duck(data_dir: str):
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con
