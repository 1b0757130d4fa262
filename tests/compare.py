"""Comparing query results as multisets of rows."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

LAKE_TABLES = ("feeds", "landed_files", "file_lines", "line_labels", "raw_personas",
               "raw_domicilios", "cur_personas_history", "catalog_columns")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def canon(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(lake_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LAKE_TABLES:
        path = os.path.join(lake_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cols = ", ".join(f'"{c}"' for c in columns)
    return canon(con.execute(f"SELECT {cols} FROM ({sql}) q").fetchall())


def spark_rows(df) -> list[tuple]:
    return canon(tuple(r) for r in df.collect())


def diff(expected: list[tuple], got: list[tuple], limit: int = 5) -> str:
    e, g = Counter(expected), Counter(got)
    missing = list((e - g).elements())[:limit]
    extra = list((g - e).elements())[:limit]
    return f"missing {sum((e - g).values())}: {missing}\nextra {sum((g - e).values())}: {extra}"
