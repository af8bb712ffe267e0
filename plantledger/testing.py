"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

from plantledger.schemas import FEEDS

SPARK_TO_CANON = {
    "string": "string", "double": "double", "bigint": "bigint", "int": "int", "date": "date",
    "timestamp": "timestamp", "boolean": "boolean", "array<string>": "array<string>",
}
DUCK_TO_CANON = {
    "VARCHAR": "string", "DOUBLE": "double", "BIGINT": "bigint", "INTEGER": "int", "DATE": "date",
    "TIMESTAMP": "timestamp", "TIMESTAMP WITH TIME ZONE": "timestamp", "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
}


def duckdb_connection(feeds_dir: str):
    """An in-memory DuckDB with each feed registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(feeds_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def compare(df: DataFrame, con, sql: str) -> dict:
    """Columns, types and rows (as multisets) of a Spark result against SQL."""
    rel = con.execute(sql)
    d_cols = [d[0] for d in rel.description]
    d_types = [DUCK_TO_CANON.get(str(d[1]), str(d[1])) for d in rel.description]
    d_rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    s_cols = df.columns
    s_types = [SPARK_TO_CANON.get(t, t) for _, t in df.dtypes]
    s_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    out = {
        "columns_match": s_cols == d_cols,
        "types_match": s_types == d_types,
        "rows": (len(s_rows), len(d_rows)),
        "exact": Counter(s_rows) == Counter(d_rows),
    }
    if not out["columns_match"]:
        out["columns"] = (s_cols, d_cols)
    if not out["types_match"]:
        out["types"] = [(c, a, b) for c, a, b in zip(s_cols, s_types, d_types) if a != b]
    if not out["exact"]:
        a, b = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
        close = len(a) == len(b) and all(
            len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(a, b)
        )
        out["close"] = close
        extra = Counter(s_rows) - Counter(d_rows)
        missing = Counter(d_rows) - Counter(s_rows)
        out["spark_only"] = list(extra.elements())[:3]
        out["sql_only"] = list(missing.elements())[:3]
    out["ok"] = out["columns_match"] and out["types_match"] and (out["exact"] or out.get("close", False))
    return out
