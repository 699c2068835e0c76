"""Compare a Spark DataFrame with the result of a DuckDB SQL text.

Both sides are read into Python values, normalised (instants to naive UTC,
doubles rounded to 6 decimals, arrays and structs to tuples) and compared
as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def sql_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def compare(df, con, sql: str, limit: int = 5):
    """Return a list of problems (empty when the results agree)."""
    scols, srows = spark_rows(df)
    dcols, drows = sql_rows(con, sql)
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: spark {scols} vs sql {dcols}")
        return problems
    a, b = Counter(srows), Counter(drows)
    if a != b:
        only_s = list((a - b).elements())
        only_d = list((b - a).elements())
        problems.append(f"rows differ: {len(srows)} spark vs {len(drows)} sql; "
                        f"{len(only_s)} only in spark, {len(only_d)} only in sql")
        for r in sorted(only_s, key=repr)[:limit]:
            problems.append(f"  spark: {r}")
        for r in sorted(only_d, key=repr)[:limit]:
            problems.append(f"  sql:   {r}")
    return problems
