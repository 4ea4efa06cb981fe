"""Order-insensitive comparison of a Spark DataFrame with DuckDB SQL over the same tables."""

import datetime as dt
import decimal
import math
import os


def normalize(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def duck(folder: str):
    import duckdb
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{_pattern(folder, f)}')")
    return con


def _pattern(folder: str, f: str) -> str:
    p = os.path.join(folder, f)
    return os.path.join(p, "*.parquet") if os.path.isdir(p) else p


def assert_same(df, con, sql: str):
    got = df.collect()
    res = con.execute(sql)
    want_cols = [c[0].lower() for c in res.description]
    want = res.fetchall()
    assert [c.lower() for c in df.columns] == want_cols
    a, b = rows_of(got), rows_of(want)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark: {list(sa - sb)[:3]}; "
                             f"only in SQL: {list(sb - sa)[:3]}")
