"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("zones", "buildings", "request_log", "attempt_log", "metric_log", "counter_log")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _cell(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, float):
        return float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.9g}")
        if isinstance(v, tuple):
            return (2, repr(tuple(k(x) for x in v)))
        return (3, repr(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel, abs_):
    if isinstance(a, float) and isinstance(b, (int, float)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(b, float) and isinstance(a, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return sorted(out, key=_sort_key)


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    out = [tuple(_cell(r[c]) for c in columns) for r in sdf.collect()]
    return sorted(out, key=_sort_key)


def assert_same(sdf, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9, columns: list[str] | None = None):
    columns = columns or list(sdf.columns)
    assert sorted(columns) == sorted(expected.columns) or set(columns) <= set(expected.columns), (
        f"columns differ: {sdf.columns} vs {list(expected.columns)}"
    )
    got = spark_rows(sdf, columns)
    exp = rows_of(expected, columns)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e, rel, abs_), f"row differs:\n got {g}\n exp {e}"
