"""Compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["payments", "feed_lines", "checker_config", "model_responses", "fraud_reports"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return ("f", v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return ("t", v.value)
    try:
        if pd.isna(v):
            return ("~null",)
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", v)
    if hasattr(v, "isoformat"):
        return ("t", pd.Timestamp(v).value)
    return ("s", str(v))


def _integral(x):
    return x[0] == "f" and float(x[1]).is_integer()


def _sort_key(row):
    exact = tuple(("f", int(x[1])) if _integral(x) else x for x in row if x[0] != "f" or _integral(x))
    approx = tuple(("f", float(f"{x[1]:.6g}")) for x in row if x[0] == "f" and not _integral(x))
    return (exact, approx)


def rows(df: pd.DataFrame) -> list:
    cols = list(df.columns)
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.to_dict("records")), key=_sort_key)


def _same(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "a" and b[0] == "a":
        return len(a[1]) == len(b[1]) and all(_same(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def compare(spark_df, base_dir: str, sql: str) -> tuple[bool, str]:
    got = spark_df.toPandas()
    want = duck(base_dir, sql)
    if list(got.columns) != list(want.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    g, w = rows(got), rows(want)
    if len(g) == len(w) and all(all(_same(x, y) for x, y in zip(r1, r2)) for r1, r2 in zip(g, w)):
        return True, f"{len(g)} rows"
    gs, ws = set(g), set(w)
    return False, (
        f"{len(g)} vs {len(w)} rows; only spark {len(gs - ws)} e.g. {sorted(gs - ws, key=_sort_key)[:2]};"
        f" only oracle {len(ws - gs)} e.g. {sorted(ws - gs, key=_sort_key)[:2]}"
    )
