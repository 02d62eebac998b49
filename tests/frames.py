"""Helpers to compare a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["assets", "feed_symbols", "feed_messages", "landed_ticks", "model_snapshots", "container_stats"]


def duck(data_dir: str, zone: str = "UTC") -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each stored table registered as a view."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone='{zone}'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif str(s.dtype).startswith("datetime64"):
            out[c] = pd.to_datetime(s)
            if getattr(out[c].dt, "tz", None) is not None:
                out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s) and any(hasattr(v, "year") for v in s.dropna().head(5)):
            conv = pd.to_datetime(s, utc=True)
            out[c] = conv.dt.tz_localize(None)
    return out


def mismatches(spark_rows: pd.DataFrame, duck_rows: pd.DataFrame, key: list[str] | None, tol: float = 1e-6) -> list[str]:
    """Differences between two results, matched on ``key``; empty when equal.

    With ``key`` None the results have no key and are compared as multisets
    of rows (values compared exactly).
    """
    a = _normal(spark_rows)
    b = _normal(duck_rows)
    problems = []
    if sorted(a.columns) != sorted(b.columns):
        return [f"columns differ: {sorted(a.columns)} vs {sorted(b.columns)}"]
    if key is None:
        cols = sorted(a.columns)
        left = sorted(tuple(str(v) for v in r) for r in a[cols].itertuples(index=False))
        right = sorted(tuple(str(v) for v in r) for r in b[cols].itertuples(index=False))
        if left != right:
            extra = len(set(left) - set(right))
            problems.append(f"rows differ: spark {len(left)}, sql {len(right)}, {extra} spark rows not in sql")
        return problems
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    if key:
        dup = a.duplicated(subset=key).sum()
        if dup:
            problems.append(f"spark result has {dup} repeated keys")
    m = a.merge(b, on=key, how="outer", suffixes=("_s", "_d"), indicator=True) if key else None
    if m is None:
        return problems
    only = m[m["_merge"] != "both"]
    if len(only):
        problems.append(f"{len(only)} keys on one side only, e.g. {only[key + ['_merge']].head(3).to_dict('records')}")
    both = m[m["_merge"] == "both"]
    for c in a.columns:
        if c in key:
            continue
        x, y = both[c + "_s"], both[c + "_d"]
        bad = 0
        example = None
        for i, (u, v) in enumerate(zip(x, y)):
            if _same(u, v, tol):
                continue
            bad += 1
            if example is None:
                example = (both.iloc[i][key].to_dict() if key else i, u, v)
        if bad:
            problems.append(f"column {c}: {bad} values differ, e.g. {example}")
    return problems


def _null(v) -> bool:
    try:
        return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or pd.isna(v)
    except (TypeError, ValueError):
        return False


def _same(u, v, tol: float) -> bool:
    if _null(u) or _null(v):
        return _null(u) and _null(v)
    if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
        return math.isclose(float(u), float(v), rel_tol=tol, abs_tol=tol)
    try:
        if hasattr(u, "item"):
            u = u.item()
        if hasattr(v, "item"):
            v = v.item()
        if isinstance(u, float) or isinstance(v, float):
            return math.isclose(float(u), float(v), rel_tol=tol, abs_tol=tol)
    except (TypeError, ValueError):
        pass
    return pd.Timestamp(u) == pd.Timestamp(v) if hasattr(u, "year") and hasattr(v, "year") else u == v
