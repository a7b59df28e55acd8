"""Order-insensitive comparison of result rows with float tolerance.

NaN equals NaN, null equals null, and the two are kept apart; lists compare
element by element; aware timestamps are compared in UTC.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

REL = 1e-6
ABS = 1e-6


def norm(x):
    if isinstance(x, dt.datetime) and x.tzinfo is not None:
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(x, (list, tuple)):
        return [norm(e) for e in x]
    if hasattr(x, "tolist"):
        return norm(x.tolist())
    return x


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= ABS + REL * max(abs(fa), abs(fb))
    return a == b


def sort_key(row, key_idx):
    out = []
    for i in key_idx:
        v = row[i]
        if v is None:
            out.append((0, 0))
        elif isinstance(v, float) and math.isnan(v):
            out.append((2, 0))
        elif isinstance(v, list):
            out.append((1, str(v)))
        else:
            out.append((1, v))
    return out


def compare_rows(got, want, key_idx) -> list[str]:
    """Differences between two row lists (empty when they agree)."""
    g = sorted((norm(list(r)) for r in got), key=lambda r: sort_key(r, key_idx))
    w = sorted((norm(list(r)) for r in want), key=lambda r: sort_key(r, key_idx))
    if len(g) != len(w):
        return [f"row count {len(g)} != {len(w)}"]
    diffs = []
    for a, b in zip(g, w):
        if not all(close(x, y) for x, y in zip(a, b)):
            diffs.append(f"{a[:6]} != {b[:6]}")
            if len(diffs) > 5:
                break
    return diffs


def duck(data_dir: str, tables) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
