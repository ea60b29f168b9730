"""Comparing a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["trade_executions", "trade_documents", "holder_watchlist", "prior_scores",
          "registry_snapshots", "landing_files"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "__int__") and type(v).__name__ in ("HUGEINT", "Decimal"):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}" if abs(v) > 1e-300 else "0"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def same_bag(spark_rows, duck_rows, ignore: tuple[int, ...] = ()) -> tuple[bool, str]:
    """True when both row lists hold the same rows, floats within tolerance."""
    a = [tuple(_norm(v) for i, v in enumerate(r) if i not in ignore) for r in spark_rows]
    b = [tuple(_norm(v) for i, v in enumerate(r) if i not in ignore) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)}, duckdb {len(b)}"
    a.sort(key=_sort_key)
    b.sort(key=_sort_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"first difference: spark {x} vs duckdb {y}"
    return True, ""
