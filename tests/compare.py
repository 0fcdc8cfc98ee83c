"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("lake_files", "image_files", "detector_results", "export_lines", "channel_posts", "scrape_settings")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("dict", tuple(sorted((k, norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    return ("v", v)


def as_key(row) -> tuple:
    return tuple(norm(v) for v in row)


def _coarse(k):
    if isinstance(k, tuple) and len(k) == 2 and k[0] == "num" and isinstance(k[1], float):
        return ("num", round(k[1], 3))
    if isinstance(k, tuple):
        return tuple(_coarse(x) for x in k)
    return k


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a[0] == "num" and b[0] == "num" and isinstance(a[1], float) and isinstance(b[1], float):
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_rows, ref_rows, ordered: bool = False) -> str | None:
    """None when equal as multisets (or sequences when ordered), else a short difference report.

    Doubles compare with a small tolerance, since sums may be added in a different order.
    """
    a = [as_key(r) for r in spark_rows]
    b = [as_key(r) for r in ref_rows]
    if not ordered:
        a = sorted(a, key=lambda k: repr(_coarse(k)))
        b = sorted(b, key=lambda k: repr(_coarse(k)))
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return None
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return f"spark rows {len(a)} vs reference {len(b)}; only spark: {only_a}; only reference: {only_b}"
