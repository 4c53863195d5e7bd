"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = (
    "granule_catalog", "collections", "track_points", "granule_arrays", "float_profiles", "saved_levels",
    "outlines", "dem_cells", "quicklook_feed", "delivered_files", "pass_points",
)


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (2, v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _round_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((2, round(v, 6)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, str(v)))
    return tuple(out)


def compare(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> tuple[bool, str]:
    """True when both engines return the same multiset of rows (floats within tolerance)."""
    cols, drows = duck_rows(data_dir, sql)
    scols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in scols]:
        return False, f"columns differ: spark {scols} vs sql {cols}"
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    if len(srows) != len(drows):
        return False, f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    srows.sort(key=_round_key)
    drows.sort(key=_round_key)
    for a, b in zip(srows, drows):
        if not _close(a, b, rel):
            return False, f"first difference:\n spark {a}\n sql   {b}"
    return True, f"{len(srows)} rows equal"
