"""Compare a Spark result with a DuckDB statement over the same input tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLES = ["order_lines", "landing_csv", "returned_orders", "region_managers", "postal_fixes", "customer_accounts"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.exists(f"{folder}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _norm(v):
    """Sort key of a value, whichever number type holds it."""
    return float(v) if isinstance(v, Decimal) else _plain(v)


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _same(got, expected) -> bool:
    """Sums and counts must be equal; a ratio, which DuckDB divides as doubles, may be one unit off in its last place."""
    if got == expected:
        return True
    if not isinstance(expected, float) or got is None:
        return False
    unit = 10.0 ** got.as_tuple().exponent if isinstance(got, Decimal) else 1e-9 * max(1.0, abs(expected))
    return abs(float(got) - expected) <= unit * 1.0001


def compare(spark_rows, columns, con, sql):
    """Return a list of differences (empty when equal, ignoring row order)."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    missing = [c for c in names if c not in columns]
    if missing:
        return [f"missing columns {missing}"]
    expected = sorted(res.fetchall(), key=lambda r: _key(map(_norm, r)))
    got = sorted([tuple(r[c] for c in names) for r in spark_rows], key=lambda r: _key(map(_norm, r)))
    problems = [] if len(got) == len(expected) else [f"row count {len(got)} != {len(expected)}"]
    for a, b in zip(got, expected):
        if not all(_same(_plain(x), _plain(y)) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
        if len(problems) > 5:
            break
    return problems
