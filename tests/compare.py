"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ["order_feed", "extract_lines", "customer_dim", "restaurant_dim", "order_fact", "delivery_fact"]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__ in ("int", "float")), v if v is not None else 0) for v in row)


def _sortable(row):
    return tuple((0, "") if v is None else (1, f"{v:.6f}") if isinstance(v, float) else (1, str(v)) for v in row)


def assert_same_rows(actual, expected, tol: float = 1e-9):
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sortable)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sortable)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and abs(float(x) - float(y)) <= tol, (ra, re_)
            else:
                assert x == y, (ra, re_)
