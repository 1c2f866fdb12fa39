"""Comparison helpers: Spark results against DuckDB results, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["shop_sales", "sales_snapshots", "sales_inserts", "sales_records",
          "lake_objects", "catalog_tables", "insert_files", "web_sales", "sales_2023", "sales_archive",
          "regions_ref"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    """Integers and decimals as exact decimals, so that 1, 1.0 and 1.00 are equal and nothing else is."""
    if v is None or isinstance(v, (bool, float, str)):
        return v
    if isinstance(v, (int, Decimal)):
        return Decimal(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    """Sorts by exact values first: floats may differ in their last digits."""
    return ([repr(v.normalize()) if isinstance(v, Decimal) else repr(v) for v in row if not isinstance(v, float)],
            [v for v in row if isinstance(v, float)])


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_equal(spark_rows, duck_rows, ordered=False):
    """Compares rows as multisets, or in order; only floats may differ by rounding."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b), f"{a} != {b}"
