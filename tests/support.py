"""Helpers shared by the tests: input folders, DuckDB reference runs, row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

INPUT_TABLES = ("purchases", "purchase_corrections", "customer_locations", "locations")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 input folders."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_rows(sql: str, base_dir: str) -> list[tuple]:
    """Run reference SQL over views named after the input tables of ``base_dir``."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _cell(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(_cell(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_cell(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_cell(v) for v in r) for r in rows), key=lambda r: repr(_sort_key(r)))


def assert_same_rows(actual, expected, tol: float = 1e-6) -> None:
    """Multiset equality of row lists, doubles compared with a tolerance."""
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (ra, re_)
            else:
                assert x == y, (ra, re_)
