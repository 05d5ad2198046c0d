"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the Spark query of that
name, written independently and brute-force (cross products, window ranks) in
the DuckDB dialect over views named after the input tables. Tests run both and
compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return resources.files("shelfgraph.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("shelfgraph.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
