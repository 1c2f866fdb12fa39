"""Reference SQL for the published queries, as DuckDB statements over views named
after the tables (``shop_sales``, ``sales_snapshots``, ...).

Each ``sql/<query>.sql`` file states what the query of the same name returns, in
plain SQL, so the Spark plan can be checked against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("saleslake.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files("saleslake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
