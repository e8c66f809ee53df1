"""DuckDB statements that state, independently of Spark, what some queries return.

Each ``<query>.sql`` file reads the source tables as views named after them
(``bronze_sales``, ``copy_runs``, ...).  The test suite runs them and compares
the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have a statement."""
    return sorted(p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The DuckDB statement for query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
