"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file computes one query's result from the stored tables, registered as views
under their own names.  The test-suite runs them in DuckDB and compares the Spark
results with them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
