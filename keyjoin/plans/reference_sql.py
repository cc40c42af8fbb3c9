"""Reference SQL kept beside the jobs, as an independent statement of their results.

Each ``sql/<job>.sql`` file computes, in plain DuckDB-dialect SQL over views
named after the tables, the rows the job of that name must return. The test
suite runs both and compares the results as multisets.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return resources.files("keyjoin.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    root = resources.files("keyjoin.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))
