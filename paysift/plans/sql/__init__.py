"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named after the job it describes and reads the tables as views under their
own names. The test suite runs the job and its reference SQL on the same data and compares
the results; the SQL is not used by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL for job ``name``, or None when there is none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
