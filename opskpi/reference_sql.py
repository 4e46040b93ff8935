"""Independent DuckDB statements of the jobs, used to check the Spark results.

Each file in `opskpi/operators/sql/` is named after the job it states and reads views named
after the source tables. The statements are written from the job definitions directly, without
sharing code with the Spark operators, so a mistake in one shows up as a difference.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "operators", "sql")


def load(name: str) -> str:
    """The DuckDB statement of job `name`."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def load_all() -> dict[str, str]:
    """Every DuckDB statement, by job name."""
    return {f[:-4]: load(f[:-4]) for f in sorted(os.listdir(SQL_DIR)) if f.endswith(".sql")}
