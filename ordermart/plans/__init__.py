"""Logical plans of the data mart: dimensions, facts, questions and jobs.

Several queries ship with a DuckDB statement of what they return
(``<query>.sql`` beside this file); the test-suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement stating what query ``name`` returns, if there is one."""
    f = resources.files(__name__) / f"{name}.sql"
    return f.read_text(encoding="utf-8") if f.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
