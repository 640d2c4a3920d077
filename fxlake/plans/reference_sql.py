"""Reference SQL of queries whose result plain SQL can state.

Each ``sql/NAME.sql`` file computes, over views named like the input tables,
what the query of the same name returns.  The files are written for DuckDB
and serve as an independent statement of each query's meaning in tests.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    """Query name to reference SQL text."""
    folder = resources.files("fxlake.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
