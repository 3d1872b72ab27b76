"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is an independent statement of a job's result in
DuckDB's dialect, over views named like the input tables. The tests run both
and compare the rows; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    folder = resources.files("freightlens.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
