"""Plain-SQL statements of what the reports return.

Each ``sql/<report>.sql`` file states one report over the source tables
(registered as views under their table names) in DuckDB's dialect. They
are independent restatements used to test the Spark plans, not code the
plans run.
"""

from __future__ import annotations

from importlib import resources


def report_sql() -> dict[str, str]:
    """Report name -> SQL text, for every report that has one."""
    folder = resources.files(__package__) / "sql"
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
