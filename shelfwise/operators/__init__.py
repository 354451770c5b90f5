"""Report, check, load and change jobs, one module per family.

Where a job's result can be stated in plain SQL, the statement sits beside
the module as `<job name>.sql`, written for DuckDB over the same tables; the
test suite runs both and compares them row for row.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """The SQL statement that states what job `name` returns, if there is one."""
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
