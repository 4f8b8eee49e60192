"""Loader for the SQL statements stored alongside the jobs as independent reference implementations."""

import re
from pathlib import Path

_PLANS_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(path.stem for path in _PLANS_DIR.glob("*/*.sql"))


def load_statement(name: str) -> str:
    """Load a DuckDB statement, expanding ``{{other}}`` includes. The SQL expects views named after the tables."""
    (path,) = _PLANS_DIR.glob(f"*/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_statement(match[1])})",
        path.read_text(encoding="utf-8"),
    )
