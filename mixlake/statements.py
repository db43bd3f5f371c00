"""Load reference SQL statements, in the DuckDB dialect, that define the expected query results.

Each statement lives in the ``sql`` directory next to the code it describes and is implemented independently, so
comparing their results tests both. A statement can use another as a subquery via a ``${name}`` placeholder.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def expand_statement(sql: str, *search_dirs: Path) -> str:
    """Expand the placeholders in ``sql`` into subqueries loaded from ``search_dirs`` or the package."""
    template = Template(sql)
    return template.safe_substitute(
        {
            name: f"(\n{load_statement(name, *search_dirs)})"
            for name in template.get_identifiers()
        }
    )


def load_statement(name: str, *search_dirs: Path) -> str:
    """Load the SQL statement ``name`` and recursively expand its placeholders."""
    for directory in (*search_dirs, _PACKAGE_DIR):
        for path in directory.rglob(f"{name}.sql"):
            return expand_statement(path.read_text(encoding="utf-8"), *search_dirs)
    raise KeyError(f"No SQL statement is called {name}")
