"""Independent reference implementations of the queries in DuckDB SQL, over views named after the tables.

Each `sql/<query>.sql` file holds one statement. An `-- include: <name>` line expands to the common table
expressions in `sql/shared/<name>.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def load_sql_statements() -> dict[str, str]:
    """Load the available reference SQL statements, keyed by query name."""
    return {
        path.stem: _expand_includes(path) for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def _expand_includes(path: Path) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(_SQL_DIR / "shared" / f"{match[1]}.sql"),
        path.read_text("utf-8").strip(),
    )
