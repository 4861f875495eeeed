"""Reference SQL that the tests use to verify query results.

Each query has one DuckDB SQL file, written for simplicity rather than scalability.
A ``{{name}}`` placeholder expands to the contents of ``sql/shared/name.sql``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_sql_definitions(sql_dir: Path = _SQL_DIR) -> dict[str, str]:
    """Return the available SQL definitions with includes expanded, keyed by query name."""
    return {
        path.stem: _expand_sql_includes(path) for path in sorted(sql_dir.glob("*.sql"))
    }


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: _expand_sql_includes(_SQL_DIR / "shared" / f"{match[1]}.sql"),
        sql,
    )
