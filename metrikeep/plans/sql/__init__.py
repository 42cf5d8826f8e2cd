"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

The statements favor simplicity over scalability, which makes them a useful correctness check. A
`{{name}}` placeholder expands to `name.sql` as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).parent


def load_statements(sql_dir: Path = FOLDER) -> dict[str, str]:
    """Load the SQL statements in `sql_dir`, keyed by name, with includes expanded."""
    return {file.stem: _expand_includes(file) for file in sorted(sql_dir.glob("*.sql"))}


def _expand_includes(file: Path) -> str:
    def render_subquery(placeholder: re.Match) -> str:
        return f"(\n{_expand_includes(FOLDER / f'{placeholder[1]}.sql')})"

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, file.read_text(encoding="utf-8"))
