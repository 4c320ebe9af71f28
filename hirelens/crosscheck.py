"""Reference queries in plain DuckDB SQL, used to cross-check Spark results.

Each statement is stored in a ``.sql`` file next to the code it checks and reads the input tables by name.
A ``{{name}}`` placeholder includes the statement from ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    """Return a mapping from statement name to SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_sql_template(sql: str) -> str:
    """Recursively expand every ``{{name}}`` placeholder in ``sql``."""
    return re.sub(r"\{\{(\w+)}}", lambda match: get_crosscheck_sql(match[1]), sql)


def get_crosscheck_sql(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    return render_sql_template(sql_files()[name].read_text(encoding="utf-8").strip())
