"""Reference implementations of the queries in plain SQL that DuckDB can run.

Each package keeps its statements in a `sql` folder. They favor obvious correctness over performance, and the tests
compare the Spark jobs against them. A statement reads its input tables by name, and `{name}` includes another
statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def load_specification(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    [sql_path] = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return _INCLUDE_PATTERN.sub(
        lambda m: f"(\n{load_specification(m[1])})",
        sql_path.read_text(encoding="utf-8"),
    )
