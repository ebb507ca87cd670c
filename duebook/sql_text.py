"""Reference SQL for the jobs, in DuckDB's dialect.

Each package has a ``sql`` directory with one file per job. The jobs never run this SQL; the tests
use it to verify their results. A ``{{name}}`` placeholder expands to the query with that name.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_names() -> list[str]:
    return sorted(_FILES)


def load_sql(name: str) -> str:
    """Load the query ``name``, recursively expanding its placeholders into subqueries."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
