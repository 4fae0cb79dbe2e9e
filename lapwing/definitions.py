"""Reference SQL definitions of the jobs that return exact results.

The queries are in the ``sql`` directory next to each job's code. They run on DuckDB against views
named after the source tables and serve as documentation and test oracles; they do not scale. A
``{name}`` placeholder expands to the query of that name, in parentheses.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> list[str]:
    return sorted(_SQL_FILES)


def load_definition(name: str) -> str:
    """Load the named query and recursively expand its placeholders."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )
