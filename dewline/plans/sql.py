"""Reference implementations of the jobs as plain DuckDB SQL over the input tables.

Each query is stored next to its job in a file of the same name and assumes default parameters.
Queries are written for clarity rather than scale. A ``{{name}}`` placeholder expands to another
job's query or to one of the shared views in ``views``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the job has a reference query. Approximations and fitted models have none."""
    return name in _SQL_FILES


def render_sql(name: str) -> str:
    """Return the query with all placeholders recursively expanded."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
