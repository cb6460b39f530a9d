"""Reference SQL queries for cross-checking job results with DuckDB.

Each subpackage stores a job's query in `sql/<job>.sql`. The queries read the tables in a data
directory as views. An `-- include <subpackage>/<name>` line expands to the shared common table
expressions in `<subpackage>/sql/<name>.sql`.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_INCLUDE_PATTERN = re.compile(r"^-- include (\w+)/(\w+)$", re.MULTILINE)


def expected_sql(job: Callable) -> str | None:
    """Return the reference query for `job`, or None if it has no SQL equivalent."""
    source = _sql_resource(job.__module__.split(".")[1], job.__name__)
    return _expand(source) if source.is_file() else None


def _sql_resource(subpackage: str, name: str) -> Traversable:
    return files(__package__) / subpackage / "sql" / f"{name}.sql"


def _expand(source: Traversable) -> str:
    sql = source.read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand(_sql_resource(*match.groups())), sql
    )
