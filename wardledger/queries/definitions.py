"""Reference DuckDB SQL defining the results of the exact queries, independently of the Spark code.

Each file in ``sql`` is one SELECT over the raw tables. A ``-- uses: a, b`` line declares
dependencies on other files, whose results become available as CTEs with those names.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definition(name: str) -> str:
    """Load ``sql/<name>.sql`` as a self-contained statement."""
    return prepend_ctes(_read_sql_file(name))


def prepend_ctes(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs in a WITH clause."""
    dependencies = _resolve_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _resolve_dependencies(query: str) -> dict[str, str]:
    dependencies = {}
    for names in _USES_PATTERN.findall(query):
        for name in names.split(", "):
            dependencies |= _resolve_dependencies(_read_sql_file(name)) | {
                name: _read_sql_file(name)
            }
    return dependencies


def _read_sql_file(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
