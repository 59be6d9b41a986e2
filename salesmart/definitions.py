"""Reference SQL definitions of the reports, in DuckDB's dialect.

Each ``<name>.sql`` file is stored next to its Spark implementation. It defines the expected
result as simply as possible, ignoring scalability, and the tests compare the two. A ``-- uses:``
directive lists the definitions that a statement depends on. ``as_time``, ``as_double``,
``as_integer``, ``as_cents`` and ``as_days`` are macros that expand to the expressions below.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_CALL = re.compile(r"\b(as_\w+)\(([^()]+)\)")

_WHITESPACE_PATTERN = "[[:space:]]*"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d?-\d\d?(?:[ T](?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d+)?)?)?"
)
_FINITE_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_NUMBER_PATTERN = rf"{_FINITE_NUMBER_PATTERN}|[+-]?(?i:nan|inf|infinity)"


def _regexp_extract_sql(pattern: str) -> str:
    return f"regexp_extract(@, '^{_WHITESPACE_PATTERN}({pattern}){_WHITESPACE_PATTERN}$', 1)"


# SQL template for each macro, with @ as the argument placeholder.
_MACROS = {
    "as_time": (
        f"CASE WHEN {_regexp_extract_sql(_TIMESTAMP_PATTERN)} >= '0001' THEN TRY_CAST({_regexp_extract_sql(_TIMESTAMP_PATTERN)} AS TIMESTAMP) END"
    ),
    "as_double": f"TRY_CAST({_regexp_extract_sql(_NUMBER_PATTERN)} AS DOUBLE)",
    "as_integer": f"TRY_CAST(round(TRY_CAST({_regexp_extract_sql(_FINITE_NUMBER_PATTERN)} AS DOUBLE)) AS INTEGER)",
    "as_cents": "CAST(TRY_CAST(CAST(@ AS VARCHAR) AS DECIMAL(30, 2)) * 100 AS BIGINT)",
    "as_days": "(epoch(@) / 86400)",
}


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order."""
    dependencies = []
    for line in _USES_DIRECTIVE.findall(statement):
        for name in line.split(", "):
            dependencies += [*_resolve_dependencies(_load_statements()[name]), name]
    return list(dict.fromkeys(dependencies))


def inline_dependencies(statement: str) -> str:
    """Inline a statement's dependencies as CTEs so that it reads only ``raw_*`` tables."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(statement)
    ]
    if ctes:
        statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
    statement = _USES_DIRECTIVE.sub("", statement)
    return _MACRO_CALL.sub(
        lambda match: _MACROS[match[1]].replace("@", match[2]), statement
    )


def get_sql_definition(name: str) -> str:
    """Return the self-contained SQL statement for the named report."""
    return inline_dependencies(_load_statements()[name])
