"""DuckDB reference queries for verifying the named queries independently of the Spark code.

The SQL files live in the `crosscheck/` directory next to each query's code and favour readability
over speed. They read the raw feeds by name and reference each other as `{name}`.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in Path(__file__).parent.glob("*/crosscheck/*.sql")
}
_CTE_REFERENCE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def has_crosscheck(name: str) -> bool:
    """Return whether the named query has reference SQL. Estimates and models have none."""
    return name in _SQL_FILES


def build_crosscheck_sql(name: str) -> str:
    """Build a self-contained reference SQL statement for the named query."""
    return expand_ctes(f"SELECT * FROM {{{name}}}")


def expand_ctes(statement: str) -> str:
    """Recursively resolve `{name}` references and prepend them to the statement as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_reference(match: re.Match) -> str:
        name = match[1]
        if name not in ctes:
            ctes[name] = _CTE_REFERENCE_PATTERN.sub(
                resolve_reference, _SQL_FILES[name].read_text(encoding="utf-8")
            )
        return name

    body = _CTE_REFERENCE_PATTERN.sub(resolve_reference, statement)
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH RECURSIVE {cte_definitions}\n{body}"
