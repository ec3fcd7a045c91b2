"""Reference definitions of the queries in plain SQL for DuckDB.

Each subpackage's ``sql/<name>.sql`` is a single SELECT over the source datasets and other
definitions, referenced by name. A ``-- reads A for B`` directive substitutes definition A wherever
those dependencies reference B. The definitions are written for clarity, not speed, and the tests
compare the Spark results against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION = re.compile(r"^-- reads (\w+) for (\w+)$", re.MULTILINE)


def build_definition_sql(name: str, **extra_definitions: str) -> str:
    """Build a single SQL statement for definition ``name``, with its dependencies as CTEs.

    ``extra_definitions`` supplies additional definitions by name.
    """
    definitions = _load_sql_files() | extra_definitions
    substitutions = {old: new for new, old in _SUBSTITUTION.findall(definitions[name])}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in substitutions or (
            cte_name != name and _SUBSTITUTION.search(definitions[cte_name])
        ):
            ctes[cte_name] = build_definition_sql(
                substitutions.get(cte_name, cte_name), **extra_definitions
            )
            return
        for dependency in _TABLE_REFERENCE.findall(definitions[cte_name]):
            if dependency in definitions and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = definitions[cte_name]

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def is_defined(name: str) -> bool:
    """Return whether a SQL definition called ``name`` exists."""
    return name in _load_sql_files()


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
