"""Column name standardization and matching.

Each rule has two implementations: Python for schema field names, and SQL for headers stored as
data.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr

_TOKEN = "[A-Za-z0-9]+"


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def name_list(names: Iterable[str]) -> str:
    """Format ``names`` as a comma-separated list of quoted Spark identifiers."""
    return ", ".join(map(quoted, names))


def sql_string(value: object) -> str:
    """Escape ``value`` as a Spark SQL string literal, for statements that can't take parameters."""
    return (
        "'"
        + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def name_key(name: str) -> str:
    """Return the key used to match a column name: its ASCII letters and digits, lowercased."""
    return "".join(re.findall(_TOKEN, name)).lower()


def name_key_sql(header: str) -> str:
    """Build the SQL equivalent of :func:`name_key`, also usable in a lambda over an array."""
    return _ascii_lower(f"regexp_replace({header}, '[^A-Za-z0-9]+', '')")


def standardize_name(name: str) -> str:
    """Convert ``name`` to lowerCamelCase: ``IMDB Score`` becomes ``imdbScore``.

    Capitals inside mixed-case words and a leading underscore are preserved, so standardized
    names such as ``releaseYear`` and ``_sourceFile`` are returned unchanged.
    """
    words = [
        word.lower() if word.isupper() else word for word in re.findall(_TOKEN, name)
    ]
    if not words:
        return name.strip(" ")
    joined = "".join(word[0].upper() + word[1:] for word in words)
    return ("_" if name.startswith("_") else "") + joined[0].lower() + joined[1:]


def standard_name_column(header: str) -> Column:
    """Build the column expression equivalent of :func:`standardize_name`."""
    initial = f"if(place = 0, {_ascii_lower('left(word, 1)')}, {_ascii_upper('left(word, 1)')})"
    rest = f"substr(if(word RLIKE '[a-z]', word, {_ascii_lower('word')}), 2)"
    words = f"regexp_extract_all({header}, '{_TOKEN}', 0)"
    joined = f"array_join(transform({words}, (word, place) -> {initial} || {rest}), '')"
    name = f"regexp_extract({header}, '^_', 0) || {joined}"
    return expr(f"if(rlike({header}, '{_TOKEN}'), {name}, trim({header}))")


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _ascii_upper(text: str) -> str:
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"
