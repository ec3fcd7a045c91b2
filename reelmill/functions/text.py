"""Clean and split text and comma-separated lists from the source data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_ASCII_WHITE_SPACE = r"' \t\n\r\u000B\u000C'"


def cleaned(text: str) -> Column:
    """Trim spaces from ``text``, returning null if it is then empty. Tabs and case are kept."""
    return expr(f"nullif(trim({text}), '')")


def folded(title: str) -> Column:
    """Normalize a title to lowercase Unicode letters and digits; null if it has none."""
    return expr(
        rf"nullif(regexp_replace(lower({title}), r'[^\p{{L}}\p{{Nd}}]+', ''), '')"
    )


def first_of_list(names: str) -> Column:
    """Return the first list item, stripping any whitespace before its comma; null if empty."""
    first_item = (
        f"trim(TRAILING {_ASCII_WHITE_SPACE} FROM substring_index({names}, ',', 1))"
    )
    return expr(f"nullif(if(contains({names}, ','), {first_item}, {names}), '')")


def list_items(*lists: str) -> Column:
    """Split comma-separated lists into distinct, trimmed, non-blank items; empty for null input."""
    joined = f"concat_ws(',', {', '.join(lists)})"
    return expr(
        f"array_distinct(regexp_extract_all({joined}, '[^, ](?:[^,]*[^, ])?', 0))"
    )


def words(text: str) -> Column:
    """Tokenize ``text`` into lowercase letter sequences; empty for null input."""
    return expr(rf"regexp_extract_all(lower(coalesce({text}, '')), r'\p{{L}}+', 0)")
