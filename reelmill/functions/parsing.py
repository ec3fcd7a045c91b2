"""Parse numbers, dates and years from text. Malformed input returns null, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# \z rather than $, which would also accept a trailing line break.
_DECIMAL = r"^ *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
_LONG_DATE = r"^ *+[A-Za-z]++ [0-9]{1,2}, [0-9]{4} *+\z"
_YEAR = "(?:19|20)[0-9]{2}"
_FOLDER_YEAR = f"/({_YEAR})/"
_MONTHS = "january,february,march,april,may,june,july,august,september,october,november,december"


def safe_int(text: str) -> Column:
    """Parse a plain decimal and truncate it (``7.9`` becomes 7); null on 32-bit overflow."""
    return _if_matches(
        text, _DECIMAL, f"try_cast(substring_index({text}, '.', 1) AS int)"
    )


def safe_double(text: str) -> Column:
    """Parse a plain decimal as a double; ``1e3``, ``NaN`` and ``7,1`` return null."""
    return _if_matches(text, _DECIMAL, f"try_cast({text} AS double)")


def first_number(text: str) -> Column:
    """Extract the first digit sequence (``95 min`` becomes 95); null on 32-bit overflow."""
    return _extract_first_int(text, "([0-9]+)")


def long_date(text: str) -> Column:
    """A date written like ``September 9, 2021``, in any case.

    It is put together from its parts because Spark's pattern parser raises, instead of giving
    null, on near misses that its legacy parser accepted.
    """
    month = f"find_in_set(lower(substring_index(trim({text}), ' ', 1)), '{_MONTHS}')"
    day = f"substring_index(substring_index({text}, ',', 1), ' ', -1)"
    iso_date = f"concat_ws('-', right(trim({text}), 4), {month}, {day})"
    return _if_matches(text, _LONG_DATE, f"try_cast({iso_date} AS date)")


def extract_folder_year(path: str) -> Column:
    """Extract the first ``/YYYY/`` path segment with a year from 1900 to 2099."""
    return _extract_first_int(path, _FOLDER_YEAR)


def year_from_path(path: str) -> Column:
    """Extract a file's folder year, falling back to the first year anywhere in the path."""
    return _extract_first_int(path, _FOLDER_YEAR, f"({_YEAR})")


def epoch_seconds(timestamp: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to whole epoch seconds, regardless of the session time zone."""
    return expr(f"bigint(({timestamp}) - TIMESTAMP_NTZ '1970-01-01 00:00:00')")


def _if_matches(text: str, pattern: str, value: str) -> Column:
    return expr(f"CASE WHEN rlike({text}, r'{pattern}') THEN {value} END")


def _extract_first_int(text: str, *patterns: str) -> Column:
    """Extract the integer captured by the first matching pattern.

    Non-matches become null before the cast, since each failed cast incurs a JVM exception.
    """
    matches = (
        f"nullif(regexp_extract({text}, '{pattern}', 1), '')" for pattern in patterns
    )
    return expr(f"try_cast(coalesce({', '.join(matches)}) AS int)")
