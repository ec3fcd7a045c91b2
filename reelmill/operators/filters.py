"""Row filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reelmill.functions.names import quoted, sql_string
from reelmill.operators.columns import has_column


def drop_missing_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is null or an empty string."""
    string_cols = {name.lower() for name, dtype in df.dtypes if dtype == "string"}
    conditions = [
        quoted(key) + (" <> ''" if key.lower() in string_cols else " IS NOT NULL")
        for key in keys
    ]
    return df.filter(" AND ".join(conditions)) if conditions else df


def filter_by_category(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows where ``column`` equals ``value``, or all rows if the column does not exist."""
    if not has_column(df, column):
        return df
    return df.filter(f"{quoted(column)} = {sql_string(value)}")
