"""DataFrame column transformations. Name lookups are case-insensitive, as in Spark."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelmill.functions.names import (
    name_key,
    name_list,
    quoted,
    sql_string,
    standardize_name,
)
from reelmill.functions.parsing import safe_double, safe_int

_PARSERS = {"int": safe_int, "double": safe_double}


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether ``df`` has a column called ``name``, ignoring case."""
    return name.lower() in (column.lower() for column in df.columns)


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column ``names`` that exist in ``df``."""
    return [name for name in names if has_column(df, name)]


def standardize_names(df: DataFrame) -> DataFrame:
    """Rename every column to lowerCamelCase, keeping the leftmost column on a name collision."""
    names = [standardize_name(column) for column in df.columns]
    first_indices: dict[str, int] = {}
    for index, name in enumerate(names):
        first_indices.setdefault(name.lower(), index)
    if len(first_indices) < len(names):
        positional_df = df.toDF(*(f"c{index}" for index in range(len(names))))
        df = positional_df.select(*(f"c{index}" for index in first_indices.values()))
    return df.toDF(*(names[index] for index in first_indices.values()))


def merge_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Coalesce each group of alias columns into one canonical column and drop the aliases.

    ``aliases`` maps a canonical name to its aliases in priority order; the canonical name comes
    first unless it is listed. Matching ignores case and punctuation. Other columns are unchanged.
    """
    source_map, columns_to_drop = {}, []
    for canonical, names in aliases.items():
        keys = [name_key(name) for name in names]
        if name_key(canonical) not in keys:
            keys.insert(0, name_key(canonical))
        sources = [column for column in df.columns if name_key(column) in keys]
        sources.sort(
            key=lambda column: (keys.index(name_key(column)), column != canonical)
        )
        if sources and sources != [canonical]:
            source_map[canonical] = sources
            columns_to_drop += [
                column for column in sources if column.lower() != canonical.lower()
            ]
    return coalesce_columns(df, source_map).drop(*columns_to_drop) if source_map else df


def trim_strings(df: DataFrame, *, blank_as_null: bool = True) -> DataFrame:
    """Trim spaces from every string column, converting empty strings to null by default."""
    trim_template = (
        "nullif(trim({0}), '') AS {0}" if blank_as_null else "trim({0}) AS {0}"
    )
    columns = [(quoted(name), dtype) for name, dtype in df.dtypes]
    return df.selectExpr(
        *(
            trim_template.format(name) if dtype == "string" else name
            for name, dtype in columns
        )
    )


def parse_numbers(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns, if present, to ``int`` or ``double``; invalid values become null."""
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    parsed = {}
    for name in get_existing_columns(df, types):
        if dtypes[name.lower()] == "string":
            parsed[name] = _PARSERS[types[name]](quoted(name))
        else:
            parsed[name] = col(quoted(name)).try_cast(types[name])
    return df.withColumns(parsed)


def ensure_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add missing columns as typed nulls, leaving existing columns unchanged."""
    missing = {name: dtype for name, dtype in types.items() if not has_column(df, name)}
    if not missing:
        return df
    return df.withColumns(
        {name: expr(f"CAST(NULL AS {dtype})") for name, dtype in missing.items()}
    )


def rename_if_absent(df: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Rename column ``old_name`` to ``new_name`` unless ``new_name`` already exists."""
    return df if has_column(df, new_name) else df.withColumnRenamed(old_name, new_name)


def drop_internal_columns(df: DataFrame) -> DataFrame:
    """Drop lineage and helper columns, whose names start with an underscore."""
    return df.drop(*(name for name in df.columns if name.startswith("_")))


def move_columns_to_front(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Move the named columns, if present, to the front in the given order."""
    leading = get_existing_columns(df, names)
    leading_lower = {name.lower() for name in leading}
    remaining = [name for name in df.columns if name.lower() not in leading_lower]
    return df.selectExpr(*map(quoted, leading + remaining))


def coalesce_columns(df: DataFrame, sources: Mapping[str, Sequence[str]]) -> DataFrame:
    """Set each target column to the first non-null value among its source columns."""
    return df.withColumns(
        {
            name: expr(f"coalesce({name_list(columns)})")
            for name, columns in sources.items()
        }
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, recording each row's source in ``label_col``."""
    labelled_dfs = (
        df.selectExpr(f"{sql_string(name)} AS {quoted(label_col)}", "*")
        for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
