"""Exact column profiles computed in a single scan.

All columns are unpivoted and counted by value first. Duplicates are partially aggregated before
the shuffle, and every subsequent check runs once per distinct value instead of once per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    negative,
    struct,
    trim,
    when,
)

from reelmill.functions.names import quoted
from reelmill.functions.parsing import safe_double, safe_int


def text_profile(rows: DataFrame) -> DataFrame:
    """Profile each string column: null, empty, padded and distinct counts, max length and mode."""
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    counts_df = _value_counts(
        rows,
        string_columns,
        count_if(expr("raw <> trim(raw)")).alias("padded"),
        F.max(length("raw")).alias("length"),
    )
    is_non_empty = expr("value <> ''")
    most_frequent = _most_frequent_value(is_non_empty)
    return counts_df.groupBy("columnName").agg(
        _sum_if(isnull("value")).alias("nullRows"),
        _sum_if(~is_non_empty).alias("emptyRows"),
        _sum_if(is_non_empty, "padded").alias("paddedRows"),
        F.max("length").alias("maxLength"),
        count_if(is_non_empty).alias("distinctValues"),
        most_frequent["value"].alias("topValue"),
        coalesce(most_frequent["rows"], lit(0)).alias("topRows"),
    )


def audit_numeric_casts(rows: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Summarize successful and failed casts of each string column to ``int`` or ``double``."""
    int_columns = [name for name, dtype in target_types.items() if dtype == "int"]
    parsed_number = when(
        col("columnName").isin(int_columns), safe_int("value")
    ).otherwise(safe_double("value"))
    cast_failed = expr("value <> '' AND number IS NULL")
    return (
        _value_counts(rows, list(target_types))
        .withColumn("number", parsed_number)
        .groupBy("columnName")
        .agg(
            _sum_if(expr("value IS NULL OR value = ''")).alias("blankRows"),
            _sum_if(isnotnull("number")).alias("readableRows"),
            _sum_if(cast_failed).alias("unreadableRows"),
            F.min("number").alias("minValue"),
            F.max("number").alias("maxValue"),
            _most_frequent_value(cast_failed)["value"].alias("topUnreadable"),
        )
    )


def _value_counts(
    rows: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count rows per column and trimmed ``value``.

    A zero-count placeholder row per column keeps it in the result even when the input is empty.
    """
    counts_df = (
        rows.unpivot([], list(map(quoted, columns)), "columnName", "raw")
        .groupBy("columnName", trim("raw").alias("value"))
        .agg(count("*").alias("rows"), *extra_aggs)
    )
    placeholder_df = rows.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(columns))).alias("columnName"), col("id").alias("rows")
    )
    return counts_df.unionByName(placeholder_df, allowMissingColumns=True)


def _sum_if(condition: Column, count_column: str = "rows") -> Column:
    return F.sum(when(condition, col(count_column)).otherwise(0))


def _most_frequent_value(condition: Column) -> Column:
    return F.min(when(condition, struct(negative("rows"), "value", "rows")))
