"""Skew-resistant window operations over ordered rows.

A window partitioned by key sorts all rows of that key in one task. To avoid this for hot keys,
rows are first split into range slices of roughly equal size. Windows run per key and slice, and
one summary row per slice carries the running value across slice boundaries. DataFrames without
a slice column use a regular window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from reelmill.functions.names import quoted
from reelmill.functions.parsing import epoch_seconds
from reelmill.operators.joins import PACKED_KEY, lookup_join, with_packed_key
from reelmill.session import materialize

SLICE_COLUMN = "_slice"
ROWS_PER_SLICE = 250_000
MAX_SLICES = 8192


def with_range_slices(
    df: DataFrame, position: Column, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Add the slice column if the row count exceeds ``rows_per_slice``.

    ``position`` must be numeric, non-null and non-decreasing in the sort order. Its quantiles are
    the slice boundaries, so they adapt to skew. Rows with the same position share a slice.
    """
    num_slices = min(math.ceil(df.count() / rows_per_slice), MAX_SLICES)
    if num_slices <= 1:
        return df
    position_df = df.withColumn("_position", position.cast("double"))
    probabilities = [i / num_slices for i in range(1, num_slices)]
    splits = {
        -math.inf,
        0.0,
        *position_df.approxQuantile("_position", probabilities, 0.25 / num_slices),
        math.inf,
    }
    bucketizer = Bucketizer(
        splits=sorted(splits), inputCol="_position", outputCol=SLICE_COLUMN
    )
    return (
        bucketizer.transform(position_df)
        .withColumn(SLICE_COLUMN, col(SLICE_COLUMN).cast("int"))
        .drop("_position")
    )


def materialize_if_sliced(df: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame if it is sliced, as these operators then read it twice."""
    return materialize(df) if SLICE_COLUMN in df.columns else df


def running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row."""
    df, window = _with_carry(df, keys, order_col, F.sum(value), F.sum, asc)
    running_sum = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
    return df.withColumn(output_col, running_sum + zeroifnull("_carry")).drop(
        "_carry", *PACKED_KEY
    )


def previous_value(
    df: DataFrame, keys: Sequence[str], order_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows with the same key."""
    return _with_nearest_value(df, keys, order_col, value, output_col, max_by, asc)


def next_value(
    df: DataFrame, keys: Sequence[str], order_col: str, value: Column, output_col: str
) -> DataFrame:
    """Add the first non-null ``value`` from the following rows with the same key."""
    return _with_nearest_value(df, keys, order_col, value, output_col, min_by, desc)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    tie_break: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Left join each row to the latest right row with the same key at or before its timestamp.

    Timestamp ties resolve to the highest ``tie_break``. Null keys and timestamps never match.
    Both sides are merged into one timeline with a row per key and timestamp, so the cost scales
    with the sum of their sizes rather than the product.
    """
    value_cols = [name for name in right.columns if name not in (*keys, tie_break)]
    join_keys = [*keys, left_time]
    left_events = left.select(*join_keys, lit(True).alias("_asked"))
    right_events = right.select(
        *keys,
        col(right_time).alias(left_time),
        struct(tie_break, *value_cols).alias("_value"),
    )
    events = left_events.unionByName(right_events, allowMissingColumns=True).dropna(
        subset=join_keys
    )
    events = with_range_slices(
        materialize(events), epoch_seconds(quoted(left_time)), rows_per_slice
    )
    timeline = events.groupBy(*events.drop("_asked", "_value").columns).agg(
        F.max("_asked").alias("_asked"), F.max("_value").alias("_value")
    )
    matches = (
        previous_value(
            materialize_if_sliced(timeline), keys, left_time, col("_value"), "_earlier"
        )
        .filter("_asked")
        .select(*join_keys, coalesce("_value", "_earlier").alias("_value"))
    )
    return lookup_join(left, matches, join_keys).select(*left.columns, "_value.*")


def compute_value_stats(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Compute ``count``, ``distinct``, ``min``, ``max`` and exact ``median`` per key.

    Null values are ignored. The median comes from each key's cumulative histogram, which avoids
    collecting the values into a list.
    """
    histogram = materialize(
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    totals = histogram.groupBy(*keys).agg(F.sum("_rows").alias("_total"))
    cumulative_counts = running_total(
        with_range_slices(histogram, col(value_col), rows_per_slice),
        keys,
        value_col,
        col("_rows"),
        "_reached",
    )
    lower_median = F.min(when(expr("2 * _reached >= _total"), col(value_col)))
    upper_median = F.min(when(expr("2 * _reached > _total"), col(value_col)))
    return (
        lookup_join(cumulative_counts, totals, keys, "inner")
        .groupBy(*keys)
        .agg(
            F.sum("_rows").alias("count"),
            count("*").alias("distinct"),
            F.min(value_col).alias("min"),
            F.max(value_col).alias("max"),
            ((lower_median + upper_median) / 2).alias("median"),
        )
    )


def _with_nearest_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    output_col: str,
    boundary_agg: Callable[[Column, Column], Column],
    direction: Callable[[str], Column],
) -> DataFrame:
    def last_non_null(column: Column) -> Column:
        return last(column, ignorenulls=True)

    slice_summary = boundary_agg(value, when(isnotnull(value), col(order_col)))
    df, window = _with_carry(
        df, keys, order_col, slice_summary, last_non_null, direction
    )
    nearest_in_slice = last_non_null(value).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(output_col, coalesce(nearest_in_slice, "_carry")).drop(
        "_carry", *PACKED_KEY
    )


def _with_carry(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_summary: Column,
    combine: Callable[[Column], Column],
    direction: Callable[[str], Column],
) -> tuple[DataFrame, WindowSpec]:
    """Add ``_carry``, the combined summaries of the key's preceding slices in sort order.

    Also returns the window over the row's own slice, which reuses the partitioning of the join.
    """
    if SLICE_COLUMN not in df.columns:
        key_window = Window.partitionBy(*keys).orderBy(direction(order_col))
        return df.withColumn("_carry", lit(None)), key_window
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(direction(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_keys = [*keys, SLICE_COLUMN]
    summaries = with_packed_key(
        df.groupBy(*slice_keys).agg(slice_summary.alias("_summary")), slice_keys
    )
    carry = combine(col("_summary")).over(preceding_slices_window).alias("_carry")
    joined = with_packed_key(df, slice_keys).join(
        summaries.select(*PACKED_KEY, carry), PACKED_KEY
    )
    return joined, Window.partitionBy(*PACKED_KEY).orderBy(direction(order_col))
