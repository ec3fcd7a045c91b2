"""Deduplication and top-N selection by key.

Spark reduces each task's rows to the top N per key before the shuffle, so even a heavily skewed
key sends only a few rows per task to its reducer. Sort orders are lists of SQL sort expressions,
such as those returned by :func:`desc_nulls_last` and :func:`lowest`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from reelmill.functions.names import name_list, quoted


def desc_nulls_last(column: str) -> str:
    """Return a descending SQL sort expression with nulls last."""
    return f"{quoted(column)} DESC NULLS LAST"


def lowest(column: str) -> str:
    """Return an ascending SQL sort expression with nulls last."""
    return f"{quoted(column)} ASC NULLS LAST"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Keep the top ``limit`` rows per key by ``order_by``, numbered from 1 in ``rank_col``."""
    rank_expr = f"row_number() OVER (PARTITION BY {name_list(keys)} ORDER BY {', '.join(order_by)})"
    return df.withColumn(rank_col, expr(rank_expr)).filter(
        f"{quoted(rank_col)} <= {limit:d}"
    )


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    tie_break: Sequence[str],
) -> DataFrame:
    """Keep the first row per key by ``order_by``, treating null keys as equal.

    Ties are broken by the smallest ``tie_break`` values. The result is independent of input order
    as long as those columns distinguish any two different rows.
    """
    sort_order = [*order_by, *map(lowest, tie_break)]
    return top_n_per_key(df, keys, sort_order, 1, "_place").drop("_place")


def best_row(
    fields: Sequence[str], score_cols: Sequence[str], tie_break: Sequence[str]
) -> Column:
    """Aggregate to a struct of ``fields`` from the row with the highest ``score_cols``, nulls last.

    Unlike :func:`deduplicate_by_key`, this works alongside other aggregates and in streaming.
    """
    sort_keys = [
        f"isnull({score}), -double({score})" for score in map(quoted, score_cols)
    ]
    sort_keys += map(quoted, tie_break)
    return expr(f"min_by(struct({name_list(fields)}), struct({', '.join(sort_keys)}))")


def smallest_id(id_col: str, name_col: str) -> Column:
    """Aggregate to the minimum (id, name) struct among rows where both are non-null."""
    both_not_null = f"isnotnull({quoted(id_col)}) AND isnotnull({quoted(name_col)})"
    return expr(
        f"min(struct({name_list([id_col, name_col])})) FILTER (WHERE {both_not_null})"
    )
