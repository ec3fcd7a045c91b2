"""Standard SQL reports over the ``movies`` view, plus table previews and statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, inline

from reelmill.functions.names import quoted, sql_string
from reelmill.operators.columns import union_with_label
from reelmill.session import run_together
from reelmill.sources.tables import Table
from reelmill.warehouse import Warehouse

MOVIES_VIEW = "movies"
TOP_N = 25
PREVIEW_ROWS = 10
GOLD_PREVIEW_ROWS = 25


def _build_top_values_sql(column: str, count_alias: str) -> str:
    """Build a query for the most frequent non-empty values, breaking ties by value."""
    return (
        f"SELECT {column}, count(*) AS {count_alias} FROM {MOVIES_VIEW} WHERE {column} <> '' "
        f"GROUP BY ALL ORDER BY {count_alias} DESC, {column} LIMIT {TOP_N}"
    )


REPORTS = {
    "titles_per_year": (
        f"SELECT releaseYear, count(*) AS totalTitles FROM {MOVIES_VIEW} "
        "GROUP BY ALL ORDER BY releaseYear NULLS FIRST"
    ),
    "top_directors": _build_top_values_sql("director", "totalMovies"),
    "top_certifications": _build_top_values_sql("ageCertification", "total"),
}


def query_movies(movies: DataFrame, sql: str) -> DataFrame:
    """Register the DataFrame as the ``movies`` temporary view and run ``sql``."""
    movies.createOrReplaceTempView(MOVIES_VIEW)
    return movies.sparkSession.sql(sql)


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named report from :data:`REPORTS` against the gold table."""
    return query_movies(warehouse.gold_movies.read(), REPORTS[name])


def publish(warehouse: Warehouse) -> dict[str, Table]:
    """Write each report to a table of the same name in the gold database."""
    tables = {name: warehouse.table("gold", name) for name in REPORTS}
    write_tasks = [
        partial(table.replace, run_report(warehouse, name))
        for name, table in tables.items()
    ]
    run_together(warehouse.spark, *write_tasks)
    return tables


def preview_layers(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return a preview of each existing layer table, keyed by role."""
    return {
        role: table.read().limit(
            GOLD_PREVIEW_ROWS if role == "gold_movies" else PREVIEW_ROWS
        )
        for role, table in warehouse.tables.items()
        if table.exists()
    }


def compute_table_sizes(warehouse: Warehouse) -> DataFrame:
    """Count the rows and distinct titles in each layer table."""
    count_exprs = [
        count("*").alias("rowCount"),
        count_distinct("title").alias("distinctTitles"),
    ]
    counts = {
        role: table.read().agg(*count_exprs) for role, table in warehouse.tables.items()
    }
    return union_with_label("tableName", counts)


def compute_column_completeness(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, row count and non-null count."""
    counts_sql = ", ".join(
        f"named_struct('columnName', {sql_string(name)}, 'columnNumber', {position}, "
        f"'rowCount', count(*), 'filledRows', count({quoted(name)}))"
        for position, name in enumerate(df.columns, start=1)
    )
    return df.selectExpr(f"array({counts_sql}) AS columns").select(inline("columns"))
