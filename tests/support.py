"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.definitions import build_definition_sql
from reelmill.session import session_options, new_shared_folder_path
from reelmill.sources import folders

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema and literal rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_files(folder: Path, contents_by_path: dict[str, str]) -> str:
    """Write each text byte for byte to its relative path and return the folder path."""
    for relative_path, text in contents_by_path.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(text.encode())
    return str(folder)


def with_runtime_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails at execution time."""
    return df.repartition(2).where(
        "assert_true(rand() < 0, 'stopped by the test') IS NULL"
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that counts rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the datasets in ``data_dir`` and the library's definitions."""
    return _duckdb_relation(
        build_definition_sql("asked", asked=sql), data_dir
    ).fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql``."""
    relation = _duckdb_relation(sql, data_dir)
    types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in relation.types
    ]
    expected = list(zip(relation.columns, types))
    assert df.dtypes == expected, f"{df.dtypes} != {expected}"
    assert_same_rows(df.collect(), relation.fetchall())


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_count(df: DataFrame) -> int:
    """Execute ``df`` and return the number of shuffles in its final plan."""
    return len(re.findall(r"\bExchange ", final_plan(df)))


def shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if node.nodeName() == "Exchange" else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def shuffled_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` with automatic broadcast joins disabled and return the shuffle bytes written."""

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        job()
    return get_total_shuffle_bytes() - bytes_before


def list_materialized_dirs(spark: SparkSession) -> set[str]:
    """Return the directory names of the steps currently materialized in shared storage."""
    names = folders.children(
        spark, new_shared_folder_path(spark, "any").rpartition("/")[0]
    )
    return {name for name in names if name.startswith("step-")}


def edit_distance(one: str, other: str) -> int:
    """Compute the standard Levenshtein distance over code points."""
    previous_row = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        current_row = [i]
        for j, other_char in enumerate(other):
            substitution_cost = previous_row[j] + (char != other_char)
            current_row.append(
                min(current_row[-1] + 1, previous_row[j + 1] + 1, substitution_cost)
            )
        previous_row = current_row
    return previous_row[-1]


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component, as a frozenset."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: frozenset(group) for node, group in groups.items()}


def _duckdb_relation(sql: str, data_dir: str):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection.sql(sql)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, float(f"{v:.9g}") if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-15)
    return one == other
