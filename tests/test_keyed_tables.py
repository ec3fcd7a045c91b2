"""Upserts into keyed tables: write and shuffle volume, and read consistency after interruptions."""

from __future__ import annotations

from itertools import count

import pytest

from reelmill.operators import joins
from reelmill.operators.dedupe import desc_nulls_last
from reelmill.sources import folders
from reelmill.sources.merge import upsert
from reelmill.sources.tables import SchemaMismatchError
from tests.support import (
    with_runtime_failure,
    final_plan,
    create_df,
    collect_sorted_rows,
    shuffled_bytes,
)


@pytest.fixture
def table(warehouse):
    return warehouse.keyed_table("silver", "things", ["key"])


def count_stored_rows(table) -> int:
    patterns = (f"{table.folder}/*", f"{table.folder}/*/_changes/*")
    return sum(table.spark.read.parquet(pattern).count() for pattern in patterns)


def collect_interrupted_states(spark, monkeypatch, table, job) -> list:
    """Retry ``job`` until it succeeds, interrupting it one DDL statement later each time.

    Return the table contents observed after each interruption.
    """
    states, original_sql = [], spark.sql
    for max_statements in count():
        statement_counter = count()

        def interrupting_sql(sql: str):
            if (
                sql.startswith(("CREATE", "ALTER", "DROP"))
                and next(statement_counter) >= max_statements
            ):
                raise InterruptedError
            return original_sql(sql)

        try:
            with monkeypatch.context() as patch:
                patch.setattr(spark, "sql", interrupting_sql)
                job()
            return states
        except InterruptedError:
            states.append(collect_sorted_rows(table.read()))


def test_upsert_inserts_updates_and_is_idempotent(spark, table):
    expected = {key: (key, 1, None) for key in [None, *range(40)]}
    upsert(
        table, create_df(spark, "key int, version int", *((key, 1) for key in expected))
    )
    batches = [[(None, 2, "a"), (3, 2, "b"), (3, 2, "b"), (99, 1, "c")], [(4, 3, None)]]
    for batch in [*batches, batches[0], [(4, 2, "late")], []]:
        batch_df = create_df(spark, "key int, version int, note string", *batch)
        upsert(table, batch_df, prefer=[desc_nulls_last("version")])
    expected |= {row[0]: row for batch in batches for row in batch}
    assert table.read().columns == ["key", "version", "note"]
    assert collect_sorted_rows(table.read()) == list(expected.values())
    keys_df = create_df(spark, "key int", (None,), (4,), (1000,))
    assert collect_sorted_rows(table.rows_with_keys(keys_df)) == [
        (None, 2, "a"),
        (4, 3, None),
    ]


@pytest.mark.parametrize("size", [1000, 10_000])
def test_rows_written_scale_with_batch_size_not_table_size(spark, table, size):
    table.replace(spark.range(size).selectExpr("id AS key", "1 AS value"))
    upsert(table, spark.range(-5, 500, 5).selectExpr("id AS key", "2 AS value"))
    assert count_stored_rows(table) - size == 101
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (1, size - 100),
        (2, 101),
    ]


def test_shuffle_bytes_scale_with_batch_size_not_table_size(spark, table):
    table.replace(
        spark.range(50_000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    batch_df = spark.range(-5, 500, 5).selectExpr("id AS key", "'new' AS value")
    for _ in range(2):
        assert shuffled_bytes(spark, lambda: upsert(table, batch_df)) < 100_000
    assert collect_sorted_rows(
        table.read().filter("value = 'new'")
    ) == collect_sorted_rows(batch_df)


def test_key_lookup_is_exact_when_key_filter_is_saturated(spark, table, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    table.replace(spark.range(1000).selectExpr("id AS key", "1 AS value"))
    upsert(table, spark.range(0, 1000, 3).selectExpr("id AS key", "2 AS value"))
    matched_df = table.rows_with_keys(spark.range(0, 2000, 2).toDF("key"))
    assert collect_sorted_rows(matched_df) == [
        (key, 1 if key % 3 else 2) for key in range(0, 1000, 2)
    ]


def test_key_lookup_returns_each_row_once_despite_undeclared_duplicate_keys(
    spark, table
):
    keys_df = create_df(spark, "key int", *[(None,), (1,), (9,)] * 2)
    for value in (0, 1):
        table.change(
            create_df(
                spark, "key int, value int", (None, value), (1, value), (2, value)
            )
        )
        assert collect_sorted_rows(table.rows_with_keys(keys_df, repeats=False)) == [
            (None, value),
            (1, value),
        ]


def test_last_written_avoids_full_table_scan(spark, table):
    table.replace(create_df(spark, "key int, value int", (1, 0), (2, 0)))
    assert collect_sorted_rows(table.last_written()) == [(1, 0), (2, 0)]
    table.change(create_df(spark, "key int, value int", (3, 1)))
    table.change(
        create_df(spark, "key int", (None,)), removed=create_df(spark, "key int", (1,))
    )
    assert collect_sorted_rows(table.last_written()) == [(None, None)]
    assert final_plan(table.last_written()).count("FileScan") == 1


def test_changes_persist_after_catalog_restore_and_compaction(spark, table):
    table.replace(
        create_df(spark, "key int, value int", (None, 0), (1, 0), (2, 0), (3, 0))
    )
    deleted_keys_df = create_df(spark, "key int", (None,), (1,), (2,))
    table.change(
        create_df(spark, "key int, value int", (1, 5)), removed=deleted_keys_df
    )
    assert collect_sorted_rows(table.rows_with_keys(deleted_keys_df)) == [(1, 5)]
    table.unregister()
    assert not spark.catalog.listTables(table.database, "things*")
    assert table.restore()
    table.set_properties({"note": "kept"})
    table.compact()
    assert table.free_superseded() == []
    assert collect_sorted_rows(table.read()) == [(1, 5), (3, 0)]
    assert folders.count_data_files(spark, table.folder) == 1
    assert table.properties() == {"note": "kept"}


def test_upsert_and_compaction_are_atomic_when_interrupted(spark, table, monkeypatch):
    table.replace(create_df(spark, "key int", (1,), (2,)))
    for schema, row in (("key int, a int", (1, 5)), ("key int, b int", (3, 6))):
        rows_before, batch_df = collect_sorted_rows(table.read()), create_df(
            spark, schema, row
        )
        states = collect_interrupted_states(
            spark, monkeypatch, table, lambda: upsert(table, batch_df)
        )
        assert len(states) > 1 and all(state == rows_before for state in states)
    expected = [(1, 5, None), (2, None, None), (3, None, 6)]
    assert all(
        state == expected
        for state in collect_interrupted_states(
            spark, monkeypatch, table, table.compact
        )
    )
    assert collect_sorted_rows(table.read()) == expected


def test_partitioned_table_stays_consistent_during_compaction(
    spark, warehouse, monkeypatch
):
    table = warehouse.silver_ratings
    rows = [(1, None), (2, 2020), (3, 2021)]
    table.replace(create_df(spark, "a int, year int", *rows), "year")
    assert all(
        state == rows
        for state in collect_interrupted_states(
            spark, monkeypatch, table, table.compact
        )
    )
    assert table.free_superseded() == []
    assert (
        collect_sorted_rows(table.read()) == rows
        and folders.count_data_files(spark, table.folder) == 3
    )


def test_failed_and_rejected_writes_leave_table_unchanged(spark, table):
    table.replace(create_df(spark, "key int", (1,)))
    with pytest.raises(Exception, match="stopped by the test"):
        table.change(with_runtime_failure(create_df(spark, "key int", (2,))))
    with pytest.raises(SchemaMismatchError, match="schema merging is off"):
        table.change(create_df(spark, "key int, more int", (3, 3)), merge_schema=False)
    table.change(create_df(spark, "key int", (4,)))
    assert collect_sorted_rows(table.read()) == [(1,), (4,)]


def test_upsert_into_externally_written_table(spark, table):
    create_df(spark, "key int, value int", (1, 0), (2, 0)).write.parquet(table.folder)
    upsert(table, create_df(spark, "key int, value int", (2, 1)))
    assert collect_sorted_rows(table.read()) == [(1, 0), (2, 1)]
