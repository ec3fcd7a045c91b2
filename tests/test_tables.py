"""Tests for writing, registering and merging tables, including interrupted writes."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from reelmill import Warehouse
from reelmill.sources import folders, merge
from reelmill.sources.tables import SchemaMismatchError, Table
from tests.support import (
    with_runtime_failure,
    create_df,
    collect_sorted_rows,
    shuffled_bytes,
)


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "things")


def get_data_files(table) -> set[str]:
    return set(table.read().inputFiles())


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_overwrites_rows_and_schema(spark, table_format):
    table = Warehouse.scratch(spark, table_format=table_format).gold_movies
    table.replace(create_df(spark, "a int, b int", (1, 2)))
    table.replace(table.read().selectExpr("string(b) AS b", "a + 2 AS c"))
    assert table.read().dtypes == [("b", "string"), ("c", "int")]
    assert collect_sorted_rows(table.read()) == [("2", 3)]


def test_append_merges_schema_by_name_without_rewriting_files(spark, table):
    table.append(create_df(spark, "a int, b int", (1, 2)))
    files_before = get_data_files(table)
    table.append(create_df(spark, "c string, A int", ("new", 3)))
    assert collect_sorted_rows(table.read(), "a", "b", "c") == [
        (1, 2, None),
        (3, None, "new"),
    ]
    assert files_before < get_data_files(table)


def test_append_rejects_schema_mismatch_and_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, "a int", (1,)))
    with pytest.raises(SchemaMismatchError, match="schema merging is off"):
        table.append(create_df(spark, "a int, b int", (2, 2)), merge_schema=False)
    with pytest.raises(SchemaMismatchError, match="not string"):
        table.append(create_df(spark, "a string", ("2",)))
    assert collect_sorted_rows(table.read()) == [(1,)]


@pytest.mark.parametrize("partition_by", [None, "b"])
def test_failed_write_leaves_table_unchanged(spark, table, partition_by):
    table.replace(create_df(spark, "a int, b int", (1, 1)), partition_by)
    with pytest.raises(Exception, match="stopped by the test"):
        table.replace(
            with_runtime_failure(create_df(spark, "a int, b int", (2, 2))), partition_by
        )
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    table.unregister()
    assert table.restore()
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_failed_initial_write_is_never_registered(spark, table):
    with pytest.raises(Exception, match="stopped by the test"):
        table.replace(with_runtime_failure(create_df(spark, "a int", (1,))))
    assert not table.restore()


def test_partition_overwrite_preserves_other_partitions_and_survives_reregistration(
    spark, table
):
    table.replace(
        create_df(spark, "a int, year int", (1, 1), (2, 2), (3, 3), (4, None)), "year"
    )
    unchanged_files = {path for path in get_data_files(table) if "year=1" in path}
    table.replace_partitions(
        create_df(spark, "a int, b int, year int", (5, 6, 2)), [2, 3]
    )
    table.append(create_df(spark, "a int, year int", (7, 2), (8, 9)))
    expected = [(1, None, 1), (4, None, None), (5, 6, 2), (7, None, 2), (8, None, 9)]
    assert collect_sorted_rows(table.read(), "a", "b", "year") == expected
    assert unchanged_files <= get_data_files(table)
    table.unregister()
    table.register()
    assert collect_sorted_rows(table.read(), "a", "b", "year") == expected


def test_append_to_unregistered_table_preserves_existing_rows(spark, table):
    table.append(create_df(spark, "a int", (1,)))
    table.unregister()
    table.append(create_df(spark, "a int", (2,)))
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_compaction_preserves_rows_and_properties(spark, table, partition_by):
    df = create_df(spark, "a int, year int", (1, 2020))
    table.replace(df, partition_by)
    table.set_properties({"note": "kept"})
    table.append(df)
    table.compact()
    assert len(get_data_files(table)) == 1
    assert collect_sorted_rows(table.read()) == [(1, 2020)] * 2
    assert table.properties() == {"note": "kept"}


def test_superseded_folders_contain_no_active_files(spark, table):
    df = create_df(spark, "a int, year int", (1, 1), (2, 2))
    table.replace(df, "year")
    assert table.superseded_folders() == []
    table.replace(df, "year")
    for _ in range(2):
        table.replace_partitions(df.filter("year = 2"), [2])
    superseded = table.superseded_folders()
    assert len(superseded) == 2
    assert not [
        path
        for path in get_data_files(table)
        for old in superseded
        if Path(old).name in path
    ]


def test_write_not_committed_to_catalog_supersedes_no_folders(
    spark, table, monkeypatch
):
    table.replace(create_df(spark, "a int", (1,)))
    written_at = table.written_at()
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_alter", lambda *_: None)
        table.replace(create_df(spark, "a int", (2,)))
    assert collect_sorted_rows(table.read()) == [(1,)]
    assert table.written_at() == written_at
    assert table.superseded_folders() == []


def test_null_partition_is_replaced_only_when_specified(spark, table):
    table.replace(create_df(spark, "a int, year int", (1, 1), (2, None)), "year")
    table.replace_partitions(create_df(spark, "a int, year int", (3, None)), [None])
    assert collect_sorted_rows(table.read()) == [(1, 1), (3, None)]
    table.replace_partitions(create_df(spark, "a int, year int"), [])
    table.unregister()
    table.register()
    assert collect_sorted_rows(table.read()) == [(1, 1), (3, None)]


def test_managed_table_is_never_dropped(spark, table):
    table.create_database()
    df = create_df(spark, "a int", (1,))
    df.write.saveAsTable(table.name)
    files = get_data_files(table)
    with pytest.raises(ValueError, match="not an external table"):
        table.replace(df)
    assert all(Path(urlparse(path).path).exists() for path in files)


def test_cleanup_deletes_only_superseded_folders_written_by_current_process(
    spark, table
):
    df = create_df(spark, "a int", (1,))
    unowned_path = f"{table.folder}/20200101T000000000000-whole"
    df.write.parquet(unowned_path)
    for _ in range(2):
        table.replace(df)
    assert [Path(path).name for path in table.free_superseded()] == [
        Path(unowned_path).name
    ]
    assert len(folders.children(spark, table.folder)) == 2
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(unowned_path))
        == [(1,)]
    )


@pytest.mark.parametrize(
    "narrow_from", [merge.NARROW_FROM_BYTES, 0], ids=["small", "large"]
)
def test_append_unseen_inserts_only_new_keys(spark, table, monkeypatch, narrow_from):
    monkeypatch.setattr(merge, "NARROW_FROM_BYTES", narrow_from)
    for ids in ([1, 1, 2, 5, None], [2, 3, 3, None], [3], []):
        df = create_df(spark, "id int, year int", *((id, (id or 0) % 2) for id in ids))
        merge.append_unseen(table, df, ["id"], "year")
    assert collect_sorted_rows(table.read(), "id") == [(None,), (1,), (2,), (3,), (5,)]


@pytest.mark.parametrize(
    "first", [[], [(1, 3), (1, 2), (None, 1), (None, 1), (2, None)]]
)
def test_append_unseen_deduplicates_despite_incorrect_clustered_hint(
    spark, table, first
):
    expected = [(None, 1), (1, 2), (2, None), (3, 2)]
    for batch_rows in (first, expected):
        df = create_df(spark, "id int, year int", *batch_rows).repartition(3)
        merge.append_unseen(table, df, ["id"], "year", clustered=True)
    assert collect_sorted_rows(table.read()) == expected
    assert table.partition_column() == "year"


def test_append_unseen_does_not_shuffle_redelivered_rows(spark, table):
    text_expr = "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS text"
    df = spark.range(20_000).selectExpr("id", "int(id % 2) AS year", text_expr)
    merge.append_unseen(table, df.filter("id % 100 > 0"), ["id"], "year")
    shuffle_size = shuffled_bytes(
        spark, lambda: merge.append_unseen(table, df, ["id"], "year")
    )
    assert shuffle_size < 20_000 * 64
    assert collect_sorted_rows(table.read(), *df.columns) == collect_sorted_rows(df)


def test_append_unseen_inserts_new_rows_above_broadcast_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_BROADCAST_MARKS", 0)
    for batch_rows in (
        [(1, 3), (1, 2), (None, 1)],
        [(1, 1), (None, 2), (2, None), (2, 5)],
    ):
        merge.append_unseen(
            table, create_df(spark, "id int, year int", *batch_rows), ["id"], "year"
        )
    assert collect_sorted_rows(table.read()) == [(None, 1), (1, 2), (2, 5)]
