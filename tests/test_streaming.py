"""Tests for streams that fail after writing a micro-batch, causing Spark to replay it."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from reelmill.definitions import build_definition_sql
from reelmill.plans import silver
from reelmill.plans.bronze import RUN_NUMBER
from reelmill.session import new_shared_folder_path
from reelmill.sources import merge
from reelmill.sources.keyed_tables import KeyedTable
from reelmill.streaming import layers, monitors, queries
from reelmill.streaming.runtime import StreamOptions
from tests.support import assert_matches_sql, create_df, collect_sorted_rows


@pytest.fixture
def batches(monkeypatch):
    """Fail each stream once at the end of its second batch and record the processed batch IDs."""
    batch_ids = []
    original_start = StreamOptions.start

    def start_with_failure(options, stream_df, process_batch):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise RuntimeError("stopped by the test")

        query = original_start(options, stream_df, process_and_fail_once)
        if batch_ids == [0]:
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                query.awaitTermination()
            query = original_start(options, stream_df, process_and_fail_once)
        return query

    monkeypatch.setattr(StreamOptions, "start", start_with_failure)
    return batch_ids


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_rating_files_to_bronze,
        queries.stream_ratings_to_silver,
        queries.stream_best_rating,
        queries.stream_titles_upsert,
        queries.stream_gold_refresh,
        queries.stream_top_directors,
        queries.stream_daily_update_counts,
    ],
)
def test_batch_replay_is_idempotent(spark, odd, batches, query):
    assert_matches_sql(query(spark, odd), build_definition_sql(query.__name__), odd)
    assert batches == [0, 1, 1, 2]


def test_ratings_stream_as_sole_writer_deduplicates_against_table_only_once(
    spark, odd, monkeypatch
):
    calls, append = [], silver.append_unseen
    monkeypatch.setattr(
        silver,
        "append_unseen",
        lambda *args, **kwargs: calls.append(append(*args, **kwargs)),
    )
    ratings_df = queries.stream_ratings_to_silver(spark, odd)
    assert_matches_sql(
        ratings_df, build_definition_sql("stream_ratings_to_silver"), odd
    )
    assert len(calls) == 1


def test_ratings_stream_initial_load_avoids_extra_shuffle(spark, odd, monkeypatch):
    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    plans, materialize = [], merge.materialize
    monkeypatch.setattr(merge, "materialize", capture_plan)
    ratings_df = queries.stream_ratings_to_silver(spark, odd)
    assert_matches_sql(
        ratings_df, build_definition_sql("stream_ratings_to_silver"), odd
    )
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_gold_batch_is_cached_before_reuse_and_looks_up_summaries_once(
    spark, odd, monkeypatch
):
    def count_cached_partitions() -> int:
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return sum(
            info.numCachedPartitions()
            for info in rdd_infos
            if info.id() > baseline_rdd_id
        )

    def spy_run_together(*steps):
        cached_counts.append(count_cached_partitions())
        return run_together(*steps)

    def spy_rows_with_keys(table, *args, **kwargs):
        queried_tables.append(table.table)
        return rows_with_keys(table, *args, **kwargs)

    baseline_rdd_id = spark.sparkContext.emptyRDD().id()
    cached_counts = []
    queried_tables = []
    run_together = layers.run_together
    rows_with_keys = KeyedTable.rows_with_keys
    monkeypatch.setattr(layers, "run_together", spy_run_together)
    monkeypatch.setattr(KeyedTable, "rows_with_keys", spy_rows_with_keys)
    movies_df = queries.stream_gold_refresh(spark, odd)
    assert_matches_sql(movies_df, build_definition_sql("stream_gold_refresh"), odd)
    assert len(cached_counts) == 3 and all(cached_counts)
    assert queried_tables.count("ratings_by_film") == 2


def test_running_stream_updates_run_number_only_for_changed_days(
    spark, warehouse, tmp_path
):
    def create_changes_df(*rows: tuple[int, str]):
        return create_df(spark, "update_id long, day string", *rows).selectExpr(
            "update_id",
            "'Mill' AS title",
            "to_timestamp_ntz(day) AS changed_at",
            "to_timestamp_ntz(day) AS landed_at",
        )

    table = warehouse.table("gold", "days")
    input_dir = str(tmp_path)
    stream_df = spark.readStream.schema(create_changes_df().schema).parquet(input_dir)
    options = StreamOptions(
        new_shared_folder_path(spark, "stream"), interval="0.2 seconds", partitions=2
    )
    first = [(1, "2026-01-01"), (2, "2026-01-02")]
    second = [(1, "2026-01-01"), (3, "2026-01-02")]
    snapshots = []
    query = monitors.start_daily_change_counts(table, stream_df, options)
    try:
        for batch_rows in (first, second):
            create_changes_df(*batch_rows).coalesce(1).write.parquet(
                input_dir, mode="append"
            )
            query.processAllAvailable()
            snapshots += [
                collect_sorted_rows(
                    table.read().selectExpr("day(changeDay)", "updates", RUN_NUMBER)
                )
            ]
    finally:
        query.stop()
    assert snapshots == [[(1, 1, 1), (2, 1, 1)], [(1, 1, 1), (2, 2, 2)]]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
