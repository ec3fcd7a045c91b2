"""Streaming jobs that load the bronze, silver and gold tables using the batch jobs' rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from reelmill.operators.columns import get_existing_columns
from reelmill.plans import bronze, gold, silver
from reelmill.session import release_materialized, run_together
from reelmill.streaming.runtime import StreamOptions
from reelmill.warehouse import Warehouse

BATCHES_PER_CLEANUP = 20


def start_rating_files_to_bronze(
    warehouse: Warehouse, options: StreamOptions
) -> StreamingQuery:
    """Ingest rating files into bronze as they arrive, evolving the schema to add new columns.

    The checkpoint determines which files to process, and files already ingested are skipped, so
    streaming and batch runs can alternate. Hidden files, which Spark's file source ignores, are
    ingested at startup and then every :data:`BATCHES_PER_CLEANUP` micro-batches.
    """
    table = warehouse.bronze_ratings
    files = bronze.rating_files(warehouse)

    def ingest_batch(paths_df: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % BATCHES_PER_CLEANUP == 0:
            paths_df = paths_df.union(files.hidden_paths()).distinct()
        bronze.ingest_new_files(warehouse, table, files, paths_df, bronze.RATING_FIELDS)

    hidden_paths_df = files.hidden_paths()
    bronze.ingest_new_files(
        warehouse, table, files, hidden_paths_df, bronze.RATING_FIELDS
    )
    release_materialized(hidden_paths_df)
    return options.start(files.arriving_paths(), ingest_batch)


def start_ratings_to_silver(
    warehouse: Warehouse, ratings: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Clean and deduplicate a stream of raw ratings and append them to silver.

    Deduplication uses the state store, so a micro-batch reads the table only when it is retried
    after a failure or when other jobs have also written to the table.
    """
    table = warehouse.silver_ratings
    cleaned_df = silver.clean_ratings(ratings, warehouse.rules)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_marker, started_marker, committed_marker = (
            f"{options.checkpoint} {progress}"
            for progress in (
                f"before {batch_id}",
                f"within {batch_id}",
                f"before {batch_id + 1}",
            )
        )
        if table.restore():
            current_marker = table.properties().get(silver.SOLE_STREAM_PROPERTY)
        else:
            current_marker = started_marker
        if current_marker == pending_marker:
            table.set_properties({silver.SOLE_STREAM_PROPERTY: started_marker})
            rebalanced_df = batch_df.hint("rebalance", "fileYear")
            table.append(rebalanced_df, merge_schema=warehouse.settings.merge_schema)
        else:
            silver.append_cleaned_ratings(warehouse, batch_df, clustered=True)
        if current_marker in (pending_marker, started_marker, committed_marker):
            table.set_properties({silver.SOLE_STREAM_PROPERTY: committed_marker})

    return options.start(
        cleaned_df.dropDuplicates(silver.get_identity_columns(cleaned_df, "recordId")),
        append_batch,
    )


def start_titles_upsert(
    warehouse: Warehouse, changes: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Upsert a stream of raw catalog changes into silver. Late data never overwrites newer data."""
    return options.start(
        changes, lambda batch_df, _: silver.merge_titles(warehouse, batch_df)
    )


def start_gold_refresh(
    warehouse: Warehouse, changes: DataFrame, ratings: DataFrame, options: StreamOptions
) -> StreamingQuery:
    """Incrementally refresh gold from streams of raw catalog changes and ratings.

    Ratings are aggregated into per-film summaries, which are retained no matter how late the
    matching movie arrives, so micro-batches never reread earlier ratings. The summaries are
    initialized from any existing silver ratings. Both streams run as one query, so every table
    has a single writer.
    """
    rules = warehouse.rules

    def merge_batch(batch_df: DataFrame) -> DataFrame:
        titles_df = batch_df.filter("change IS NOT NULL").selectExpr("change.*")
        ratings_df = batch_df.filter("rating IS NOT NULL").selectExpr("rating.*")
        affected_df, _ = run_together(
            warehouse.spark,
            lambda: gold.update_film_summaries(
                warehouse, silver.parse_titles(titles_df, rules), ratings_df
            ),
            lambda: silver.merge_titles(warehouse, titles_df),
        )
        return affected_df

    def refresh_gold(batch_df: DataFrame, _: int) -> None:
        try:
            # Populate the cache first, or each concurrent job would read and clean the batch.
            batch_df.persist().count()
            affected_df = merge_batch(batch_df)
        finally:
            batch_df.unpersist()
        gold.refresh_movies(
            warehouse, affected_df, warehouse.film_summaries.last_written()
        )

    ratings = silver.clean_ratings(ratings, rules)
    rating_struct = struct(
        *get_existing_columns(
            ratings, gold.summarize_films(ratings, rules=rules).columns
        )
    )
    combined_df = changes.select(struct("*").alias("change")).unionByName(
        ratings.select(rating_struct.alias("rating")), allowMissingColumns=True
    )
    return options.start(combined_df, refresh_gold)
