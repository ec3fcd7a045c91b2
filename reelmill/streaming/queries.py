"""Predefined queries that replay the input datasets through the streaming jobs.

Each job stops after every delivery and restarts from its checkpoint. Each query returns the job's
final stored output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_distinct, desc, lit

from reelmill.operators.columns import ensure_columns
from reelmill.plans import bronze, gold, silver, views
from reelmill.plans.silver import FILM_KEY, TITLE_KEY
from reelmill.sources.deliveries import SCHEMAS, load
from reelmill.sources.input_files import SOURCE_FILE
from reelmill.streaming import layers, monitors
from reelmill.streaming.replay import ReplaySource, replay
from reelmill.streaming.runtime import read_latest_per_key
from reelmill.warehouse import Warehouse


def stream_rating_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating files into bronze as they land, and return record counts per file."""
    source = ReplaySource.of_files(load(spark, data_dir, "rating_files"))
    warehouse = Warehouse.scratch(spark, ratings_input=source.folder)
    replay(partial(layers.start_rating_files_to_bronze, warehouse), source)
    if not warehouse.bronze_ratings.exists():
        # No files matched, so no batch ran. Run the ingest to create an empty table.
        bronze.ingest_ratings(warehouse)
    score_cols = warehouse.rules.rating_aliases["imdbRating"]
    return (
        ensure_columns(
            warehouse.bronze_ratings.read(),
            dict.fromkeys(("title", *score_cols), "string"),
        )
        .groupBy(SOURCE_FILE)
        .agg(
            count("*").alias("records"),
            count_distinct("title").alias("distinctTitles"),
            count(coalesce(*score_cols)).alias("withRating"),
        )
    )


def stream_ratings_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned ratings into silver, deduplicating redelivered records."""
    warehouse = Warehouse.scratch(spark)
    source, ratings_df = _create_ratings_stream(spark, data_dir)
    replay(partial(layers.start_ratings_to_silver, warehouse, ratings_df), source)
    return warehouse.silver_ratings.read().select(*silver.RATING_COLUMNS)


def stream_best_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each film's best rating as new ratings arrive."""
    table = Warehouse.scratch(spark).table("gold", "best_rating_changes")
    source, ratings_df = _create_ratings_stream(spark, data_dir)
    replay(partial(monitors.start_best_ratings, table, ratings_df), source)
    return read_latest_per_key(table, FILM_KEY)


def stream_titles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert catalog changes into the silver titles table as they arrive."""
    warehouse = _create_silver_titles_warehouse(spark, data_dir)
    source, changes_df = _create_changes_stream(spark, data_dir)
    replay(partial(layers.start_titles_upsert, warehouse, changes_df), source)
    value_cols = ("showId", "primaryDirector", "rating", "duration", "imdbScore")
    return warehouse.silver_titles.read().select(
        *TITLE_KEY, *value_cols, "updateId", "changedAt"
    )


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize gold without ratings, then refresh it as catalog changes and ratings arrive."""
    warehouse = _create_silver_titles_warehouse(spark, data_dir)
    empty_ratings_df = views.ratings(spark, data_dir).filter(lit(False))
    warehouse.gold_movies.replace(
        gold.conform(warehouse.silver_titles.read(), empty_ratings_df)
    )
    changes_source, changes_df = _create_changes_stream(spark, data_dir)
    ratings_source, ratings_df = _create_ratings_stream(spark, data_dir)
    start_query = partial(layers.start_gold_refresh, warehouse, changes_df, ratings_df)
    replay(start_query, changes_source, ratings_source)
    return warehouse.gold_movies.read().select(
        *FILM_KEY, "showId", *gold.ENRICHED_COLUMNS
    )


def stream_top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the catalog's top 25 directors as movies are added or reassigned."""
    warehouse = _create_silver_titles_warehouse(spark, data_dir)
    table = warehouse.table("gold", "top_catalog_directors")
    source, changes_df = _create_changes_stream(spark, data_dir)
    replay(partial(monitors.start_top_directors, warehouse, table, changes_df), source)
    return table.read().orderBy(desc("totalMovies"), "director")


def stream_daily_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, missing-title and late-arriving catalog changes per day."""
    table = Warehouse.scratch(spark).table("gold", "daily_change_counts")
    source, changes_df = _create_changes_stream(spark, data_dir)
    replay(partial(monitors.start_daily_change_counts, table, changes_df), source)
    return table.read().drop(bronze.RUN_NUMBER)


def _create_ratings_stream(
    spark: SparkSession, data_dir: str
) -> tuple[ReplaySource, DataFrame]:
    source = ReplaySource.of_records(
        load(spark, data_dir, "rating_rows"), "exported_at"
    )
    return source, source.records(SCHEMAS["rating_rows"])


def _create_changes_stream(
    spark: SparkSession, data_dir: str
) -> tuple[ReplaySource, DataFrame]:
    source = ReplaySource.of_records(
        load(spark, data_dir, "title_updates"), "landed_at"
    )
    return source, source.records(SCHEMAS["title_updates"])


def _create_silver_titles_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.silver_titles.replace(views.titles(spark, data_dir))
    return warehouse
