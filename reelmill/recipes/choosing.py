"""Recipes for deduplicating by key and joining the catalog with the ratings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.columns import coalesce_columns
from reelmill.operators.dedupe import desc_nulls_last, deduplicate_by_key
from reelmill.operators.filters import drop_missing_keys
from reelmill.operators.joins import left_enrich
from reelmill.plans import gold, silver, views
from reelmill.plans.gold import SCORES
from reelmill.plans.silver import FILM_KEY, TITLE_KEY


def latest_change_per_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each ``showId``, breaking ties by highest ``updateId``."""
    changes_df = drop_missing_keys(views.title_changes(spark, data_dir), ["showId"])
    latest_df = silver.get_latest_changes(changes_df, ["showId"])
    return latest_df.select("showId", "updateId", "changedAt", "title")


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record for each title, from the initial export or a later update."""
    titles_df = silver.clean_titles(views.raw_listings(spark, data_dir))
    return titles_df.select(*TITLE_KEY, "showId", "rowId", "updateId")


def best_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial-export row gold would pick per movie if silver did not deduplicate."""
    best_df = gold.select_best_listings(
        drop_missing_keys(views.listings(spark, data_dir), ["title"])
    )
    return best_df.select(*FILM_KEY, "rowId", "showId", "imdbRating", "duration")


def best_rating_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's top-rated silver record with all columns, including its source file."""
    order_by = [desc_nulls_last(name) for name in SCORES]
    return deduplicate_by_key(
        views.ratings(spark, data_dir), FILM_KEY, order_by, tie_break=["recordId"]
    )


def best_catalog_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate movies across all deliveries, keeping the row with the highest catalog score."""
    listings_df = drop_missing_keys(
        silver.parse_titles(views.raw_listings(spark, data_dir)), ["title"]
    )
    movies_df = gold.filter_movie_listings(listings_df).select(
        *FILM_KEY, "showId", *SCORES
    )
    return gold.deduplicate_movies(movies_df)


def movies_beside_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each movie's catalog score and votes with those of its best feed rating."""
    movies_df = views.catalog_movies(spark, data_dir).select(
        *FILM_KEY, "imdbScore", "imdbVotes"
    )
    ratings_df = gold.select_best_ratings(
        views.ratings(spark, data_dir), SCORES
    ).select(*FILM_KEY, *SCORES)
    return left_enrich(movies_df, ratings_df, FILM_KEY, "feed_")


def preferred_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's score and votes from the feed, falling back to the catalog."""
    source_cols = {
        "imdbRating": ["feed_imdbRating", "imdbScore"],
        "imdbVotes": ["feed_imdbVotes", "imdbVotes"],
    }
    movies_df = coalesce_columns(movies_beside_ratings(spark, data_dir), source_cols)
    return movies_df.select(*FILM_KEY, *SCORES)
