"""Recipes for row-level transformations: renaming, casting and filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.parsing import (
    first_number,
    long_date,
    safe_double,
    safe_int,
    year_from_path,
)
from reelmill.functions.text import first_of_list
from reelmill.operators import columns, filters
from reelmill.plans import bronze, silver
from reelmill.sources.deliveries import load


def changes_in_camel_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog updates with column names standardized to lowerCamelCase."""
    return columns.standardize_names(load(spark, data_dir, "title_updates"))


def ratings_with_aliases_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce the feed's alias columns into one cleaned string column per field."""
    return silver.merge_rating_aliases(load(spark, data_dir, "rating_rows"))


def trimmed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the catalog's string columns without converting empty strings to null."""
    return columns.trim_strings(
        load(spark, data_dir, "title_rows"), blank_as_null=False
    )


def listings_with_optional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the initial export's score to match the feed; add missing columns as typed nulls."""
    listings_df = load(spark, data_dir, "title_rows")
    listings_df = columns.rename_if_absent(listings_df, "imdb_score", "imdb_rating")
    optional_cols = {
        "imdb_votes": "string",
        "audio_languages": "string",
        "update_id": "bigint",
    }
    return columns.ensure_columns(listings_df, optional_cols)


def listings_without_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop internal columns from the bronze catalog rows for downstream consumers."""
    return columns.drop_internal_columns(
        bronze.standardize(load(spark, data_dir, "title_rows"))
    )


def parsed_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's ``votes``, both raw and parsed as an integer."""
    ratings_df = load(spark, data_dir, "rating_rows")
    return ratings_df.select("record_id", "votes", safe_int("votes").alias("number"))


def parsed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's ``rating``, both raw and parsed as a double."""
    ratings_df = load(spark, data_dir, "rating_rows")
    return ratings_df.select(
        "record_id", "rating", safe_double("rating").alias("number")
    )


def file_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year from each feed record's source file path."""
    file_year = year_from_path("source_file").alias("fileYear")
    return load(spark, data_dir, "rating_rows").select(
        "record_id", "source_file", file_year
    )


def first_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first director from each listing's list of directors."""
    primary_director = first_of_list("trim(director)").alias("primaryDirector")
    return load(spark, data_dir, "title_rows").select("row_id", primary_director)


def numbers_in_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the duration, show number and date added from each listing's free-text fields."""
    return load(spark, data_dir, "title_rows").select(
        "row_id",
        first_number("duration").alias("durationMinutes"),
        first_number("show_id").alias("showNumber"),
        long_date("date_added").alias("addedOn"),
    )


def preferred_pair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each candidate pair's director (feed first) and year (catalog first)."""
    pairs_df = columns.trim_strings(load(spark, data_dir, "match_reviews"))
    source_cols = {
        "director": ["feed_director", "catalog_director"],
        "year": ["catalog_year", "feed_year"],
    }
    return columns.coalesce_columns(pairs_df, source_cols).select(
        "review_id", *source_cols
    )


def changes_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw catalog updates that are missing ``show_id``, ``title`` or ``changed_at``."""
    changes_df = load(spark, data_dir, "title_updates")
    return filters.drop_missing_keys(changes_df, ["show_id", "title", "changed_at"])


def raw_movie_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw catalog rows whose ``show_type`` exactly matches the movie type."""
    return filters.filter_by_category(
        load(spark, data_dir, "title_rows"), "show_type", silver.MOVIE
    )
