"""Predefined analytics queries over a directory of source datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.analytics import movies, ratings, sketches
from reelmill.plans import gold, views
from reelmill.settings import FEED_YEARS


def rated_films_not_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's 25 most-voted films missing from the catalog, as licensing candidates."""
    listings = views.listings(spark, data_dir)
    return ratings.most_voted_missing_from_catalog(
        listings, views.ratings(spark, data_dir), FEED_YEARS
    )


def rating_as_of_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film's rating as of each catalog change."""
    changes = views.title_changes(spark, data_dir)
    return ratings.join_ratings_as_of_change(changes, views.ratings(spark, data_dir))


def rating_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's monthly rating and vote trend across feed exports."""
    return ratings.monthly_trend(views.ratings(spark, data_dir))


def genre_year_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gold movie counts and ratings by genre and release year."""
    return movies.ratings_by_genre(
        views.gold_movies(spark, data_dir, ["imdbRating", "imdbVotes"])
    )


def country_certification_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gold movies by country and age certification, with subtotals."""
    return movies.totals_by_country(
        views.gold_movies(spark, data_dir, ["ageCertification"])
    )


def top_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release year's 25 top-rated gold movies with at least 1,000 votes."""
    enriched_columns = ["director", "imdbRating", "imdbVotes"]
    return movies.top_rated_per_year(
        views.gold_movies(spark, data_dir, enriched_columns)
    )


def director_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each director's gold movies."""
    return movies.director_career_stats(
        views.gold_movies(spark, data_dir, ["director", "imdbRating"])
    )


def catalog_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly catalog growth per type, with the median age of titles when added."""
    return movies.monthly_growth(views.titles(spark, data_dir))


def approx_distinct_by_file_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct film and director counts per yearly folder and for the whole feed."""
    return sketches.distinct_by_file_year(views.ratings(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of rating, votes and runtime per release year."""
    return sketches.quantiles_by_year(views.ratings(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: films that account for at least 0.2% of feed records."""
    return sketches.find_heavy_hitters(views.ratings(spark, data_dir))


def approx_catalog_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap of catalog and feed per year, as a check before conforming them."""
    movie_listings = gold.filter_movie_listings(views.listings(spark, data_dir))
    return sketches.overlap_by_year(
        movie_listings, views.ratings(spark, data_dir), FEED_YEARS
    )
