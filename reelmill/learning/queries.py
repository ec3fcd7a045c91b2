"""Predefined ML queries over a directory of source datasets.

Supervised models also log their test metrics, which ``Evaluation.of`` reads from the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.learning import matcher, ratings, segments, text
from reelmill.plans import views
from reelmill.sources.deliveries import load


def predict_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every gold movie, mainly to impute those missing from both sources."""
    enriched_columns = ["director", "ageCertification", "imdbRating"]
    return ratings.estimate_ratings(
        views.gold_movies(spark, data_dir, enriched_columns)
    )


def predict_age_certification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each catalog movie's age certification from its description, genres and duration."""
    return text.suggest_certifications(views.catalog_movies(spark, data_dir))


def predict_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each catalog title from its description."""
    return text.suggest_genres(views.titles(spark, data_dir))


def learned_title_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability for each ambiguous pair of a listing and a feed record."""
    return matcher.score_pairs(load(spark, data_dir, "match_reviews"))


def movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the gold movies into eight segments by age, runtime, rating and popularity."""
    enriched_columns = ["runtimeMinutes", "imdbRating", "imdbVotes"]
    return segments.segment_movies(views.gold_movies(spark, data_dir, enriched_columns))
