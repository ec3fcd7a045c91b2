"""Predefined matching jobs that read from a directory of source datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.matching import identity, recovery
from reelmill.plans import gold, silver, views
from reelmill.plans.gold import SCORES
from reelmill.plans.silver import FILM_KEY
from reelmill.session import materialize
from reelmill.sources.deliveries import load


def match_by_normalized_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings for unmatched movies, ignoring case, spacing and punctuation in titles."""
    films = materialize(_load_best_ratings(spark, data_dir))
    return recovery.match_on_normalized_title(views.movie_keys(spark, data_dir), films)


def match_by_nearest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings for unmatched movies whose release year in the feed is off by one or two."""
    return recovery.match_on_nearest_year(
        views.movie_keys(spark, data_dir), _load_best_ratings(spark, data_dir)
    )


def match_by_edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ratings for unmatched movies whose title has a typo in one of the sources."""
    films = materialize(_load_best_ratings(spark, data_dir))
    return recovery.match_on_edit_distance(views.movie_keys(spark, data_dir), films)


def recovered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three matching methods and return one rating per recovered movie, with its method."""
    films = materialize(_load_best_ratings(spark, data_dir))
    return recovery.recover_ratings(
        materialize(views.movie_keys(spark, data_dir)), films
    )


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each film's title and year variants across sources to one canonical identity."""
    listing_keys = views.listings(spark, data_dir).select(*FILM_KEY)
    return identity.cluster_films(
        listing_keys.union(views.ratings(spark, data_dir).select(*FILM_KEY))
    )


def director_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the feed's director ids that are connected by shared names to one canonical id."""
    return identity.cluster_directors(
        silver.parse_ratings(load(spark, data_dir, "rating_rows"))
    )


def _load_best_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.select_best_ratings(views.ratings(spark, data_dir), SCORES).select(
        *FILM_KEY, *SCORES
    )
