"""Lazy DataFrame views of the layers over source datasets, for queries that need no tables.

Nothing is written, and column pruning lets Spark read only the source columns a query uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.filters import filter_by_category, drop_missing_keys
from reelmill.plans import gold, silver
from reelmill.sources.deliveries import load


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalog rows, cleaned and typed."""
    return silver.parse_titles(load(spark, data_dir, "title_rows"))


def movie_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog movie's title and year, avoiding the cost of ranking its listings."""
    movies = filter_by_category(listings(spark, data_dir), "type", silver.MOVIE)
    return drop_missing_keys(movies, ["title"]).select(*silver.FILM_KEY).distinct()


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver titles."""
    return silver.clean_titles(load(spark, data_dir, "title_rows"))


def catalog_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver titles filtered to movies."""
    return silver.clean_movies(load(spark, data_dir, "title_rows"))


def title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalog change records, cleaned and typed."""
    return silver.parse_titles(load(spark, data_dir, "title_updates"))


def raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the initial catalog export with its later changes, without cleaning."""
    changes = load(spark, data_dir, "title_updates")
    return load(spark, data_dir, "title_rows").unionByName(
        changes, allowMissingColumns=True
    )


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver ratings."""
    return silver.clean_ratings(load(spark, data_dir, "rating_rows"))


def gold_movies(
    spark: SparkSession, data_dir: str, enriched: Sequence[str] = gold.ENRICHED_COLUMNS
) -> DataFrame:
    """Return the gold movies with the ``enriched`` columns."""
    return gold.conform(
        catalog_movies(spark, data_dir), ratings(spark, data_dir), enriched
    )
