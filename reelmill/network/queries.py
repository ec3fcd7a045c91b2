"""Predefined collaboration network queries over a directory of input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.network import partners
from reelmill.network.communities import detect_communities
from reelmill.network.distance import compute_degrees_of_separation
from reelmill.network.graph import CreditGraph
from reelmill.network.influence import influence
from reelmill.plans import views


def director_actor_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director-actor pairs who have made multiple movies together."""
    return partners.find_director_actor_pairs(views.catalog_movies(spark, data_dir))


def similar_movies_by_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's five most similar movies by shared directors and cast."""
    return partners.find_similar_movies(views.catalog_movies(spark, data_dir))


def people_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PageRank centrality of directors and actors, based on shared movies."""
    return influence(CreditGraph.of(views.catalog_movies(spark, data_dir)))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's degrees of separation from the most prolific person."""
    return compute_degrees_of_separation(
        CreditGraph.of(views.catalog_movies(spark, data_dir))
    )


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of directors and actors who mostly work with each other."""
    return detect_communities(CreditGraph.of(views.catalog_movies(spark, data_dir)))
