"""Director-actor collaborations and movie similarity based on shared credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from reelmill.functions.text import list_items
from reelmill.operators.joins import lookup_join, salted_join
from reelmill.operators.similar_sets import find_most_similar_sets
from reelmill.session import materialize, repartition_for_fanout


def find_director_actor_pairs(movies: DataFrame, min_movies: int = 2) -> DataFrame:
    """Return director-actor pairs with at least ``min_movies`` movies together.

    Directors with fewer movies are filtered out before the cast lists are exploded.
    """
    director_credits = materialize(
        movies.select(
            explode(list_items("director")).alias("director"), "cast", "releaseYear"
        )
    )
    movie_counts = director_credits.groupBy("director").agg(
        count("*").alias("directed")
    )
    eligible_directors = movie_counts.filter(f"directed >= {min_movies:d}")
    eligible_credits = salted_join(
        director_credits,
        eligible_directors,
        ["director"],
        "directed",
        ["cast", "releaseYear"],
    )
    return (
        repartition_for_fanout(eligible_credits)
        .withColumn("actor", explode(list_items("cast")))
        .filter("actor <> director")
        .groupBy("director", "actor")
        .agg(
            count("*").alias("movies"),
            F.min("releaseYear").alias("firstYear"),
            F.max("releaseYear").alias("lastYear"),
            expr("count(*) / max(directed) AS shareOfDirector"),
        )
        .filter(col("movies") >= min_movies)
    )


def find_similar_movies(
    movies: DataFrame, limit: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each movie's most similar movies, ranked by overlap in directors and cast."""
    people = list_items("director", "cast").alias("items")
    people_sets = materialize(movies.select(col("rowId").alias("id"), "title", people))
    titles = people_sets.select("id", "title")
    similar = find_most_similar_sets(people_sets, limit, min_shared).join(titles, "id")
    return lookup_join(
        similar, titles.toDF("other", "similarTitle"), ["other"], "inner"
    ).selectExpr(
        "id AS rowId",
        "place",
        "title",
        "other AS similarRowId",
        "similarTitle",
        "shared AS sharedPeople",
        "similarity",
    )
