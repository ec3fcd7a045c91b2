"""Find ratings for the movies that the exact join on title and year misses.

Each function takes movies (one row per title and year) and films (each film's best rating). All
except :func:`match_on_nearest_year` scan the films more than once, so materialize them first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    try_add,
)

from reelmill.functions.text import folded
from reelmill.operators.columns import union_with_label
from reelmill.operators.dedupe import best_row, deduplicate_by_key
from reelmill.operators.edit_distance import edit_distance_join
from reelmill.operators.joins import lookup_join
from reelmill.plans.gold import SCORES
from reelmill.plans.silver import FILM_KEY


def recover_ratings(movies: DataFrame, films: DataFrame) -> DataFrame:
    """Return a rating per unmatched movie, from the most reliable ``method`` that finds one."""
    same_year = col("releaseYear").alias("matchedYear")
    same_title = col("title").alias("matchedTitle")
    matches_by_method = {
        "folded_title": match_on_normalized_title(movies, films).select("*", same_year),
        "nearest_year": match_on_nearest_year(movies, films).select("*", same_title),
        "edit_distance": match_on_edit_distance(movies, films).select("*", same_year),
    }
    columns = (*FILM_KEY, "matchedTitle", "matchedYear", "imdbRating")
    candidates = {
        method: matches.selectExpr(*columns, f"{priority} AS risk").filter(
            "imdbRating IS NOT NULL"
        )
        for priority, (method, matches) in enumerate(matches_by_method.items())
    }
    best_matches = deduplicate_by_key(
        union_with_label("method", candidates), FILM_KEY, [], tie_break=["risk"]
    )
    return best_matches.select(*columns, "method")


def find_unmatched_movies(movies: DataFrame, films: DataFrame) -> DataFrame:
    """Return the non-null movie keys that have no exact match in ``films``."""
    return movies.select(*FILM_KEY).dropna().join(films, list(FILM_KEY), "left_anti")


def match_on_normalized_title(movies: DataFrame, films: DataFrame) -> DataFrame:
    """Match on year and lowercased alphanumeric title, keeping the highest-rated candidate."""
    best_rated = films.groupBy(folded("title").alias("folded"), "releaseYear").agg(
        best_row(["title", *SCORES], SCORES, tie_break=["title"]).alias("best"),
        count("*").alias("candidates"),
    )
    unmatched = (
        find_unmatched_movies(movies, films)
        .withColumn("folded", folded("title"))
        .dropna()
    )
    matches = lookup_join(unmatched, best_rated, ["folded", "releaseYear"], "inner")
    match_cols = ("best.title AS matchedTitle", "best.imdbRating", "best.imdbVotes")
    return matches.selectExpr(*FILM_KEY, *match_cols, "candidates")


def match_on_nearest_year(
    movies: DataFrame, films: DataFrame, max_gap: int = 2
) -> DataFrame:
    """Match on title and the nearest year within ``max_gap``; ties go to the earlier year.

    Each movie is exploded to every year in range, including its own, so a single equi-join both
    finds the candidates and identifies the movies that already have an exact match.
    """
    gap = explode(sequence(lit(-max_gap), lit(max_gap))).alias("yearGap")
    candidate_keys = movies.select(*FILM_KEY, gap).withColumn(
        "matchedYear", try_add("releaseYear", "yearGap")
    )
    match_struct = struct("matchedYear", "yearGap", "imdbRating", "imdbVotes")
    return (
        candidate_keys.join(
            films.withColumnRenamed("releaseYear", "matchedYear"),
            ["title", "matchedYear"],
        )
        .groupBy(*FILM_KEY)
        .agg(min_by(match_struct, struct(F.abs("yearGap"), "yearGap")).alias("best"))
        .select(*FILM_KEY, "best.*")
        .filter("yearGap <> 0")
    )


def match_on_edit_distance(
    movies: DataFrame, films: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match on year and a title within ``max_distance`` edits, keeping the closest candidate."""
    pairs = edit_distance_join(
        find_unmatched_movies(movies, films),
        films,
        ["releaseYear"],
        "title",
        max_distance,
        "matchedTitle",
    )
    closest = (
        pairs.groupBy(*FILM_KEY)
        .agg(
            F.min(struct("distance", "matchedTitle")).alias("best"),
            count("*").alias("candidates"),
        )
        .select(*FILM_KEY, "best.*", "candidates")
    )
    ratings = films.select(
        col("title").alias("matchedTitle"), "releaseYear", "imdbRating"
    )
    return closest.join(ratings, ["matchedTitle", "releaseYear"]).select(
        *FILM_KEY, "matchedTitle", "distance", "imdbRating", "candidates"
    )
