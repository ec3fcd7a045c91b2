"""Ratings feed trends and comparisons with the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, trunc

from reelmill.operators.dedupe import desc_nulls_last, lowest, top_n_per_key
from reelmill.operators.ordered import as_of_join
from reelmill.plans import gold
from reelmill.plans.gold import SCORES
from reelmill.plans.reports import TOP_N
from reelmill.plans.silver import FILM_KEY


def most_voted_missing_from_catalog(
    titles: DataFrame, ratings: DataFrame, years: range, limit: int = TOP_N
) -> DataFrame:
    """Return each year's most-voted films that are in the feed but not in the catalog."""
    ratings_in_range = ratings.filter(col("releaseYear").between(years[0], years[-1]))
    films = gold.select_best_ratings(ratings_in_range, SCORES).filter(
        "imdbVotes IS NOT NULL"
    )
    unmatched = films.join(
        titles.select(*FILM_KEY).distinct(), list(FILM_KEY), "left_anti"
    )
    ranked = top_n_per_key(
        unmatched,
        ["releaseYear"],
        [desc_nulls_last("imdbVotes"), lowest("title")],
        limit,
    )
    return ranked.select("releaseYear", "place", "title", *SCORES)


def join_ratings_as_of_change(changes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each catalog change to its film's latest published rating as of the change."""
    non_null_ratings = ratings.filter("imdbRating IS NOT NULL")
    return as_of_join(
        changes.select("updateId", *FILM_KEY, "changedAt").distinct(),
        non_null_ratings.select(*FILM_KEY, "recordId", "exportedAt", *SCORES),
        FILM_KEY,
        "changedAt",
        "exportedAt",
        tie_break="recordId",
    )


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Return each film's latest rating and votes per month, compared with its last observed month.

    Records are first reduced to one per film and month, which bounds the window partition size.
    """
    month = trunc(col("exportedAt").cast("date"), "month").alias("monthStart")
    monthly = (
        ratings.dropna(subset=SCORES)
        .groupBy(*FILM_KEY, month)
        .agg(F.max(struct("exportedAt", "recordId", *SCORES)).alias("last"))
        .select(*FILM_KEY, "monthStart", "last.imdbRating", "last.imdbVotes")
    )
    film_window = Window.partitionBy(*FILM_KEY).orderBy("monthStart")
    return monthly.withColumns(
        {
            "previousRating": lag("imdbRating").over(film_window),
            "votesGained": col("imdbVotes").cast("long")
            - lag("imdbVotes").over(film_window),
        }
    )
