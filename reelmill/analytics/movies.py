"""Summaries of the gold movies and of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode_outer,
    expr,
    isnotnull,
    lag,
    median,
    posexplode_outer,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from reelmill.functions.parsing import long_date
from reelmill.functions.text import list_items
from reelmill.operators.dedupe import desc_nulls_last, lowest, top_n_per_key
from reelmill.plans.gold import null_if_out_of_range
from reelmill.plans.reports import TOP_N


def ratings_by_genre(movies: DataFrame) -> DataFrame:
    """Movies and their plain and vote-weighted mean rating, per genre and release year."""
    weight = when(expr("score IS NOT NULL AND imdbVotes > 0"), col("imdbVotes"))
    return (
        movies.withColumn("score", null_if_out_of_range("imdbRating"))
        .withColumn("weight", weight.cast("double"))
        .withColumn("genre", explode_outer(list_items("listedIn")))
        .groupBy("genre", "releaseYear")
        .agg(
            F.count("*").alias("movies"),
            F.count("score").alias("ratedMovies"),
            avg("score").alias("avgRating"),
            expr("sum(score * weight) / sum(weight) AS weightedRating"),
        )
    )


def totals_by_country(movies: DataFrame) -> DataFrame:
    """Movies by country and certification, with subtotals that count a co-production once.

    Subtotals across countries count a movie at its first country only, which saves a distinct
    count. The four levels are rolled up from the finest one, not from the movies.
    """
    cells = (
        movies.select(
            posexplode_outer(list_items("country")).alias("place", "country"),
            "ageCertification",
        )
        .groupBy("country", "ageCertification")
        .agg(
            F.count("*").alias("listed"),
            expr("count_if(coalesce(place, 0) = 0) AS first"),
        )
    )
    level = expr("array('both', 'country', 'certification')[int(grouping_id())]").alias(
        "level"
    )
    count = expr("if(grouping(country) = 0, sum(listed), sum(first))").alias("movies")
    columns = ["country", "ageCertification"]
    grouped = cells.groupingSets([columns, columns[:1], columns[1:]], *columns).agg(
        level, count
    )
    # Unlike an empty grouping set, this gives its row even for no movies. It reads both counts,
    # though first is never the greater, so that it shares the cells' shuffle with the other levels.
    total = cells.selectExpr(
        "'total' AS level", "coalesce(sum(least(first, listed)), 0) AS movies"
    )
    return grouped.unionByName(total, allowMissingColumns=True).select(
        "level", *columns, "movies"
    )


def top_rated_per_year(
    movies: DataFrame, min_votes: int = 1000, limit: int = TOP_N
) -> DataFrame:
    """Each release year's best-rated movies among those with enough votes."""
    eligible = movies.filter(
        isnotnull("releaseYear")
        & isnotnull(null_if_out_of_range("imdbRating"))
        & (col("imdbVotes") >= min_votes)
    )
    order = [
        desc_nulls_last("imdbRating"),
        desc_nulls_last("imdbVotes"),
        lowest("title"),
    ]
    return top_n_per_key(eligible, ["releaseYear"], order, limit).select(
        "releaseYear", "place", "title", "director", "imdbRating", "imdbVotes"
    )


def director_career_stats(movies: DataFrame) -> DataFrame:
    """Each director's output, active years, longest pause, mean rating and best film."""
    yearly = (
        movies.filter("director IS NOT NULL")
        .withColumn("score", null_if_out_of_range("imdbRating"))
        .groupBy("director", null_if_out_of_range("releaseYear").alias("year"))
        .agg(
            F.count("*").alias("movies"),
            F.count("score").alias("rated"),
            F.sum("score").alias("scores"),
            F.min(when(isnotnull("score"), struct(-col("score"), "title"))).alias(
                "best"
            ),
        )
    )
    # However prolific, a director has one row per plausible year here.
    pause = col("year") - lag("year").over(
        Window.partitionBy("director").orderBy("year")
    )
    return (
        yearly.withColumn("pause", pause)
        .groupBy("director")
        .agg(
            F.sum("movies").alias("movies"),
            F.min("year").alias("firstYear"),
            F.max("year").alias("lastYear"),
            F.max("pause").alias("longestGap"),
            try_divide(F.sum("scores"), F.sum("rated")).alias("avgRating"),
            F.min("best")["title"].alias("bestTitle"),
        )
    )


def monthly_growth(titles: DataFrame) -> DataFrame:
    """Per type and month: the titles added, their running total, and their median age.

    The median keeps a count per different age, and ages between four-digit years are few.
    """
    months = (
        titles.withColumn("added", long_date("dateAdded"))
        .groupBy("type", trunc("added", "month").alias("monthStart"))
        .agg(
            F.count("added").alias("added"),
            median(year("added") - null_if_out_of_range("releaseYear")).alias(
                "medianAge"
            ),
        )
        .filter("added > 0")
    )
    so_far = F.sum("added").over(Window.partitionBy("type").orderBy("monthStart"))
    return months.select(
        "type", "monthStart", "added", so_far.alias("addedSoFar"), "medianAge"
    )
