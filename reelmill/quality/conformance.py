"""Quality checks on the gold movies and the join between their two sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    year,
)

from reelmill.functions.parsing import long_date
from reelmill.operators.joins import left_enrich
from reelmill.plans import gold
from reelmill.plans.gold import FEED_PREFIX, VALID_RANGES, get_column_sources
from reelmill.plans.silver import FILM_KEY

_PROVENANCE_COLUMNS = {
    "ratingFrom": "imdbRating",
    "votesFrom": "imdbVotes",
    "directorFrom": "director",
    "certificationFrom": "ageCertification",
    "runtimeFrom": "runtimeMinutes",
}
_COMPARED_COLUMNS = ("director", "ageCertification", "runtimeMinutes")


class AcceptanceError(ValueError):
    """Raised when gold has duplicate, missing or unexpected movies compared with the catalog."""


def validate_gold_keys(movies: DataFrame, titles: DataFrame) -> None:
    """Raise :class:`AcceptanceError` unless gold ``movies`` match the silver ``titles`` by key."""
    keys = movies.select(*FILM_KEY, lit(True).alias("inGold")).union(
        gold.filter_movie_listings(titles).select(*FILM_KEY, lit(False))
    )
    violation_counts = (
        keys.groupBy(*FILM_KEY)
        .agg(expr("count_if(inGold) AS held"), expr("count_if(NOT inGold) AS listed"))
        .selectExpr(
            "count_if(held > 1) AS repeated",
            "count_if(held = 0) AS missing",
            "count_if(listed = 0) AS unlisted",
        )
        .first()
    )
    errors = [
        f"{count} {violation}"
        for violation, count in violation_counts.asDict().items()
        if count
    ]
    if errors:
        raise AcceptanceError(
            f"Gold doesn't match the catalog's movies: {', '.join(errors)}"
        )


def value_violations(movies: DataFrame) -> DataFrame:
    """Return one row per gold movie and violated rule, with the invalid value."""

    def build_range_rule(column: str) -> tuple[Column, str]:
        return ~col(column).between(*VALID_RANGES[column]), column

    rules = {
        "year_missing": (isnull("releaseYear"), "releaseYear"),
        "year_range": build_range_rule("releaseYear"),
        "rating_range": build_range_rule("imdbRating"),
        "votes_negative": (expr("imdbVotes < 0"), "imdbVotes"),
        "runtime_range": build_range_rule("runtimeMinutes"),
        "added_before_release": (expr("yearAdded < releaseYear"), "yearAdded"),
    }
    checks = [
        struct(
            lit(rule).alias("ruleName"),
            col(column).cast("double").alias("badValue"),
            is_violated.alias("broken"),
        )
        for rule, (is_violated, column) in rules.items()
    ]
    with_year_added = movies.withColumn("yearAdded", year(long_date("dateAdded")))
    return (
        with_year_added.select(*FILM_KEY, inline(array(*checks)))
        .filter("broken")
        .drop("broken")
    )


def field_provenance(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each gold movie's source record IDs and the source of each enriched column."""

    def resolve_source(column: str) -> Column:
        candidates = [
            when(isnotnull(source_column), source)
            for source, source_column in get_column_sources(column)
        ]
        return coalesce(*candidates, lit("none"))

    return gold.match_ratings(titles, ratings).select(
        *FILM_KEY,
        "rowId",
        col(f"{FEED_PREFIX}recordId").alias("recordId"),
        *(
            resolve_source(column).alias(name)
            for name, column in _PROVENANCE_COLUMNS.items()
        ),
    )


def find_source_conflicts(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find fields where a movie's listing and best rating record have different non-null values."""
    value_pairs = [
        struct(
            lit(field).alias("fieldName"),
            col(dict(get_column_sources(field))["titles"])
            .cast("string")
            .alias("titlesValue"),
            col(dict(get_column_sources(field))["ratings"])
            .cast("string")
            .alias("ratingsValue"),
        )
        for field in _COMPARED_COLUMNS
    ]
    return (
        gold.match_ratings(titles, ratings, _COMPARED_COLUMNS)
        .select(*FILM_KEY, inline(array(*value_pairs)))
        .filter("titlesValue <> ratingsValue")
    )


def compute_coverage_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count movies per release year that match ratings by full key, title only or not at all."""
    rated_films = ratings.select(*FILM_KEY).distinct().withColumn("Rated", lit(True))
    rated_titles = rated_films.groupBy("title").agg(F.min("releaseYear").alias("Rated"))
    joined = left_enrich(movies.select(*FILM_KEY), rated_films, FILM_KEY, "film")
    joined = left_enrich(joined, rated_titles, ["title"], "title")
    return joined.groupBy("releaseYear").agg(
        F.count("*").alias("movies"),
        F.count("filmRated").alias("matched"),
        expr("count(titleRated) - count(filmRated) AS titleOnly"),
        expr("count(*) - count(titleRated) AS notFound"),
        expr("count(filmRated) / count(*) AS matchRate"),
    )
