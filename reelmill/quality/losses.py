"""Identify and reconcile the raw rows dropped before the gold layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from reelmill.functions.parsing import safe_int
from reelmill.functions.text import cleaned
from reelmill.operators.columns import ensure_columns
from reelmill.operators.filters import drop_missing_keys
from reelmill.operators.joins import left_enrich, salted_join
from reelmill.plans import bronze, silver
from reelmill.plans.silver import FILM_KEY, MOVIE, TITLE_KEY
from reelmill.sources.input_files import SOURCE_FILE

# Deduplication rules in priority order, each mapped to the column it compares.
_RULES = {"director": "_hasDirector", "date": "_addedOn", "show_id": "showId"}


def rejected_titles(raw: DataFrame) -> DataFrame:
    """Return listings that silver rejects for a missing title, with raw fields in ``rawTitle``."""
    titles = ensure_columns(
        bronze.standardize(raw), dict.fromkeys(FILM_KEY, "string")
    ).select(
        struct("*").alias("rawTitle"),
        "rowId",
        cleaned("title").alias("title"),
        cleaned("releaseYear").alias("releaseYear"),
    )
    return _summarize_rejects(
        titles, "titles", "rowId", "rawTitle", when(isnull("title"), "no_title")
    )


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """Return records that silver rejects for a missing key, with raw fields in ``rawRating``."""
    ratings = silver.merge_rating_aliases(
        bronze.standardize(raw).withColumn("rawRating", struct("*"))
    )
    reason = (
        when(isnull("title"), "no_title")
        .when(isnull("releaseYear"), "no_year")
        .when(isnull(safe_int("releaseYear")), "unreadable_year")
    )
    return _summarize_rejects(ratings, "ratings", "recordId", "rawRating", reason)


def discarded_listings(titles: DataFrame) -> DataFrame:
    """Return parsed listings dropped as duplicates, with the retained row ID and deciding rule."""

    def select_ranking_fields(listings: DataFrame, alias: str) -> DataFrame:
        ranking_sql = f"struct(rowId, {', '.join(_RULES.values())}) AS {alias}"
        key_sql = f"struct({', '.join(TITLE_KEY)}) AS key"
        return silver.with_preference_columns(listings).selectExpr(key_sql, ranking_sql)

    listings = select_ranking_fields(drop_missing_keys(titles, ["title"]), "own")
    retained_listings = select_ranking_fields(silver.current_listings(titles), "kept")
    retained_listings = retained_listings.join(
        listings.groupBy("key").count().filter("count > 1"), "key"
    )
    when_clauses = (
        f"WHEN NOT own.{column} <=> kept.{column} THEN '{rule}'"
        for rule, column in _RULES.items()
    )
    decided_by = f"CASE {' '.join(when_clauses)} ELSE 'row_id' END AS decidedBy"
    return (
        salted_join(listings, retained_listings, ["key"], "count", ["own"])
        .filter("own.rowId <> kept.rowId")
        .selectExpr("own.rowId", "key.*", "kept.rowId AS keptRowId", decided_by)
    )


def row_fates(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count each source's parsed rows that are dropped at each step or reach gold."""
    row_count = count("*").alias("rows")
    listing_counts = titles.groupBy(*TITLE_KEY).agg(row_count)
    listing_counts = listing_counts.withColumn("inGold", equal_null("type", lit(MOVIE)))
    movie_keys = listing_counts.filter("inGold").select(*FILM_KEY, "inGold")
    rating_counts = left_enrich(
        ratings.groupBy(*FILM_KEY).agg(row_count), movie_keys, FILM_KEY, ""
    )
    return _count_row_outcomes(
        listing_counts, "titles", "title IS NOT NULL", "not_movie"
    ).union(
        _count_row_outcomes(
            rating_counts,
            "ratings",
            "title IS NOT NULL AND releaseYear IS NOT NULL",
            "not_in_catalog",
        )
    )


def _summarize_rejects(
    df: DataFrame, source: str, id_column: str, raw_column: str, reason: Column
) -> DataFrame:
    rejects = df.select(
        lit(source).alias("source"),
        col(id_column).alias("sourceId"),
        reason.alias("reason"),
        "title",
        col("releaseYear").alias("yearText"),
        col(f"{raw_column}.{SOURCE_FILE}").alias("sourceFile"),
        raw_column,
    ).filter("reason IS NOT NULL")
    return rejects.groupBy(*rejects.columns).agg(count("*").alias("copies"))


def _count_row_outcomes(
    key_counts: DataFrame, source: str, has_key_sql: str, exclusion_label: str
) -> DataFrame:
    """Count rows by outcome: deduplication keeps one per key, which reaches gold if ``inGold``."""
    counts = key_counts.withColumn("hasKey", expr(has_key_sql)).selectExpr(
        "coalesce(sum(rows) FILTER (WHERE NOT hasKey), 0) AS no_key",
        "coalesce(sum(rows - 1) FILTER (WHERE hasKey), 0) AS duplicate",
        f"count_if(hasKey AND inGold IS NOT TRUE) AS {exclusion_label}",
        "count_if(hasKey AND inGold) AS in_gold",
    )
    return counts.unpivot(
        lit(source).alias("source"), counts.columns, "fate", "rowCount"
    )
