"""Tests for the individual transformation rules of the silver and gold layers."""

from __future__ import annotations

from datetime import datetime

import pytest

from reelmill.plans import bronze, gold, reports, silver
from reelmill.quality.conformance import AcceptanceError, validate_gold_keys
from tests.support import create_df, collect_sorted_rows

TITLES_SCHEMA = (
    "title string, releaseYear int, type string, primaryDirector string, rating string, "
    "duration string, imdbScore double, imdbVotes int"
)
RATINGS_SCHEMA = (
    "recordId long, title string, releaseYear int, imdbRating double, imdbVotes int, "
    "runtimeMinutes int, ageCertification string, primaryDirector string, directorPersonId int, "
    "directorName string"
)


def test_title_deduplication_orders_by_director_presence_parsed_date_and_numeric_id(
    spark,
):
    raw_df = create_df(
        spark,
        "row_id long, title string, director string, date_added string, show_id string",
        (1, "director", " ", "May 1, 2022", "s2"),
        (2, "director", "Ann", "May 1, 2021", "s1"),
        (3, "date", "Zed", "September 9, 2020", "s4"),
        (4, "date", "Ann", "April 1, 2021", "s3"),
        (5, "number", None, None, "s9"),
        (6, "number", None, "2021-05-09", "s10"),
        (8, " copy", None, None, None),
        (7, "copy ", None, None, None),
        (9, "  ", "Ann", None, None),
    )
    assert collect_sorted_rows(silver.clean_titles(raw_df), "rowId") == [
        (2,),
        (4,),
        (6,),
        (7,),
    ]


def test_latest_update_supersedes_original_and_earlier_updates(spark):
    raw_df = create_df(
        spark,
        "title string, director string, update_id long, changed_at timestamp_ntz",
        ("undated", "Ann", None, None),
        ("undated", None, 1, None),
        ("late", None, 2, datetime(2026, 2, 1)),
        ("late", "Ann", 3, datetime(2026, 1, 1)),
        ("late", "Ann", 4, None),
    )
    assert collect_sorted_rows(silver.clean_titles(raw_df), "updateId") == [(1,), (2,)]


def test_rating_fields_use_first_non_blank_alias_even_if_unparseable(spark):
    raw_df = create_df(
        spark,
        "Title string, `Start Year` string, rating string, AVERAGE_RATING string, "
        "`Runtime (min)` string, directors string, source_file string",
        (
            "blank",
            "2020",
            " ",
            "7.5",
            "95",
            " Ann , Bo",
            "ratings/1999backup/2010/a.csv",
        ),
        ("junk", "2020.0", "7,1", "7.5", "95 min", ", Bo", "a.csv"),
        ("no year", "TBA", "7", None, None, None, "a.csv"),
    )
    fields = (
        "title",
        "releaseYear",
        "imdbRating",
        "runtimeMinutes",
        "primaryDirector",
        "fileYear",
    )
    assert collect_sorted_rows(silver.clean_ratings(raw_df), *fields) == [
        ("blank", 2020, 7.5, 95, "Ann", 2010),
        ("junk", 2020, None, None, None, None),
    ]


def test_gold_has_exactly_one_row_per_catalog_movie(spark):
    titles_df = create_df(
        spark,
        "title string, releaseYear int, type string, showId string, _sourceFile string",
        ("Mill", 2020, "Movie", "s9", "a"),
        ("Mill", 2020, "Movie", "s10", "a"),
        ("Mill", None, "Movie", "s1", "a"),
        ("Show", 2020, "TV Show", "s2", "a"),
    )
    rating_rows = [
        ("Mill", 2020, 5.0),
        ("Mill", 2020, 6.0),
        ("Show", 2020, 7.0),
        ("MILL", 2020, 8.0),
    ]
    ratings_df = create_df(
        spark, "title string, releaseYear int, imdbRating double", *rating_rows
    )
    movies_df = gold.conform(titles_df, ratings_df)
    assert sorted(movies_df.columns) == sorted(gold.MOVIE_COLUMNS)
    assert collect_sorted_rows(
        movies_df, "title", "releaseYear", "showId", "imdbRating"
    ) == [
        ("Mill", None, "s1", None),
        ("Mill", 2020, "s10", 6.0),
    ]


def test_each_enriched_column_falls_back_row_by_row(spark):
    title_values = (2020, "Movie", "Listed", "PG", "95 min", 5.0, 50)
    titles_df = create_df(
        spark,
        TITLES_SCHEMA,
        *((title, *title_values) for title in ("both", "hollow", "unrated")),
        *((title, 2020, "Movie", *[None] * 5) for title in ("bare", "nothing")),
    )
    rating_values = (2020, 7.0, 70, 100, "R", "Rated", None, None)
    ratings_df = create_df(
        spark,
        RATINGS_SCHEMA,
        (1, "both", *rating_values),
        (2, "bare", *rating_values),
        (3, "hollow", 2020, *[None] * 7),
    )
    assert collect_sorted_rows(
        gold.conform(titles_df, ratings_df), "title", *gold.ENRICHED_COLUMNS
    ) == [
        ("bare", "Rated", "R", 100, 7.0, 70),
        ("both", "Rated", "PG", 100, 7.0, 70),
        ("hollow", "Listed", "PG", 95, 5.0, 50),
        ("nothing", None, None, None, None, None),
        ("unrated", "Listed", "PG", 95, 5.0, 50),
    ]


def test_director_is_selected_by_lowest_person_id_regardless_of_rating(spark):
    titles_df = create_df(spark, "title string, releaseYear int", ("Mill", 2020))
    ratings_df = create_df(
        spark,
        RATINGS_SCHEMA,
        (1, "Mill", 2020, 9.0, 1, None, None, "Best", 10, "Ten"),
        (2, "Mill", 2020, 1.0, 1, None, None, "Worst", 9, "Nine"),
    )
    assert collect_sorted_rows(
        gold.conform(titles_df, ratings_df), "director", "imdbRating"
    ) == [("Nine", 9.0)]


def test_pipeline_handles_sources_without_optional_columns(spark, warehouse):
    titles_schema = "title string, release_year string, duration string"
    ratings_key_schema = "title string, year string"
    titles_df = create_df(
        spark, titles_schema, ("Mill", "2020", "2 Seasons"), ("Weir", "TBA", None)
    )
    ratings_df = create_df(
        spark,
        f"{ratings_key_schema}, rating string, directors string",
        ("Mill", "2020", "7", "Al, Bo"),
    )
    bronze.ingest_source_records(warehouse, titles_df, ratings_df)
    silver.run(warehouse)
    gold.run(warehouse)
    movies_df = warehouse.gold_movies.read().select(
        "title", "releaseYear", *gold.ENRICHED_COLUMNS
    )
    assert collect_sorted_rows(movies_df) == [
        ("Mill", 2020, "Al", None, 2, 7.0, None),
        ("Weir", *[None] * 6),
    ]
    assert dict(movies_df.dtypes)["imdbVotes"] == "int"


def test_repair_deduplicates_by_rating_then_votes_then_latest_run(spark, warehouse):
    schema = f"title string, releaseYear int, imdbRating double, imdbVotes int, {
        bronze.RUN_NUMBER
    } int"
    first_batch = [
        ("rated", 2020, 8.0, 1, 1),
        ("voted", 2020, 7.0, 9, 1),
        ("tied", None, None, None, 1),
    ]
    second_batch = [
        ("rated", 2020, None, 5, 2),
        ("voted", 2020, 7.0, 2, 2),
        ("tied", None, None, None, 2),
    ]
    for batch in (first_batch, second_batch):
        warehouse.gold_movies.append(create_df(spark, schema, *batch))
    gold.repair(warehouse)
    assert collect_sorted_rows(warehouse.gold_movies.read()) == [
        first_batch[0],
        second_batch[2],
        first_batch[1],
    ]


def test_sources_missing_key_columns_are_rejected(spark):
    titles_df = silver.clean_titles(create_df(spark, "title string", ("Mill",)))
    with pytest.raises(ValueError, match="lack a releaseYear column"):
        gold.conform(titles_df, create_df(spark, RATINGS_SCHEMA))
    with pytest.raises(ValueError, match="no title column"):
        silver.clean_ratings(create_df(spark, "name string"))


def test_gold_validation_reports_duplicate_missing_and_unexpected_keys(spark):
    def create_keys_df(*titles: str):
        return create_df(
            spark, "title string, releaseYear int", *((t, None) for t in titles)
        )

    validate_gold_keys(create_keys_df("a", "b"), create_keys_df("b", "a"))
    with pytest.raises(AcceptanceError, match="1 repeated, 1 missing, 1 unlisted"):
        validate_gold_keys(create_keys_df("a", "a", "c"), create_keys_df("a", "b"))


def test_reports_are_sorted_and_break_top_n_ties_by_name(spark):
    names = [f"name {i:02}" for i in range(30)]
    movies = [(2021, name) for name in reversed(names)] + [(None, "Zed"), (2020, "Zed")]
    movies += [(2020, ""), (2020, None)] * 3
    movies_df = create_df(spark, "releaseYear int, director string", *movies)
    per_year_df = reports.query_movies(movies_df, reports.REPORTS["titles_per_year"])
    assert per_year_df.collect() == [(None, 1), (2020, 7), (2021, 30)]
    top_directors_df = reports.query_movies(movies_df, reports.REPORTS["top_directors"])
    assert top_directors_df.collect() == [
        ("Zed", 2),
        *((name, 1) for name in names[:24]),
    ]
