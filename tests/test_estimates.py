"""Validate approximate queries and nondeterministic previews against exact results."""

from __future__ import annotations

from collections import Counter

import pytest

from reelmill.analytics import queries, sketches
from reelmill.plans.rebuild_queries import layer_previews
from reelmill.settings import FEED_YEARS
from tests.support import sql_rows


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_distinct_film_and_director_counts_are_within_tolerance(spark, data_dir):
    exact = sql_rows(
        "SELECT if(grouping(fileYear) = 1, 'all', 'year'), fileYear, count(*), "
        "count(DISTINCT (title, releaseYear)), count(DISTINCT primaryDirector) "
        "FROM kept_ratings GROUP BY ROLLUP (fileYear)",
        data_dir,
    )
    estimates = queries.approx_distinct_by_file_year(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in estimates} == {
        (scope, year): (
            record_count,
            approx_estimate(film_count),
            approx_estimate(director_count),
        )
        for scope, year, record_count, film_count, director_count in exact
    }


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    exact = sql_rows(
        "SELECT releaseYear, measure, list(value) FROM kept_ratings "
        "UNPIVOT (value FOR measure IN (imdbRating, imdbVotes, runtimeMinutes)) GROUP BY ALL",
        data_dir,
    )
    groups = {(year, measure): values for year, measure, values in exact}
    estimates = queries.approx_rating_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row.releaseYear, row.measure]
        assert row.valueCount == len(values)
        for name, probability in sketches.QUANTILES.items():
            assert row[name] in values
            assert sum(value <= row[name] for value in values) >= (
                probability - 0.005
            ) * len(values)
            assert sum(value < row[name] for value in values) <= (
                probability + 0.005
            ) * len(values)


def test_approx_hot_keys_match_exact_counts(spark, data_dir):
    film_counts = Counter(
        sql_rows("SELECT title, releaseYear FROM kept_ratings", data_dir)
    )
    total = film_counts.total()
    expected = [
        (*film, count, total)
        for film, count in film_counts.items()
        if count / total >= 0.002
    ]
    assert sorted(queries.approx_hot_keys(spark, data_dir).collect()) == sorted(
        expected
    )


def test_approx_catalog_overlap_is_within_tolerance(spark, data_dir):
    film_sets = [
        set(sql_rows(f"SELECT releaseYear, title FROM {name}", data_dir))
        for name in ("catalog_movies", "kept_ratings")
    ]
    estimates = sorted(queries.approx_catalog_overlap(spark, data_dir).collect())
    assert [row.releaseYear for row in estimates] == list(FEED_YEARS)
    for year, *sizes in estimates:
        listed, rated = (
            {film for film in film_set if film[0] == year} for film_set in film_sets
        )
        assert sizes == [
            approx_estimate(len(s))
            for s in (listed, rated, listed | rated, listed & rated)
        ]


def test_sketches_are_within_tolerance_at_high_cardinality(spark):
    def create_films_df(start: int, end: int):
        columns = (
            "string(id) title",
            "2020 releaseYear",
            "2020 fileYear",
            "'A' primaryDirector",
        )
        return spark.range(start, end).selectExpr(*columns)

    catalog_df = create_films_df(0, 300_000)
    ratings_df = create_films_df(200_000, 600_000)
    (overlap,) = sketches.overlap_by_year(
        catalog_df, ratings_df, range(2020, 2021)
    ).collect()
    assert overlap == (
        2020,
        approx_estimate(300_000),
        approx_estimate(400_000),
        approx_estimate(600_000),
        approx_estimate(100_000),
    )
    for row in sketches.distinct_by_file_year(ratings_df).collect():
        assert row.films == approx_estimate(400_000)


def test_previews_show_stored_titles(spark, odd):
    sources = {
        "bronze_titles": ("title_rows", 10),
        "bronze_ratings": ("rating_rows", 10),
        "silver_titles": ("kept_titles", 10),
        "silver_ratings": ("kept_ratings", 10),
        "gold_movies": ("catalog_movies", 25),
    }
    previews = layer_previews(spark, odd).collect()
    for table, (source, size) in sources.items():
        preview_rows = [row for row in previews if row.tableName == table]
        title_counts = Counter(
            title for (title,) in sql_rows(f"SELECT title FROM {source}", odd)
        )
        assert sorted(row.previewNumber for row in preview_rows) == list(
            range(1, size + 1)
        )
        assert Counter(row.title for row in preview_rows) <= title_counts
