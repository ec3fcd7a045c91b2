"""Tests for quality and analytics queries on a small sample with hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from reelmill.analytics import queries as analytics
from reelmill.quality import queries as quality
from reelmill.recipes import choosing
from tests import odd_data
from tests.support import assert_same_rows

JAN, FEB, MAR = (datetime(2026, month, 10) for month in (1, 2, 3))
FEED = "ratings/2020/a.csv"
BACKUP = "backup 2019.csv"

LISTING_COLUMNS = "row_id show_id show_type title release_year director date_added rating duration".split()
LISTINGS = [
    (1, "s1", "Movie", "Mill", "2020", "Ann", "May 1, 2021", "PG", "90 min"),
    (2, "s2", "Movie", " Mill", "2020", None, "May 1, 2022", "R", "91 min"),
    (3, "s3", "Movie", "Weir", "2015", "Ann", "May 9, 2014", None, "700 min"),
    (4, "s4", "Movie", "Ford", "TBA", None, "June 1, 2021", "PG", None),
    (5, "s5", "TV Show", "Locks", "2019", "Cy", "May 2, 2021", "R", "2 Seasons"),
    (6, "s6", "Movie", " ", "2020", None, None, None, None),
]
EXTRA_FIELDS_BY_ROW = {
    1: {"country": "Peru, Chad", "listed_in": "Drama, Comedy"},
    3: {
        "country": "Peru",
        "listed_in": "Drama",
        "imdb_score": "6.0",
        "imdb_votes": "1,000",
    },
}
RECORD_COLUMNS = "record_id title release_year rating votes certificate source_file exported_at".split()
RECORDS = [
    (1, "Mill", "2020", "7.0", "1000", None, FEED, JAN),
    (2, "Mill", "2020", "8.0", "1500", "R", FEED, FEB),
    (2, "Mill", "2020", "8.0", "1500", "R", FEED, FEB),
    (3, "Weir", "2016", "5.0", "10", None, FEED, JAN),
    (4, "Race", "soon", "7,1", None, None, BACKUP, JAN),
]
CHANGE_COLUMNS = "update_id show_id title release_year changed_at".split()
CHANGES = [
    (1, "s1", "Mill", "2020", MAR),
    (2, "s1", "Mull", "2020", MAR),
    (3, " ", "Mill", "2020", None),
]
FILE_COLUMNS = "file_path landed_at csv_text".split()
CATALOG_FILES = [("titles/a.csv", JAN, "Show ID,title\ns1\nShow ID,title\ns2,Mill\n")]
FEED_FILES = [
    (FEED, JAN, "title,votes\nMill,1,2\n"),
    (BACKUP, FEB, "title,votes\nMill,1,2\n"),
]

EXPECTED = {
    quality.header_names_standardize: [
        ("titles", "Show ID", "showId", "showId", 1),
        ("titles", "title", "title", "title", 1),
        ("ratings", "title", "title", "title", 2),
        ("ratings", "votes", "votes", "imdbVotes", 2),
    ],
    quality.csv_malformed_quarantine: [
        ("titles", "titles/a.csv", 1, "short", 1, 2),
        ("titles", "titles/a.csv", 2, "repeated_header", 2, 2),
        ("ratings", FEED, 1, "long", 3, 2),
        ("ratings", BACKUP, 1, "long", 3, 2),
    ],
    quality.header_layout_inventory: [("title,votes", 2, 2, 2, JAN, FEB)],
    quality.redelivered_files: [(BACKUP, FEED, 21, 2)],
    quality.ratings_file_lineage: [
        (FEED, 2020, "folder", 4, 3, 1),
        (BACKUP, 2019, "elsewhere", 1, 1, 0),
    ],
    quality.missing_key_quarantine: [
        ("titles", 6, "no_title", None, "2020", "t.csv", 1),
        ("ratings", 4, "unreadable_year", "Race", "soon", BACKUP, 1),
    ],
    quality.layer_row_reconciliation: [
        ("titles", "no_key", 1),
        ("titles", "duplicate", 1),
        ("titles", "not_movie", 1),
        ("titles", "in_gold", 3),
        ("ratings", "no_key", 1),
        ("ratings", "duplicate", 2),
        ("ratings", "not_in_catalog", 1),
        ("ratings", "in_gold", 1),
    ],
    quality.duplicate_listings_audit: [(2, "Mill", 2020, "Movie", 1, "director")],
    quality.rating_conflicts: [("Mill", 2020, 2, 2, 7.0, 8.0, 7.5)],
    quality.gold_value_violations: [
        ("Ford", None, "year_missing", None),
        ("Weir", 2015, "added_before_release", 2014.0),
        ("Weir", 2015, "runtime_range", 700.0),
    ],
    quality.match_coverage_by_year: [
        (None, 1, 0, 0, 1, 0.0),
        (2015, 1, 0, 1, 0, 0.0),
        (2020, 1, 1, 0, 0, 1.0),
    ],
    quality.gold_field_provenance: [
        ("Ford", None, 4, None, "none", "none", "none", "titles", "none"),
        ("Mill", 2020, 1, 2, "ratings", "ratings", "titles", "titles", "titles"),
        ("Weir", 2015, 3, None, "titles", "none", "titles", "none", "titles"),
    ],
    quality.source_disagreements: [("Mill", 2020, "ageCertification", "PG", "R")],
    analytics.rated_films_not_in_catalog: [(2016, 1, "Weir", 5.0, 10)],
    analytics.rating_as_of_update: [
        (1, "Mill", 2020, MAR, 2, FEB, 8.0, 1500),
        (2, "Mull", 2020, MAR, None, None, None, None),
        (3, "Mill", 2020, None, None, None, None, None),
    ],
    analytics.rating_trend_by_month: [
        ("Mill", 2020, date(2026, 1, 1), 7.0, 1000, None, None),
        ("Mill", 2020, date(2026, 2, 1), 8.0, 1500, 7.0, 500),
        ("Weir", 2016, date(2026, 1, 1), 5.0, 10, None, None),
    ],
    analytics.genre_year_ratings: [
        (None, None, 1, 0, None, None),
        ("Comedy", 2020, 1, 1, 8.0, 8.0),
        ("Drama", 2015, 1, 1, 6.0, None),
        ("Drama", 2020, 1, 1, 8.0, 8.0),
    ],
    analytics.country_certification_totals: [
        ("both", None, "PG", 1),
        ("both", "Chad", "PG", 1),
        ("both", "Peru", None, 1),
        ("both", "Peru", "PG", 1),
        ("country", None, None, 1),
        ("country", "Chad", None, 1),
        ("country", "Peru", None, 2),
        ("certification", None, None, 1),
        ("certification", None, "PG", 2),
        ("total", None, None, 3),
    ],
    analytics.top_movies_per_year: [(2020, 1, "Mill", "Ann", 8.0, 1500)],
    analytics.director_careers: [("Ann", 2, 2015, 2020, 5, 7.0, "Mill")],
    analytics.catalog_growth_by_month: [
        ("Movie", date(2014, 5, 1), 1, 1, -1.0),
        ("Movie", date(2021, 5, 1), 1, 2, 1.0),
        ("Movie", date(2021, 6, 1), 1, 3, None),
        ("TV Show", date(2021, 5, 1), 1, 1, 2.0),
    ],
    choosing.latest_change_per_show: [("s1", 2, MAR, "Mull")],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    def to_dicts(columns: list[str], rows: list[tuple], **common_fields) -> list[dict]:
        return [dict(zip(columns, row, strict=True), **common_fields) for row in rows]

    listings = to_dicts(LISTING_COLUMNS, LISTINGS, source_file="t.csv")
    datasets = {
        "title_rows": [
            row | EXTRA_FIELDS_BY_ROW.get(row["row_id"], {}) for row in listings
        ],
        "title_updates": to_dicts(
            CHANGE_COLUMNS, CHANGES, source_file="u.csv", landed_at=MAR
        ),
        "rating_rows": to_dicts(RECORD_COLUMNS, RECORDS),
        "title_files": to_dicts(FILE_COLUMNS, CATALOG_FILES),
        "rating_files": to_dicts(FILE_COLUMNS, FEED_FILES),
    }
    return odd_data.write(tmp_path_factory.mktemp("example"), datasets)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, example, query):
    assert_same_rows(query(spark, example).collect(), EXPECTED[query])


def test_profiles_count_blank_padded_and_unparseable_values(spark, example):
    parse_stats = {
        row[:2]: row[2:] for row in quality.number_parse_audit(spark, example).collect()
    }
    assert parse_stats["title_rows", "release_year"] == (0, 5, 1, 2015.0, 2020.0, "TBA")
    assert parse_stats["title_rows", "imdb_votes"] == (5, 0, 1, None, None, "1,000")
    assert parse_stats["rating_rows", "rating"] == (0, 4, 1, 5.0, 8.0, "7,1")
    profiles = {
        row[:2]: row[2:] for row in quality.raw_column_profile(spark, example).collect()
    }
    assert profiles["title_rows", "title"] == (0, 1, 1, 5, 4, "Mill", 2)
    assert profiles["rating_rows", "runtime"] == (5, 0, 0, None, 0, None, 0)
