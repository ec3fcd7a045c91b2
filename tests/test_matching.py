"""Check edit-distance matching and film clustering against brute-force pairwise comparison."""

from __future__ import annotations

import unicodedata
from itertools import combinations

from reelmill.matching import queries
from tests.support import assert_same_rows, components, edit_distance, sql_rows


def bounded_edit_distance(max_distance: int, left: str, right: str) -> int | None:
    if (
        abs(len(left) - len(right)) > max_distance
        or len(set(left) ^ set(right)) > 2 * max_distance
    ):
        return None
    distance = edit_distance(left, right)
    return distance if distance <= max_distance else None


def normalize_title(title: str) -> str:
    return "".join(
        c for c in title.lower() if unicodedata.category(c).startswith(("L", "Nd"))
    )


def reference_title_matches(data_dir: str) -> list[tuple]:
    films = sql_rows(
        "SELECT title, releaseYear, imdbRating FROM best_rating_per_film", data_dir
    )
    expected = []
    for title, year in sql_rows("SELECT * FROM unmatched_movies", data_dir):
        candidates = [
            (distance, other_title, rating)
            for other_title, other_year, rating in films
            if other_year == year
            and (distance := bounded_edit_distance(2, title, other_title))
        ]
        if candidates:
            distance, other_title, rating = min(candidates)
            expected.append(
                (title, year, other_title, distance, rating, len(candidates))
            )
    return expected


def test_match_by_edit_distance(spark, data_dir):
    matches_df = queries.match_by_edit_distance(spark, data_dir)
    assert_same_rows(matches_df.collect(), reference_title_matches(data_dir))


def test_recovery_uses_highest_priority_match_with_a_rating(spark, data_dir):
    query_template = "SELECT title, releaseYear, {}, imdbRating FROM match_by_{}"
    by_title = sql_rows(
        query_template.format("matchedTitle, releaseYear", "normalized_title"), data_dir
    )
    by_year = sql_rows(
        query_template.format("title, matchedYear", "nearest_year"), data_dir
    )
    by_distance = [
        (*match[:3], match[1], match[4]) for match in reference_title_matches(data_dir)
    ]
    candidates_by_method = {
        "folded_title": by_title,
        "nearest_year": by_year,
        "edit_distance": by_distance,
    }
    expected = {}
    for method, candidates in candidates_by_method.items():
        for candidate in candidates:
            if candidate[-1] is not None:
                expected.setdefault(candidate[:2], (*candidate, method))
    assert_same_rows(
        queries.recovered_ratings(spark, data_dir).collect(), expected.values()
    )


def test_film_identity_clusters(spark, data_dir):
    films = sql_rows(
        "SELECT title, releaseYear FROM kept_titles WHERE releaseYear IS NOT NULL "
        "UNION SELECT title, releaseYear FROM kept_ratings",
        data_dir,
    )
    normalized = {title: normalize_title(title) for title, _ in films}

    def is_match(title: str, year: int, other_title: str, other_year: int) -> bool:
        if (
            normalized[title]
            and normalized[title] == normalized[other_title]
            and abs(year - other_year) <= 1
        ):
            return True
        return year == other_year and bounded_edit_distance(1, title, other_title) == 1

    edges = [
        (left, right)
        for left, right in combinations(films, 2)
        if is_match(*left, *right)
    ]
    clusters = components(films, edges)
    expected = [
        (*film, *min(cluster), len(cluster)) for film, cluster in clusters.items()
    ]
    assert_same_rows(
        queries.film_identity_clusters(spark, data_dir).collect(), expected
    )
