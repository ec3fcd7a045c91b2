"""Tests for column transformations and row filters."""

from __future__ import annotations

from reelmill.operators import columns
from reelmill.operators.filters import filter_by_category, drop_missing_keys
from tests.support import create_df, collect_sorted_rows


def test_standardize_names_keeps_leftmost_column_on_collision(spark):
    df = create_df(
        spark, "`Show ID` int, show_id int, `a.b` int, _sourceFile int", (1, 2, 3, 4)
    )
    standardized_df = columns.standardize_names(df)
    assert standardized_df.first().asDict() == {"showId": 1, "aB": 3, "_sourceFile": 4}


def test_merge_aliases_coalesces_in_order_ignoring_case_and_separators(spark):
    schema = "`Start-Year` int, other int, YEAR int"
    df = create_df(spark, schema, (1, 0, 2), (1, 0, None), (None, 0, None))
    merged_df = columns.merge_aliases(
        df, {"releaseYear": ["year", "startYear"], "absent": ["x"]}
    )
    assert merged_df.columns == ["other", "releaseYear"]
    assert collect_sorted_rows(merged_df) == [(0, None), (0, 1), (0, 2)]


def test_merge_aliases_prefers_target_column_unless_listed_later(spark):
    df = create_df(spark, "alias int, field int", (1, 2))
    assert collect_sorted_rows(columns.merge_aliases(df, {"field": ["alias"]})) == [
        (2,)
    ]
    assert collect_sorted_rows(
        columns.merge_aliases(df, {"field": ["alias", "field"]})
    ) == [(1,)]


def test_trim_strings_only_trims_spaces_from_string_columns(spark):
    df = create_df(spark, "`a.{b}` string, blank string, n int", (" a\t ", "  ", 1))
    assert columns.trim_strings(df).first().asDict() == {
        "a.{b}": "a\t",
        "blank": None,
        "n": 1,
    }
    assert collect_sorted_rows(columns.trim_strings(df, blank_as_null=False)) == [
        ("a\t", "", 1)
    ]


def test_parse_numbers_parses_strings_and_casts_other_types(spark):
    df = create_df(spark, "a string, b bigint, c string", ("7.9", 2**40, "7,1"))
    parsed_df = columns.parse_numbers(
        df, {"a": "int", "b": "int", "c": "double", "d": "int"}
    )
    assert parsed_df.dtypes == [("a", "int"), ("b", "int"), ("c", "double")]
    assert collect_sorted_rows(parsed_df) == [(7, None, None)]


def test_ensure_columns_matches_existing_columns_case_insensitively(spark):
    df = create_df(spark, "imdbrating double", (7.5,))
    result_df = columns.ensure_columns(df, {"imdbRating": "double", "imdbVotes": "int"})
    assert result_df.dtypes == [("imdbrating", "double"), ("imdbVotes", "int")]
    assert collect_sorted_rows(result_df) == [(7.5, None)]


def test_rename_if_absent_does_not_create_duplicate_columns(spark):
    df = create_df(spark, "old int, NEW int")
    assert columns.rename_if_absent(df, "old", "new").columns == ["old", "NEW"]
    assert columns.rename_if_absent(df, "old", "other").columns == ["other", "NEW"]


def test_internal_columns_are_dropped(spark):
    assert columns.drop_internal_columns(
        create_df(spark, "_a int, b_ int")
    ).columns == ["b_"]


def test_coalesce_columns_takes_first_non_null_per_row(spark):
    df = create_df(spark, "a int, b int", (1, 2), (None, 2), (None, None))
    assert collect_sorted_rows(
        columns.coalesce_columns(df, {"b": ["a", "b"]}), "b"
    ) == [(None,), (1,), (2,)]


def test_rows_with_any_null_or_empty_key_are_dropped(spark):
    df = create_df(
        spark, "title string, year int", ("a", 0), ("", 1), (None, 2), ("b", None)
    )
    assert collect_sorted_rows(drop_missing_keys(df, ["title", "year"])) == [("a", 0)]
    assert drop_missing_keys(df, []).count() == 4


def test_filter_by_category_matches_exactly_and_ignores_missing_column(spark):
    df = create_df(spark, "type string", ("Movie",), ("movie",), (None,))
    assert collect_sorted_rows(filter_by_category(df, "type", "Movie")) == [("Movie",)]
    assert filter_by_category(df, "kind", "Movie").count() == 3
