"""Tests for column expressions on synthetic strings, most deliberately malformed."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from reelmill.functions import names, parsing, text
from tests.support import create_df

UNPARSEABLE_CASES = dict.fromkeys(
    [None, "", " ", "N/A", "1,234", "95 min", "1e3", "NaN", "7\n", "\t7"]
)
UNPARSEABLE_CASES |= dict.fromkeys(
    [".5", "5.", "7.1/10", "９", "1 2", "--1", "7d", "Infinity"]
)

EXAMPLES = {
    parsing.safe_int: {
        **UNPARSEABLE_CASES,
        **{"7": 7, " 12 ": 12, "7.9": 7, "-7.9": -7, "+3": 3, "007": 7, "-0.5": 0},
        **{
            "2147483647.9": 2**31 - 1,
            "-2147483648": -(2**31),
            "2147483648": None,
            "9" * 40: None,
        },
    },
    parsing.safe_double: {
        **UNPARSEABLE_CASES,
        "7.10": 7.1,
        " -1.5 ": -1.5,
        "+10": 10.0,
        "71": 71.0,
    },
    parsing.first_number: {
        **{"95 min": 95, "s10": 10, "1h 35m": 1, "-5": 5, "007": 7},
        **dict.fromkeys([None, "", "n/a", "９", "99999999999 or 5"]),
    },
    parsing.long_date: {
        "September 9, 2021": date(2021, 9, 9),
        " MAY 09, 2021 ": date(2021, 5, 9),
        "february 29, 2020": date(2020, 2, 29),
        **dict.fromkeys(
            ["February 29, 2021", "Sep 9, 2021", "2021-09-09", "May 9,2021"]
        ),
        **dict.fromkeys([None, "", "May 0, 2021", "May 9, 20211", "May 9, 2021\n"]),
    },
    parsing.year_from_path: {
        "ratings/1999backup/2010/a.csv": 2010,
        "ratings/2025/top1999.csv": 2025,
        "ratings/x120119.csv": 2011,
        "2024/a.csv": 2024,
        **dict.fromkeys([None, "ratings/2100/a.csv", "ratings/none.csv"]),
    },
    text.cleaned: {" a b ": "a b", "\ta ": "\ta ", "  ": None, "": None, None: None},
    text.first_of_list: {
        **{
            "Ann, Bo": "Ann",
            "Ann \t\r\n\v\f, Bo": "Ann",
            "Ann\t": "Ann\t",
            "Lu0B, Bo": "Lu0B",
        },
        **dict.fromkeys([None, "", ", Bo", "\t, Bo"]),
    },
    text.folded: {"The MILL 2!": "themill2", "Éva": "éva", "Éva": "eva", "?!": None},
    text.list_items: {
        " a, b ,,a, A , ": ["a", "b", "A"],
        "a b": ["a b"],
        " , ": [],
        None: [],
    },
    text.words: {"A mill's 2nd Été": ["a", "mill", "s", "nd", "été"], None: []},
}

STANDARD_NAMES = {
    "release_year": "releaseYear",
    "IMDB Score": "imdbScore",
    "age_certification": "ageCertification",
    " Release Year ": "releaseYear",
    "Show ID": "showId",
    "Listed-In": "listedIn",
    "StartYear": "startYear",
    "directorPersonID": "directorPersonID",
    "_sourceFile": "_sourceFile",
    "__source_file": "_sourceFile",
    "3D rating": "3dRating",
    " 評価 ": "評価",
}


def evaluate_function(spark, function, inputs) -> dict:
    df = create_df(spark, "value string", *((value,) for value in inputs))
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_functions_return_expected_values(spark, function, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert (
        evaluate_function(session, function, EXAMPLES[function]) == EXAMPLES[function]
    )


def test_standardized_names_match_in_python_and_spark(spark):
    assert {
        raw: names.standardize_name(raw) for raw in STANDARD_NAMES
    } == STANDARD_NAMES
    assert (
        evaluate_function(spark, names.standard_name_column, STANDARD_NAMES)
        == STANDARD_NAMES
    )


def test_name_keys_match_in_python_and_spark(spark):
    keys = evaluate_function(
        spark, lambda value: expr(names.name_key_sql(value)), STANDARD_NAMES
    )
    assert keys == {raw: names.name_key(raw) for raw in STANDARD_NAMES}
    assert keys[" Release Year "] == keys["release_year"] == "releaseyear"


@given(st.text("abAB _-é"))
def test_standardize_name_is_idempotent(name):
    standardized = names.standardize_name(name)
    assert names.standardize_name(standardized) == standardized
    assert names.name_key(standardized) == names.name_key(name)


@pytest.mark.parametrize(
    "value", ["it's", "a\\b", "${spark.master}", "`a.b`", "two\nlines"]
)
def test_sql_string_round_trips_special_characters(spark, value):
    assert spark.sql(f"SELECT {names.sql_string(value)}").first()[0] == value


def test_epoch_seconds_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps_df = create_df(session, "at timestamp_ntz", (datetime(1970, 1, 2),))
    assert timestamps_df.select(parsing.epoch_seconds("at")).first()[0] == 86_400
