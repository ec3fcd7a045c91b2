"""Check that ordered operators match reference results regardless of range slice size."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelmill.operators import ordered
from reelmill.plans import history, views
from tests.support import assert_same_rows, create_df, sql_rows

KEYS = ["hot", "hot", "hot", "a", "b", None]

parametrize_slice_sizes = pytest.mark.parametrize(
    "rows_per_slice", [ordered.ROWS_PER_SLICE, 15]
)


@parametrize_slice_sizes
def test_running_total_and_previous_and_next_values(spark, rows_per_slice):
    rng = random.Random(1)
    data = [
        (rng.choice(KEYS), position, rng.choice([None, None, None, position]))
        for position in range(-50, 150)
    ]
    df = create_df(spark, "key string, at int, value int", *data)
    df = ordered.with_range_slices(df, col("at"), rows_per_slice)
    df = ordered.running_total(df, ["key"], "at", col("at"), "total")
    df = ordered.previous_value(
        ordered.materialize_if_sliced(df), ["key"], "at", col("value"), "previous"
    )
    df = ordered.next_value(
        ordered.materialize_if_sliced(df), ["key"], "at", col("value"), "next"
    )

    def compute_expected_row(key, position):
        values = [value for k, _, value in data if k == key and value is not None]
        total = sum(pos for k, pos, _ in data if k == key and pos <= position)
        previous = max((value for value in values if value < position), default=None)
        return (
            position,
            total,
            previous,
            min((value for value in values if value > position), default=None),
        )

    actual = df.select("at", "total", "previous", "next").collect()
    assert_same_rows(
        actual, [compute_expected_row(key, position) for key, position, _ in data]
    )


def test_range_slices_stay_balanced_on_skewed_data(spark):
    df = spark.range(3000).selectExpr("if(id < 2900, id, id * 1000000) AS at")
    sizes_df = (
        ordered.with_range_slices(df, col("at"), 300)
        .groupBy(ordered.SLICE_COLUMN)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] <= 600


@parametrize_slice_sizes
def test_as_of_join(spark, rows_per_slice):
    rng = random.Random(2)
    timestamps = [
        None,
        *(datetime(2026, 1, 1) + timedelta(seconds=step / 2) for step in range(40)),
    ]
    left = [(i, rng.choice([*KEYS, "new"]), rng.choice(timestamps)) for i in range(90)]
    right = [(i, rng.choice(KEYS), rng.choice(timestamps)) for i in range(40)]
    joined_df = ordered.as_of_join(
        create_df(spark, "id int, key string, asked timestamp_ntz", *left),
        create_df(spark, "record int, key string, known timestamp_ntz", *right, *right),
        ["key"],
        "asked",
        "known",
        tie_break="record",
        rows_per_slice=rows_per_slice,
    )

    def find_latest_match(key, as_of):
        candidates = [
            (ts, i)
            for i, k, ts in right
            if key and k == key and as_of and ts and ts <= as_of
        ]
        return max(candidates, default=(None, None))[::-1]

    assert_same_rows(
        joined_df.collect(), [(*row, *find_latest_match(*row[1:])) for row in left]
    )


@parametrize_slice_sizes
def test_exact_median(spark, rows_per_slice):
    rng = random.Random(3)
    data = [(rng.choice(KEYS), rng.randint(-30, 30) / 2) for _ in range(201)]
    data += [("two", 1.0), ("two", 2.0), ("one", 5.0)]
    df = create_df(spark, "key string, value double", *data, ("none", None))

    def compute_expected_stats(key):
        values = [value for k, value in data if k == key]
        min_max = min(values), max(values)
        return key, len(values), len(set(values)), *min_max, statistics.median(values)

    actual = ordered.compute_value_stats(df, ["key"], "value", rows_per_slice).collect()
    assert_same_rows(actual, map(compute_expected_stats, dict(data)))


def test_version_history_is_unaffected_by_range_slicing(spark, odd):
    versions_df = history.build_version_history(
        views.title_changes(spark, odd), rows_per_slice=20
    )
    assert_same_rows(
        versions_df.collect(), sql_rows("SELECT * FROM title_version_history", odd)
    )
