"""Tests for physical plan properties that matter when tables are too large to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit

from reelmill.analytics import ratings as analyses
from reelmill.plans import gold, silver, views
from reelmill.quality import profiles
from tests.support import final_plan, create_df, shuffle_count, shuffled_rows


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_cleaning_ratings_does_not_shuffle(large, odd):
    assert shuffle_count(views.ratings(large, odd)) == 0


def test_gold_shuffles_once_per_source_without_python_udfs_or_cross_joins(large, odd):
    movies_df = views.gold_movies(large, odd)
    assert shuffle_count(movies_df) == 2
    assert not re.search("Python|Cartesian|NestedLoop", final_plan(movies_df))


def test_unused_columns_are_pruned_from_scan(large, odd):
    movies_df = views.gold_movies(large, odd, ["ageCertification"])
    plan = final_plan(movies_df.select("ageCertification"))
    scanned_columns = " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    assert "certificate" in scanned_columns
    assert not re.search("description|cast_list|runtime|director_name", scanned_columns)


def test_file_year_filter_prunes_silver_ratings_partitions(spark, warehouse):
    df = create_df(spark, "title string, fileYear int", ("a", 2020), ("b", 2021))
    warehouse.silver_ratings.replace(df, "fileYear")
    plan = final_plan(warehouse.silver_ratings.read().filter("fileYear = 2020"))
    assert re.search(r"PartitionFilters: \[[^\]]*fileYear", plan)


@pytest.mark.parametrize(
    "job",
    [
        silver.clean_titles,
        profiles.text_profile,
        lambda raw_df: gold.conform(
            silver.clean_movies(raw_df), silver.clean_ratings(raw_df)
        ),
        lambda raw_df: gold.select_directors_by_person_id(silver.clean_ratings(raw_df)),
        lambda raw_df: analyses.monthly_trend(silver.clean_ratings(raw_df)),
    ],
    ids=["titles", "profile", "gold", "directors", "trend"],
)
def test_hot_key_is_partially_aggregated_before_shuffle(large, job):
    fields = {"release_year": "2024", "votes": "1", "director_name": "Ann"}
    raw_df = large.range(40_000, numPartitions=4).selectExpr(
        "id AS row_id",
        "id AS record_id",
        "if(id % 1000 = 0, 'Cold', 'Hot') AS title",
        "string(id % 10) AS rating",
        "string(id % 3) AS director_person_id",
        "TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(0, 0, 0, id) AS exported_at",
    )
    raw_df = raw_df.withColumns({name: lit(value) for name, value in fields.items()})
    assert 0 < shuffled_rows(job(raw_df)) < 200
