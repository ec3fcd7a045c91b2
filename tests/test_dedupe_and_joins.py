"""Tests for deduplication and join operators."""

from __future__ import annotations

import random

import pytest

from reelmill.operators.dedupe import (
    best_row,
    desc_nulls_last,
    deduplicate_by_key,
    lowest,
    smallest_id,
    top_n_per_key,
)
from reelmill.operators.joins import left_enrich, lookup_join, salted_join
from tests.support import final_plan, create_df, collect_sorted_rows

SCHEMA = "id int, key string, score double, votes int"
ROWS = [
    (1, "a", None, 9),
    (2, "a", -1.0, None),
    (3, "b", 7.0, -(2**31)),
    (4, "b", 7.0, None),
    (6, None, 0.0, 5),
    (5, None, -0.0, 5),
    (7, "c", None, None),
]


@pytest.mark.parametrize("seed", range(3))
def test_deduplication_is_independent_of_input_order(spark, seed):
    df = create_df(spark, SCHEMA, *random.Random(seed).sample(ROWS * 2, 2 * len(ROWS)))
    deduped_df = deduplicate_by_key(
        df,
        ["key"],
        [desc_nulls_last("score"), desc_nulls_last("votes")],
        tie_break=["id"],
    )
    assert collect_sorted_rows(deduped_df, "id") == [(2,), (3,), (5,), (7,)]
    best_df = df.groupBy("key").agg(
        best_row(["id"], ["score", "votes"], ["id"]).alias("best")
    )
    assert collect_sorted_rows(best_df, "best.id") == [(2,), (3,), (5,), (7,)]


def test_top_n_ranks_start_at_one_per_key(spark):
    top_df = top_n_per_key(
        create_df(spark, SCHEMA, *ROWS), ["key"], [lowest("votes"), lowest("id")], 2
    )
    assert collect_sorted_rows(top_df, "id", "place") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
        (5, 1),
        (6, 2),
        (7, 1),
    ]


def test_smallest_id_skips_rows_with_null_name(spark):
    people = [(1, None), (None, "Al"), (10, "Bo"), (9, "Di"), (9, "Cy")]
    df = create_df(spark, "id int, name string", *people)
    assert df.agg(smallest_id("id", "name")).first()[0] == (9, "Cy")


def test_null_keys_match_in_lookup_join_but_not_in_left_enrich(spark):
    base_df = create_df(spark, "key int", (1,), (2,), (None,))
    lookup_df = create_df(spark, "key int, value string", (1, "one"), (None, "none"))
    enriched_df = left_enrich(base_df, lookup_df, ["key"], "their_")
    assert collect_sorted_rows(enriched_df, "key", "their_value") == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert collect_sorted_rows(lookup_join(base_df, lookup_df, ["key"])) == [
        (None, "none"),
        (1, "one"),
        (2, None),
    ]


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(TypeError, match="differ in type"):
        left_enrich(
            create_df(spark, "key int"),
            create_df(spark, "key string"),
            ["key"],
            "their_",
        )


def test_lookup_join_against_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    df = session.range(60_000).selectExpr(
        "if(id % 10 = 0, id, -1) AS key", "xxhash64(id) noise"
    )
    assert "skew=true" in final_plan(
        lookup_join(df, df.groupBy("key").count(), ["key"])
    )


def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 100, 7)) AS key"
    )
    counts_df = df.groupBy("key").count().filter("key <> 8")
    joined_df = salted_join(df, counts_df, ["key"], "count", ["id"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(counts_df, "key", "left")
    )
    hot_key_partitions_df = (
        joined_df.selectExpr("key", "spark_partition_id()").filter("key = 0").distinct()
    )
    assert hot_key_partitions_df.count() > 3
