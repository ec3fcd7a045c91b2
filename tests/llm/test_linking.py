"""Pivot-based grouping yields the same connected components as an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from reelmill.llm import linking
from tests.support import components, create_df, collect_sorted_rows


@pytest.mark.parametrize("broadcast", [0, linking.MAX_BROADCAST_BUCKETS])
def test_groups_match_all_pairs_comparison_within_buckets(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr(linking, "MAX_BROADCAST_BUCKETS", broadcast)
    monkeypatch.setattr(linking, "TILE_MEMBERS", 16)
    rng = random.Random(1)
    buckets = [rng.sample(range(600), size) for size in (1, 2, 3, 3, 20, 60, 150, 200)]
    rows = [(bucket, (node,)) for bucket, nodes in enumerate(buckets) for node in nodes]
    members_df = create_df(spark, "bucket long, item struct<node: long>", *rows)
    groups_df = linking.linked_groups(
        members_df,
        "true",
        lambda pairs_df: pairs_df.filter("b - a <= 3").select("a", "b"),
        few=3,
    )
    edges = [
        (a, b)
        for nodes in buckets
        for a, b in combinations(nodes, 2)
        if abs(a - b) <= 3
    ]
    actual = collect_sorted_rows(groups_df)
    assert components(dict(actual), actual) == components(
        {n for edge in edges for n in edge}, edges
    )
    assert len(actual) == len(dict(actual))
