"""Tests for shard assignment against a sequential best-fit decreasing reference."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import queries
from reelmill.llm.balanced_tree import BalancedTree
from reelmill.llm.sharding import assign_shards, best_fit_decreasing, write_shards
from tests.llm.support import make_documents, make_random_text, read_parquet_rows
from tests.support import collect_sorted_rows


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_shards = [
            shard for shard, load in enumerate(loads) if load + size <= capacity
        ]
        if candidate_shards:
            loads[max(candidate_shards, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads


def shard_sizes(rows: list) -> list[int]:
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [
        sum(row.size for row in rows_by_shard[shard])
        for shard in range(len(rows_by_shard))
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 60), max_size=200))
def test_tree_behaves_as_ordered_set_and_stays_balanced(keys):
    tree, expected_keys = BalancedTree(), set()
    for key in [*range(40), *keys]:
        (tree.remove if key in expected_keys else tree.add)(key)
        expected_keys ^= {key}
        assert tree.ceiling(key) == min(
            (other for other in expected_keys if other >= key), default=None
        )
        assert tree.height <= 1.45 * math.log2(len(expected_keys) + 2)
        assert not expected_keys or tree.largest() == max(expected_keys)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30)), st.integers(1, 60))
def test_batched_best_fit_matches_sequential_reference(sizes, capacity):
    loads = Counter()
    for run in best_fit_decreasing(list(Counter(sizes).items()), capacity):
        loads[run.shard] += run.size * run.count
    assert [loads[shard] for shard in range(len(loads))] == reference_best_fit(
        sizes, capacity
    )


def test_job_creates_forty_balanced_shards_and_colocates_duplicates(spark, delivered):
    texts = dict(read_parquet_rows(delivered, "documents", "doc_id", "text"))
    rows = queries.document_shards(spark, delivered).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text_bytes = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = shard_sizes(rows)
    assert len(loads) == 40 and max(loads) < 1.02 * min(loads)


def test_write_shards_with_fixed_capacity_matches_best_fit(spark, tmp_path):
    texts = [make_random_text(5 + 7 * seed % 90, seed) for seed in range(150)]
    write_shards(
        make_documents(spark, *enumerate(texts)), str(tmp_path / "out"), capacity=2000
    )
    rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert shard_sizes(rows) == reference_best_fit(
        [len(text.encode()) + 16 for text in texts], 2000
    )
    assert {(row.text, row.digest) for row in rows} == {
        (text, "own digest") for text in texts
    }


def test_isolates_oversized_groups_and_assigns_slots_to_edge_case_rows(spark):
    rows = [(doc_id, "hot") for doc_id in range(3000)] + [
        (-1, make_random_text(50_000, 1))
    ]
    rows += [(doc_id, f"{doc_id}") for doc_id in range(5000, 5400)] + [
        (None, None),
        (1, ""),
        (1, ""),
    ]
    sharded_df, reversed_df = (
        assign_shards(make_documents(spark, *r), shards=6) for r in (rows, rows[::-1])
    )
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(reversed_df)
    long_doc_size, hot_key_size, *other_sizes = shard_sizes(sharded_df.collect())
    assert (long_doc_size, hot_key_size, sum(other_sizes)) == (
        len(rows[3000][1].encode()) + 16,
        57_000,
        8048,
    )
    assert len(other_sizes) == 4 and max(other_sizes) - min(other_sizes) <= 20


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(assign_shards(make_documents(spark), shards=4)) == []


@pytest.mark.parametrize("limits", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_requires_exactly_one_positive_limit(spark, limits):
    with pytest.raises(ValueError, match="positive"):
        assign_shards(make_documents(spark), **limits)
