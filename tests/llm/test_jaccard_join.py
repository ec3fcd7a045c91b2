"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.definitions import build_definition_sql
from reelmill.llm import jaccard_join, queries
from reelmill.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from reelmill.llm.linking import ends_of
from reelmill.llm.shingles import shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    make_random_text,
)
from tests.support import assert_matches_sql, components, collect_sorted_rows


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def expected_groups(texts: list, width: int, threshold_pct: int) -> list[tuple]:
    doc_shingles = [get_shingles(text, width) for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(doc_shingles), 2
        )
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    groups = components(range(len(doc_shingles)), edges)
    return [
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in enumerate(doc_shingles)
    ]


@settings(deadline=None)
@given(st.lists(st.text("aAbéÉ \n\x0b\x00", max_size=80), min_size=2, max_size=2))
def test_hashing_preserves_shingle_counts_and_overlap(texts):
    hashes, offsets = shingle_sets(pa.array(texts), 3)
    left = hashes[: offsets[1]].tolist()
    right = hashes[offsets[1] :].tolist()
    expected = [get_shingles(text, 3) for text in texts]
    assert [len(left), len(right)] == list(map(len, expected))
    assert len(set(left) & set(right)) == len(expected[0] & expected[1])


def test_near_duplicates_matches_sql_definition(spark, delivered):
    assert_matches_sql(
        queries.near_copies(spark, delivered),
        build_definition_sql("near_copies"),
        delivered,
    )


@pytest.mark.parametrize(("width", "percent", "waves"), [(5, 75, 3), (2, 85, 1)])
def test_groups_match_brute_force(spark, width, percent, waves):
    base_text = make_random_text(120, 1)
    passage = make_random_text(60, 2)
    long_text = make_random_text(30_000, 3)
    texts = [replace_random_words(base_text, 1 + seed % 5, seed) for seed in range(300)]
    texts += [
        f"{passage} {make_random_text(seed % 20, seed)}" for seed in range(100, 160)
    ]
    words = make_random_text(200, 4).split()
    texts += [" ".join(words[start : start + 60]) for start in range(0, 140, 7)]
    boundary_texts = [make_random_text(count, 5) for count in (7, 8)] + [
        make_random_text(count, 6) for count in (6, 7)
    ]
    texts += [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\tWORDS",
        "É",
        "é",
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 500, 1),
        "x" * 100 + "a",
        "x" * 100 + "b",
    ]
    docs_df = make_documents(spark, *enumerate(texts))
    groups_df = find_near_duplicate_groups(
        docs_df, width, percent, waves, fragment_shingles=4000
    )
    assert collect_sorted_rows(groups_df) == expected_groups(texts, width, percent)


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    comparison_counts = []
    monkeypatch.setattr(
        jaccard_join,
        "ends_of",
        lambda pairs_df: comparison_counts.append(pairs_df.count())
        or ends_of(pairs_df),
    )
    base_text = make_random_text(150, 1)
    docs_df = make_documents(
        spark,
        *(
            (seed, replace_random_words(base_text, seed % 3, seed))
            for seed in range(3000)
        ),
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df).groupBy("component_id").count()
    ) == [(0, 3000)]
    assert sum(comparison_counts) < 2 * 3000


def test_keeps_rows_with_null_ids_duplicate_ids_or_empty_text(spark):
    text = make_random_text(100, 1)
    rows = [
        (None, text),
        (1, "a"),
        (1, "~ " + text),
        (4, None),
        (5, ""),
        (2, text),
        (2, text),
    ]
    deduped_df = drop_near_duplicates(make_documents(spark, *rows))
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        make_documents(spark, *rows[:5])
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_near_duplicates(make_documents(spark))) == []
