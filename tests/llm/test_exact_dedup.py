"""Test exact deduplication against Python and SQL reference implementations."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.definitions import build_definition_sql
from reelmill.llm import exact_dedup, queries
from reelmill.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    find_canonical_docs,
)
from reelmill.llm.radix_trie import RadixTrie
from tests.llm.support import make_documents, make_random_text
from tests.support import assert_matches_sql, create_df, collect_sorted_rows

FRAGMENTS = [b"", b"a", b"ab", b"b", b"\0", b"abababab"]
KEYS = st.lists(st.sampled_from(FRAGMENTS), max_size=5).map(b"".join)
LONG_TEXT = make_random_text(200_000, 1)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (3, "a"),
    (None, "a"),
    (None, "b"),
    (None, "b"),
    (3, "A"),
]
EDGE_CASE_ROWS += [(-(2**63), LONG_TEXT), (2**63 - 1, LONG_TEXT), (7, LONG_TEXT + " ")]


@settings(deadline=None)
@given(st.lists(st.tuples(KEYS, st.integers(), st.booleans())))
def test_each_key_is_either_in_trie_or_spilled(entries):
    trie, spilled = RadixTrie(), []
    for key, doc_id, should_spill in entries:
        if not trie.insert(key, doc_id, 1):
            spilled.append((key, doc_id, 1))
        elif should_spill:
            spilled += trie.spill()
    in_memory = list(trie)
    assert bool(in_memory) == bool(entries)
    assert not {key for key, *_ in in_memory} & {key for key, *_ in spilled}
    for key, min_id, _ in in_memory:
        assert min_id == min(
            doc_id for entry_key, doc_id, _ in entries if entry_key == key
        )
    counts = Counter(key for key, _, count in in_memory + spilled for _ in range(count))
    assert counts == Counter(key for key, *_ in entries)


def test_exact_duplicates_matches_sql_definition(spark, delivered):
    assert_matches_sql(
        queries.exact_copies(spark, delivered),
        build_definition_sql("exact_copies"),
        delivered,
    )


def test_marks_all_edge_case_rows(spark):
    marked_df = mark_exact_duplicates(
        make_documents(spark, *EDGE_CASE_ROWS), keep="largest"
    )
    assert collect_sorted_rows(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        *[(None, None, 2, True)] * 2,
        (None, 3, 3, False),
        (-(2**63), 2**63 - 1, 2, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        *[(3, 3, 3, True)] * 2,
        (7, 7, 1, True),
        (2**63 - 1, 2**63 - 1, 2, True),
    ]


def test_keeps_one_unmodified_row_per_text(spark):
    docs_df = make_documents(spark, *EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (None, "b"),
        (-(2**63), LONG_TEXT),
        (1, None),
        (3, "A"),
        (3, "a"),
        (7, LONG_TEXT + " "),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "row") == [
        (*row, "own row") for row in expected
    ]


def test_breaks_id_and_text_ties_using_remaining_columns(spark):
    docs_df = create_df(
        spark, "doc_id long, text string, source string", (1, "a", "y"), (1, "a", "x")
    )
    assert collect_sorted_rows(drop_exact_duplicates(docs_df)) == [(1, "a", "x")]


def test_spilling_with_too_few_tasks_preserves_canonical_docs(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_trie_weight", lambda entries_df: entries_df.count()
    )
    texts = [
        "shared start " + make_random_text(20, i % 150 if i % 3 else 0)
        for i in range(600)
    ]
    canonical_df = find_canonical_docs(
        make_documents(spark, *enumerate(texts)), trie_bytes=5000
    )
    expected = [(texts.index(text), count) for text, count in Counter(texts).items()]
    assert collect_sorted_rows(canonical_df, "keep_id", "group_size") == sorted(
        expected
    )
    assert len({path.rsplit("/", 2)[1] for path in canonical_df.inputFiles()}) > 1


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(mark_exact_duplicates(make_documents(spark)))
        == collect_sorted_rows(drop_exact_duplicates(make_documents(spark)))
        == []
    )


def test_rejects_invalid_keep_option(spark):
    with pytest.raises(ValueError, match="keep must be"):
        find_canonical_docs(make_documents(spark), keep="first")
