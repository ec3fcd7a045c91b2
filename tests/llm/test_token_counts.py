"""Tests for cached tokenization and token counting against the tokenizers library."""

from __future__ import annotations

import json
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm import hashing, pretokens, queries
from reelmill.llm.pretokens import CachedTokenizer, vocabulary_path
from reelmill.llm.token_counts import count_tokens, build_length_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    read_parquet_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows, shuffle_count

FRAGMENTS = [*"aZsJI'.<1 \n\té̸́̌  Σか", "'ll", "  ", "<|endoftext|>", "|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(
    max_size=20
)


@pytest.fixture(scope="module", params=[queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def path(request):
    return vocabulary_path(request.param)


def expected_counts(rows: list[tuple], path: str) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(path).encode_batch_fast(
        texts, add_special_tokens=False
    )
    return [
        (doc_id, len(t.encode()), len(e.ids))
        for (doc_id, _), t, e in zip(rows, texts, encodings)
    ]


def test_cached_tokenizer_matches_reference(path, monkeypatch):
    monkeypatch.setattr(pretokens, "CACHE_ENTRIES", 50)
    reference = Tokenizer.from_file(path)
    cached = CachedTokenizer(Path(path).read_text())

    @settings(deadline=None, max_examples=300)
    @given(st.lists(TEXTS, max_size=8))
    def assert_ids_match(texts):
        ids, offsets = cached.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


def test_job_matches_reference_token_counts(spark, delivered):
    rows = read_parquet_rows(delivered, "documents", "doc_id", "text")
    expected = expected_counts(rows, vocabulary_path(queries.WORD_VOCABULARY))
    assert collect_sorted_rows(queries.token_counts(spark, delivered)) == sorted(
        (*row, row[2] > 2048) for row in expected
    )


def test_counts_edge_cases_with_small_lookup_table_without_shuffle(spark, path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "the"),
        (1, "the " * 500),
        (1, make_random_text(30_000, 1)),
    ]
    docs_df = make_documents(spark, *rows, (99, "z" * 200_000))
    length_table = build_length_table(docs_df, path, entries=100)
    assert len(length_table) <= 100
    assert length_table.lengths(pa.array([b" the", b"never seen"])).tolist() == [1, -1]
    counts_df = count_tokens(docs_df, path, length_table)
    assert_same_rows(
        counts_df.collect(), expected_counts([*rows, (99, "z" * 200_000)], path)
    )
    assert shuffle_count(counts_df) == 0


def test_string_index_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        hashing, "_string_hashes", lambda strings: np.zeros(len(strings), "u8")
    )
    index = hashing.StringIndex(pa.array([b"a", b"b", b"c"]))
    assert index.find(pa.array([b"c", b"x", b"a", b"b"])).tolist() == [2, -1, 0, 1]


def test_rejects_unsupported_pre_tokenizer(path):
    config = json.loads(Path(path).read_text()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    with pytest.raises(ValueError, match="supported"):
        CachedTokenizer(json.dumps(config))


def test_empty_input_returns_no_rows(spark, path):
    assert collect_sorted_rows(count_tokens(make_documents(spark), path)) == []
