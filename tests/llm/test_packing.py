"""Tests that sequence packing preserves all tokens, respects capacity and limits padding."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm import queries
from reelmill.llm.packing import (
    Piece,
    assemble_sequences,
    balance_windows,
    pack_documents,
    plan_windows,
)
from reelmill.llm.pretokens import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows, shuffle_count


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.WORD_VOCABULARY)


def encode_with_reference_tokenizer(rows: list[tuple], path: str) -> dict:
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(path).encode_batch_fast(
        texts, add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for (doc_id, _), encoding in zip(rows, encodings)
    }


def sum_contiguous_pieces(pieces: list, group_col: str, start_col: str) -> dict:
    totals = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[start_col]):
        assert piece[start_col] == totals[piece[group_col]] and piece.length > 0
        totals[piece[group_col]] += piece.length
    return totals


def window_token_counts(windows: list) -> list[int]:
    return sorted(sum(piece.length for piece in window) for window in windows)


@pytest.mark.parametrize(("count", "expected"), [(2, [14, 16]), (3, [8, 11, 11])])
def test_karmarkar_karp_matches_known_partitions(count, expected):
    pieces = [Piece(length, doc_id, 0) for doc_id, length in enumerate([8, 7, 6, 5, 4])]
    assert window_token_counts(balance_windows(pieces, count)) == expected


def test_overflow_adds_window_unless_max_padding_is_exceeded():
    assert window_token_counts(plan_windows([8, 7, 6, 5, 4], 15, max_padding=1)) == [
        8,
        11,
        11,
    ]
    assert window_token_counts(plan_windows([8, 7, 6, 5, 4], 15, max_padding=0.1)) == [
        15,
        15,
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 90), max_size=60),
    st.integers(1, 40),
    st.sampled_from([0, 0.2]),
)
def test_windows_cover_every_token_once_within_padding_limit(
    lengths, capacity, max_padding
):
    windows = plan_windows(lengths, capacity, max_padding)
    covered = [
        (p.doc, p.start + i)
        for window in windows
        for p in window
        for i in range(p.length)
    ]
    assert sorted(covered) == [
        (doc_id, i) for doc_id, size in enumerate(lengths) for i in range(size)
    ]
    assert all(
        0 < num_tokens <= capacity for num_tokens in window_token_counts(windows)
    )
    assert (len(windows) - 1) * capacity < sum(lengths) * (1 + max_padding)


def test_job_packs_reference_token_ids_with_high_utilization(spark, delivered, path):
    ids_by_doc = encode_with_reference_tokenizer(
        read_parquet_rows(delivered, "documents", "doc_id", "text"), path
    )
    pieces = queries.packed_pieces(spark, delivered).collect()
    assert sum_contiguous_pieces(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
    sequence_lengths = list(
        sum_contiguous_pieces(pieces, "sequence_id", "offset").values()
    )
    assert max(sequence_lengths) <= 4096 and np.mean(sequence_lengths) > 0.985 * 4096


def test_packing_edge_cases_is_order_independent_and_shuffles_once(spark, path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, make_random_text(20_000, 1)),
    ]
    rows += [
        (doc_id, make_random_text(doc_id % 7, doc_id)) for doc_id in range(100, 200)
    ]
    packed_dfs = [
        pack_documents(
            make_documents(spark, *input_rows), path, 2, capacity=64, block_bytes=30_000
        )
        for input_rows in (rows, rows[::-1])
    ]
    assert collect_sorted_rows(packed_dfs[0]) == collect_sorted_rows(packed_dfs[1])
    assert shuffle_count(packed_dfs[0]) == 1
    ids_by_doc = encode_with_reference_tokenizer(rows, path)
    pieces = packed_dfs[0].collect()
    assert sum_contiguous_pieces(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_dfs[0]), "sequence_id", "ids")
    )
    for piece in pieces:
        packed_ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :]
        assert np.array_equal(
            packed_ids[: piece.length],
            ids_by_doc[piece.doc_id][piece.start :][: piece.length],
        )


def test_packs_every_occurrence_of_heavily_duplicated_row(spark, path):
    docs_df = make_documents(spark, *[(1, "the same")] * 25_000)
    pieces = pack_documents(docs_df, path, 2, capacity=30, block_bytes=20_000).collect()
    assert (
        sum(sum_contiguous_pieces(pieces, "sequence_id", "offset").values())
        == 3 * 25_000
    )


def test_empty_input_returns_no_rows(spark, path):
    assert collect_sorted_rows(pack_documents(make_documents(spark), path, 2)) == []
