"""Tests for lattice tokenization against the sentencepiece library and brute-force segmentation."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import queries
from reelmill.llm.long_words import encode_long_word
from reelmill.llm.piece_coding import decode_pieces, encode_pieces
from reelmill.llm.piece_lattice import MAX_LATTICE_CHARS, segment_words
from reelmill.llm.piece_table import PieceTable
from reelmill.llm.pretokens import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    read_parquet_rows,
)
from tests.support import (
    assert_same_rows,
    final_plan,
    create_df,
    collect_sorted_rows,
    shuffled_rows,
)


@pytest.fixture(scope="module")
def table():
    return PieceTable.from_model(vocabulary_path(queries.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        vocabulary_path(queries.PIECE_VOCABULARY)
    )


def test_job_matches_sentencepiece_and_round_trips_every_text(
    spark, delivered, library
):
    rows = sorted(read_parquet_rows(delivered, "documents", "doc_id", "text"))
    encodings = library.encode([text for _, text in rows])
    expected = [
        (doc_id, len(ids), True, ids) for (doc_id, _), ids in zip(rows, encodings)
    ]
    assert collect_sorted_rows(queries.sentencepiece_ids(spark, delivered)) == expected


@pytest.mark.parametrize("frequent_words", [0, 40])
def test_edge_cases_match_sentencepiece_regardless_of_broadcast_size(
    spark, table, library, frequent_words
):
    rng, pieces = random.Random(1), list(table.pieces)
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        *("".join(rng.choices(pieces, k=20)) for _ in range(100)),
    ]
    texts += [" ".join(char * count for count in range(1, 40)) for char in " -=.a"]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (1, "same id"),
        (1, "same id"),
        (99, make_random_text(5000, 1)),
    ]
    encoded_df = encode_pieces(
        make_documents(spark, *rows), table, frequent_words
    ).select("doc_id", "ids")
    assert_same_rows(
        encoded_df.collect(),
        [(doc_id, library.encode(text or "")) for doc_id, text in rows],
    )


def test_long_words_match_sentencepiece_and_round_trip(spark, table, library):
    rows = [
        (1, "a" * 100_000),
        (2, "я" * 3001),
        (3, " " * 5000),
        (4, make_random_text(900, 1).replace(" ", "")),
    ]
    rows += [
        (size, "=" * size)
        for size in range(MAX_LATTICE_CHARS - 2, MAX_LATTICE_CHARS + 2)
    ]
    decoded_df = decode_pieces(
        encode_pieces(make_documents(spark, *rows), table), table
    )
    expected = [(doc_id, text, library.encode(text)) for doc_id, text in rows]
    assert collect_sorted_rows(decoded_df, "doc_id", "text", "ids") == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("aeinst -=.*я\n😀\U0002a6d6", min_size=1), st.integers(1, 40))
    )
)
def test_encode_long_word_matches_sentencepiece(table, library, runs):
    text = "x" + "".join(part * count for part, count in runs)
    assert encode_long_word(f" {text}", table) == library.encode(text)


def test_decode_handles_control_ids_invalid_ids_and_malformed_utf8(
    spark, table, library
):
    lead_byte_id = table.first_byte_id + 0xC3
    id_lists = [
        None,
        [],
        [1, None, *library.encode("mill"), -7, 10**6, 2],
        [lead_byte_id],
    ]
    encoded_df = create_df(
        spark,
        "n int, ids array<int>, text int",
        *((n, ids, 0) for n, ids in enumerate(id_lists)),
    )
    decoded_df = decode_pieces(encoded_df, table)
    assert collect_sorted_rows(decoded_df, "n", "text") == list(
        enumerate(["", "", "mill", "�"])
    )


def test_unigram_model_finds_most_probable_path_without_shuffling_edges(spark):
    # Synthetic vocabulary in which "é" is an unknown character.
    rng = random.Random(1)
    vocab = sorted(
        {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(90)}
    )
    pieces = {piece: (256 + n, -rng.uniform(1, 9)) for n, piece in enumerate(vocab)}

    def enumerate_paths(word: str) -> list[tuple[float, list[int]]]:
        if word.startswith("é"):
            return [
                (score, [*"é".encode(), *ids])
                for score, ids in enumerate_paths(word[1:])
            ]
        prefixes = [
            (pieces[word[:n]], word[n:])
            for n in range(1, len(word) + 1)
            if word[:n] in pieces
        ]
        paths = [
            (piece_score + score, [n, *ids])
            for (n, piece_score), suffix in prefixes
            for score, ids in enumerate_paths(suffix)
        ]
        return paths or [(0, [])]

    def path_sort_key(path: tuple[float, list[int]]) -> tuple:
        """Rank by score. Permutations of the same pieces tie, so prefer longer trailing pieces."""
        score, ids = path
        return round(score, 6), [len(vocab[n - 256]) for n in reversed(ids) if n >= 256]

    words = sorted(
        {"".join(rng.choices("aabbccé", k=rng.randint(1, 9))) for _ in range(200)}
    )
    model = PieceTable(pieces, 0, False)
    segmented_df = segment_words(create_df(spark, "word string", *zip(words)), model, 4)
    expected = [
        (word, max(enumerate_paths(word), key=path_sort_key)[1]) for word in words
    ]
    assert (
        collect_sorted_rows(segmented_df)
        == expected
        == [(word, encode_long_word(word, model)) for word in words]
    )
    assert shuffled_rows(segmented_df) == len(words) and "Python" not in final_plan(
        segmented_df
    )


def test_empty_input_returns_no_rows(spark, table):
    assert (
        collect_sorted_rows(
            decode_pieces(encode_pieces(make_documents(spark), table), table)
        )
        == []
    )
