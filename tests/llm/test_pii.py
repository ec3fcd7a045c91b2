"""Tests for PII detection. All names, numbers, addresses and credentials here are synthetic."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import queries
from reelmill.llm.pii import find_pii, redact_pii, train_pii_model
from reelmill.llm.pii_examples import generate_synthetic_examples
from reelmill.llm.pii_patterns import find_pattern_spans
from reelmill.llm.semi_crf import Segments, viterbi_decode, forward_backward
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    read_parquet_rows,
)
from tests.support import collect_sorted_rows, shuffle_count

FRAGMENTS = [
    *"a@.-_+ (1",
    "255",
    "256",
    "007",
    "1.2.3",
    "b.co",
    "4111111111111111",
    "555 0100",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate: str) -> bool:
        weighted = (
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(candidate)))
        )
        return sum(value // 10 + value % 10 for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 13 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(
        make_documents(
            spark, *((seed, make_random_text(30, seed)) for seed in range(300))
        )
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [(end, size) for end in range(1, 7) for size in (1, 2, 3) if size <= end]
    spans = [span for span in spans if rng.random() < 0.7]
    scores = rng.normal(size=(len(spans), 2))
    transitions = rng.normal(size=(3, 3))

    def enumerate_paths(position: int, label: int) -> list[tuple[float, dict]]:
        if position == 7:
            return [(0, {})]
        edges = [(position + 1, 0, 0, {})] + [
            (end, next_label, scores[span_idx, next_label - 1], {span_idx: next_label})
            for span_idx, (end, size) in enumerate(spans)
            for next_label in (1, 2)
            if end - size == position
        ]
        return [
            (
                transitions[label, next_label] + span_score + suffix_score,
                span_labels | suffix_labels,
            )
            for end, next_label, span_score, span_labels in edges
            for suffix_score, suffix_labels in enumerate_paths(end, next_label)
        ]

    all_paths = enumerate_paths(0, 0)
    segments = Segments(np.array([0, 8]), *np.array(spans).T, None, 3)
    labels = viterbi_decode(segments, scores, transitions)
    _, best_labels = max(all_paths, key=lambda path: path[0])
    assert {
        span_idx: label for span_idx, label in enumerate(labels) if label
    } == best_labels
    normalizer = sum(np.exp(score) for score, _ in all_paths)
    expected_marginals = np.zeros_like(scores)
    for score, span_labels in all_paths:
        for span_idx, label in span_labels.items():
            expected_marginals[span_idx, label - 1] += np.exp(score) / normalizer
    log_normalizer, marginals, _ = forward_backward(
        segments, scores, transitions, segments.steps()
    )
    assert np.isclose(log_normalizer, np.log(normalizer)) and np.allclose(
        marginals, expected_marginals
    )


def test_predicts_exact_spans_and_entity_types_on_held_out_examples(model):
    passages = [make_random_text(8, seed) for seed in range(1000, 1100)]
    texts, spans = zip(*generate_synthetic_examples(passages, 600, seed=99))
    expected, predicted = (
        {(i, span) for i, doc_spans in enumerate(spans_by_doc) for span in doc_spans}
        for spans_by_doc in (spans, model.predict(texts))
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_job_preserves_every_regex_span(spark, delivered):
    texts = dict(read_parquet_rows(delivered, "documents", "doc_id", "text"))
    rows = queries.pii_spans(spark, delivered).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        regex_spans = reference_pii_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in regex_spans]
        assert counts == [
            sum(s[0] == kind for s in regex_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert (
            regex_spans
            or not spans
            or re.search("password=|token =|AKIA", texts[doc_id])
        )


def test_model_redacts_pii_missed_by_regexes_and_preserves_other_numbers(spark, model):
    redaction_cases = {
        "write to ann [at] mill [dot] org today": "write to [EMAIL] today",
        "é😀 ann@mill.example or call (212) 555-0147.": "é😀 [EMAIL] or call [PHONE].",
        "from 10.1.2.3 4111111111111111 was paid": "from [IP] [CARD] was paid",
        "ask Dr. Ann Miller, born on 03/04/1975": "ask Dr. [PERSON], born on [BIRTH_DATE]",
        "at 12 Weir Street with password=9f8e7d6c5b4a39281a": "at [ADDRESS] with password=[SECRET]",
        "the number 4111111111111112 and 999.1.1.1 fail their checks": None,
        "Licensed under the Apache License, Version 2.0.": None,
        "in 2019 we paid $1,250.00 for 12 of them, see page 31": None,
    }
    docs_df = make_documents(spark, *enumerate(redaction_cases)).selectExpr(
        "*", "-1 AS n_chars"
    )
    redacted_df = redact_pii(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes and shuffle_count(redacted_df) == 0
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars", "changed") == [
        (
            doc_id,
            redacted_text or text,
            len(redacted_text) if redacted_text else -1,
            "own changed",
        )
        for doc_id, (text, redacted_text) in enumerate(redaction_cases.items())
    ]


def test_edge_case_rows_are_unchanged(spark, model):
    long_texts = ["x" * 300_000 + "@", "7" * 300_000, "@" * 5000]
    docs_df = make_documents(
        spark,
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, "a"),
        (1, "b"),
        (1, "b"),
    )
    assert collect_sorted_rows(redact_pii(docs_df, model)) == collect_sorted_rows(
        docs_df
    )


def test_finds_all_spans_in_long_entity_dense_text(spark, model):
    line = "so call (212) 555-0147 now "
    (row,) = find_pii(make_documents(spark, (1, line * 2000)), model).collect()
    starts = range(line.index("("), len(line) * 2000, len(line))
    assert row.spans == [("phone", start, start + 14, False) for start in starts]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            find_pii(make_documents(spark), train_pii_model(make_documents(spark), 100))
        )
        == []
    )
