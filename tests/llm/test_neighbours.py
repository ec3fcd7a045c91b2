"""Tests for approximate nearest neighbour search, using brute force as the reference."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from reelmill.llm import neighbours, queries
from reelmill.llm.hilbert import hilbert_keys
from reelmill.llm.neighbours import nearest_neighbours
from tests.llm.support import read_parquet_rows
from tests.support import create_df, collect_sorted_rows


def make_vectors(spark, *rows: tuple):
    vectors_df = create_df(spark, "vec_id long, embedding array<double>", *rows)
    return vectors_df.selectExpr("*", "'x' AS score", "'x' AS curve", "'x' AS query_id")


def recall(results: list, matrix: np.ndarray, query_ids: range) -> float:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert [row[:2] for row in results] == list(product(query_ids, range(1, 6)))
    hits = 0
    for i, query_id in enumerate(query_ids):
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        ids, scores = map(list, zip(*(row[2:] for row in results[5 * i : 5 * i + 5])))
        assert (
            scores
            == sorted(scores, reverse=True)
            == pytest.approx(similarities[ids], abs=1e-12)
        )
        hits += len(set(ids) & set(np.argsort(-similarities)[:5]))
    return hits / len(results)


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_job_meets_recall_target(spark, delivered):
    rows = sorted(read_parquet_rows(delivered, "embeddings", "vec_id", "embedding"))
    results = collect_sorted_rows(queries.embedding_neighbours(spark, delivered))
    assert (
        recall(
            results, np.array([vector for _, vector in rows]), range(0, len(rows), 50)
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("noise", "widest"), [(0.1, 60), (10, 1200)], ids=["clustered", "scattered"]
)
def test_search_window_adapts_to_data_and_generalizes_to_unsampled_queries(
    spark, noise, widest
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(200, 32)).repeat(20, axis=0) + rng.normal(
        0, noise, (4000, 32)
    )
    vectors_df = make_vectors(spark, *enumerate(matrix.tolist()))
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 8 = 0"), sample_rows=100, cell_rows=500
    )
    assert (
        recall(collect_sorted_rows(result.neighbours), matrix, range(0, 4000, 8)) >= 0.9
    )
    assert result.recall >= 0.96 and result.reach < widest


def test_high_window_overlap_adds_curves_and_reduces_comparisons(spark, monkeypatch):
    matrix = np.random.default_rng(1).normal(size=(4000, 32))
    vectors_df = make_vectors(spark, *enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 8 = 0")
    baseline = nearest_neighbours(vectors_df, queries_df, sample_rows=200)
    monkeypatch.setattr(neighbours, "WINDOWS_PER_ROW", 1)
    result = nearest_neighbours(vectors_df, queries_df, sample_rows=200, max_curves=32)
    assert (baseline.curves, result.curves) == (8, 32)
    assert result.curves * result.reach < 0.7 * baseline.curves * baseline.reach
    assert (
        recall(collect_sorted_rows(result.neighbours), matrix, range(0, 4000, 8)) >= 0.9
    )


def test_ties_among_many_duplicates_are_broken_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 30)
    vectors_df = make_vectors(
        spark, *((vec_id, [0.1, 0.7, 0.3]) for vec_id in range(1000))
    )
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=2, cell_rows=50
    )
    expected = [(0, 1, 1), (0, 2, 2)] + [
        (q, n + 1, n) for q in range(10, 1000, 10) for n in (0, 1)
    ]
    assert (
        collect_sorted_rows(result.neighbours, "query_id", "rank", "vec_id") == expected
    )
    assert result.reach <= 3


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [-1.0, 0.0]),
        (21, [0.0, 1e-300]),
        (22, [-2.0, 0.0]),
    ]
    vectors_df = make_vectors(
        spark, *enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id <= 20")
    ).neighbours
    assert collect_sorted_rows(neighbours_df) == [(20, 1, 21, 0.0), (20, 2, 22, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_vectors(spark, *rows)
    assert (
        collect_sorted_rows(nearest_neighbours(vectors_df, vectors_df).neighbours) == []
    )
