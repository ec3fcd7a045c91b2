"""Model tests for holdout performance, label leakage and prediction coverage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from reelmill.functions.parsing import first_number
from reelmill.learning import matcher, queries, ratings, text
from reelmill.learning.holdout import Evaluation
from reelmill.plans import views
from reelmill.session import materialize
from reelmill.sources.deliveries import load
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    shuffled_bytes,
    sql_rows,
)


def test_rating_model_has_lower_rmse_than_mean_baseline(spark, delivered):
    predictions_df = queries.predict_missing_ratings(spark, delivered)
    predictions_pdf = predictions_df.toPandas()
    train, test = (
        predictions_pdf[predictions_pdf.split == split] for split in ("train", "test")
    )
    model_rmse = ((test.predictedRating - test.actualRating) ** 2).mean() ** 0.5
    baseline_rmse = ((train.actualRating.mean() - test.actualRating) ** 2).mean() ** 0.5
    assert model_rmse <= 0.95 * baseline_rmse
    evaluation = Evaluation.of(predictions_df)
    assert (evaluation.model, evaluation.baseline) == pytest.approx(
        (model_rmse, baseline_rmse)
    )


@pytest.mark.parametrize(
    ("query", "margin"),
    [
        (queries.predict_age_certification, 0.1),
        (queries.predict_genres, 0.2),
        (queries.learned_title_matcher, 0.2),
    ],
)
def test_classifiers_outperform_majority_class_baseline(
    spark, delivered, query, margin
):
    evaluation = Evaluation.of(query(spark, delivered))
    assert evaluation.model >= evaluation.baseline + margin


@pytest.mark.parametrize(
    ("read", "learn", "label", "false_label"),
    [
        (views.gold_movies, ratings.estimate_ratings, "imdbRating", 9.5),
        (views.catalog_movies, text.suggest_certifications, "rating", "X"),
        (views.titles, text.suggest_genres, "listedIn", "X"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd, read, learn, label, false_label
):
    def collect_predictions(df) -> list[tuple]:
        return [(row.title, row[-1]) for row in learn(df).collect()]

    examples_df = materialize(read(spark, odd))
    is_test = first_number("showId") % 5 == 0
    mislabeled_df = examples_df.withColumn(
        label, when(is_test, false_label).otherwise(col(label))
    )
    original_predictions = collect_predictions(examples_df)
    assert_same_rows(original_predictions, collect_predictions(mislabeled_df))
    assert len(original_predictions) == examples_df.count()
    assert None not in [prediction for _, prediction in original_predictions]


def test_predicts_all_200_separable_genres(spark):
    def encode_as_word(genre_id: int) -> str:
        return "".join(chr(ord("a") + int(digit)) for digit in f"{genre_id:03}")

    rows = [
        (n, "T", f"s{n}", f"Genre {n // 5}", f"a story of {encode_as_word(n // 5)}")
        for n in range(1000)
    ]
    schema = (
        "rowId long, title string, showId string, listedIn string, description string"
    )
    predictions_df = text.suggest_genres(create_df(spark, schema, *rows))
    assert collect_sorted_rows(predictions_df, "rowId", "predictedGenre") == [
        (row[0], row[3]) for row in rows
    ]
    assert (
        Evaluation.of(predictions_df).test_rows,
        Evaluation.of(predictions_df).model,
    ) == (200, 1)


def test_frequent_term_labels_are_not_shuffled_per_row(spark):
    examples_df = spark.range(6000).selectExpr(
        "id",
        "'train' AS split",
        "array(md5(string(id % 300))) AS labels",
        "array('a', 'story', 'of', string(id % 300)) AS terms",
    )

    def predict() -> None:
        predictions_df = text.classify(examples_df, "guess")
        assert predictions_df.where("guess = md5(string(id % 300))").count() == 6000

    assert shuffled_bytes(spark, predict) < 6000 * 500


def test_holdout_labels_do_not_leak_into_match_scores(spark, odd):
    pairs_df = load(spark, odd, "match_reviews")
    flipped_df = pairs_df.withColumn(
        "same_film", expr("same_film <> (review_id % 5 = 0)")
    )
    original_scores, flipped_scores = (
        matcher.score_pairs(df).collect() for df in (pairs_df, flipped_df)
    )
    assert_same_rows(original_scores, flipped_scores)
    assert len(original_scores) == pairs_df.count()
    assert all(0 <= row.matchProbability <= 1 for row in original_scores)
    assert all(
        row.predictedSame == (row.matchProbability >= 0.5) for row in original_scores
    )


def test_segments_form_compact_clusters(spark, delivered):
    usable_movies = sql_rows(
        "SELECT title, releaseYear, runtimeMinutes, imdbRating, ln(imdbVotes + 1.0) "
        "FROM gold_movies_conform WHERE releaseYear BETWEEN 1900 AND 2099 "
        "AND runtimeMinutes BETWEEN 1 AND 600 AND imdbRating BETWEEN 0 AND 10 AND imdbVotes >= 0",
        delivered,
    )
    rows = queries.movie_segments(spark, delivered).collect()
    segment_by_movie = {row[:2]: row.segment for row in rows if row.usable}
    assert all(row.segment is None for row in rows if not row.usable)
    assert segment_by_movie.keys() == {movie[:2] for movie in usable_movies}

    segments = np.array([segment_by_movie[movie[:2]] for movie in usable_movies])
    features = np.array([movie[1:] for movie in usable_movies], dtype=float)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(8))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(8)]
    )
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == segments).mean() >= 0.9
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize(
    ("query", "source"),
    [(queries.movie_segments, "catalog_movies")],
)
def test_clustering_preserves_row_count_on_edge_cases(spark, odd, query, source):
    assert len(query(spark, odd).collect()) == len(
        sql_rows(f"SELECT 1 FROM {source}", odd)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_missing_ratings,
        queries.predict_age_certification,
        queries.predict_genres,
        queries.learned_title_matcher,
        queries.movie_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
