"""Tests for the toxicity classifier chain on held-out rows. Texts and insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelmill.llm import queries, toxicity
from reelmill.llm.corpus import load
from reelmill.llm.toxicity import drop_toxic, score_toxicity, train_chain
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, make_random_text
from tests.support import create_df, collect_sorted_rows, shuffle_count

CATEGORIES = ("insult", "threat", "toxic")
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def make_labeled_examples(doc_ids: range) -> tuple[list, list]:
    rng = random.Random(doc_ids.start)
    neutral_words = make_random_text(300, 0).split()
    texts, labels = [], []
    for doc_id in doc_ids:
        insult = int(doc_id % 5 == 0)
        threat = int(doc_id % 7 == 0)
        toxic_words = [rng.choice(["Blarg!", "“snork”"])] * insult + ["zonk"] * threat
        texts.append((doc_id, " ".join(rng.choices(neutral_words, k=30) + toxic_words)))
        labels.append((doc_id, insult, threat, insult | threat))
    return texts, labels


@pytest.fixture(scope="module")
def chain(spark):
    texts, labels = make_labeled_examples(range(700))
    labels += [(None, 1, 1, 1), (1, None, None, None), (0, 0, 0, 0), (10**6, 1, 1, 1)]
    docs_df = make_documents(spark, *texts, *texts[:9], (None, "zonk"))
    return train_chain(
        docs_df, create_df(spark, LABEL_SCHEMA, *labels), CATEGORIES, max_rows=500
    )


def test_meets_recall_and_false_positive_targets_on_held_out_documents(
    spark, delivered
):
    docs_df, labels_df = (
        load(spark, delivered, name) for name in ("documents", "labels")
    )
    scores_df = score_toxicity(
        docs_df,
        queries.train_toxicity_chain(docs_df, labels_df.filter("doc_id % 4 > 0")),
    )
    holdout_df = scores_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    is_toxic, is_flagged = np.array(
        holdout_df.selectExpr("toxic = 1", "toxic_probability > 0.5").collect()
    ).T
    assert is_flagged[is_toxic].mean() >= 0.7 and is_flagged[~is_toxic].mean() <= 0.02


def test_predicts_every_category_for_unseen_texts(spark, chain):
    texts, labels = make_labeled_examples(range(1000, 1200))
    scores_df = score_toxicity(make_documents(spark, *texts), chain)
    assert [
        (doc_id, *(int(p > 0.5) for p in probs))
        for doc_id, *probs in collect_sorted_rows(scores_df)
    ] == labels
    assert min(chain.links[2][1:]) > 0


def test_downstream_models_train_on_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls, original_fit = [], toxicity._fit_linear

    def fit_spy(features, scale, inputs, target, train_mask):
        weights, chain_weights = original_fit(
            features, scale, inputs, target, train_mask
        )
        fit_calls.append(
            (
                inputs,
                train_mask,
                toxicity._sigmoid(features.times(weights) + chain_weights @ inputs),
            )
        )
        return weights, chain_weights

    monkeypatch.setattr(toxicity, "_fit_linear", fit_spy)
    texts, labels = make_labeled_examples(range(200))
    train_chain(
        make_documents(spark, *texts),
        create_df(spark, LABEL_SCHEMA, *labels),
        CATEGORIES[::2],
        150,
    )
    _, *fold_calls, (inputs, train_mask, _) = fit_calls
    assert train_mask.sum() == 150
    assert (sum(~in_train for _, in_train, _ in fold_calls) == 1).all()
    assert np.allclose(
        inputs[1], sum(~in_train * probs for _, in_train, probs in fold_calls)
    )


def test_drops_only_rejected_categories_and_preserves_other_rows(spark, chain):
    allowed_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (1, "zonk"),
        (1, "zonk"),
        (2, make_random_text(100_000, 1)),
    ]
    insult_rows = [
        (None, "snork"),
        (1, "BLARG"),
        (3, make_random_text(100_000, 1) + " blarg"),
    ]
    filtered_df = drop_toxic(
        make_documents(spark, *allowed_rows, *insult_rows), chain, reject=["insult"]
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        make_documents(spark, *allowed_rows)
    )
    assert shuffle_count(filtered_df) == 0


def test_empty_labels_flag_nothing_and_empty_input_returns_no_scores(spark):
    docs_df = make_documents(spark, (1, "blarg"))
    untrained_chain = train_chain(docs_df, create_df(spark, LABEL_SCHEMA), CATEGORIES)
    assert collect_sorted_rows(
        drop_toxic(docs_df, untrained_chain, CATEGORIES)
    ) == collect_sorted_rows(docs_df)
    assert (
        collect_sorted_rows(score_toxicity(make_documents(spark), untrained_chain))
        == []
    )
