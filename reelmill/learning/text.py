"""Predict certifications and genres from listing text with naive Bayes.

The model is a sparse table of term-label counts, and prediction is a join against it. Only
observed pairs are stored, so neither the label set nor the vocabulary needs a cap. Rows are scored
in blocks, so a term's labels are shuffled once per block that uses it rather than once per row.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    transform,
)

from reelmill.executors import map_blocks
from reelmill.functions.parsing import first_number
from reelmill.functions.text import list_items, words
from reelmill.learning import holdout
from reelmill.operators.joins import salted_join
from reelmill.plans.silver import FILM_KEY
from reelmill.ragged import bounds_of, portions, ranges, row_numbers
from reelmill.session import materialize, release_materialized

SMOOTHING = 0.3
RUNTIME_BUCKET_MINUTES = 15
TERMS_PER_BLOCK = 250_000
# Each block is scored in batches of roughly this many term-label pairs.
_PAIRS_PER_BATCH = 2**17


def suggest_certifications(movies: DataFrame) -> DataFrame:
    """Return ``predictedCertification`` per silver movie, using description, genres and runtime."""
    runtime_bucket = floor(first_number("duration") / RUNTIME_BUCKET_MINUTES)
    terms = concat(
        words("description"),
        _add_prefix("genre:", list_items("listedIn")),
        array(concat_ws(":", lit("length"), runtime_bucket)),
    )
    examples = movies.select(
        *FILM_KEY,
        holdout.split(isnotnull("rating"), first_number("showId")),
        col("rating").alias("actualCertification"),
        array_compact(array("rating")).alias("labels"),
        terms.alias("terms"),
    )
    return classify(examples, "predictedCertification")


def suggest_genres(titles: DataFrame) -> DataFrame:
    """Return ``predictedGenre`` per silver title, using only its description."""
    examples = titles.withColumn("labels", list_items("listedIn")).select(
        "rowId",
        "title",
        holdout.split(size("labels") > 0, first_number("showId")),
        "labels",
        words("description").alias("terms"),
    )
    return classify(examples, "predictedGenre")


def classify(examples: DataFrame, prediction_col: str) -> DataFrame:
    """Fit on the training ``split`` and replace ``terms`` and ``labels`` with the predicted label.

    Any label that shares a term with a row is a candidate. Rows with no candidates fall back to
    the most frequent training label, or null if there is none. A prediction counts as correct if
    it is one of the row's labels.
    """
    prepared_cols = {
        "example": monotonically_increasing_id(),
        "terms": array_distinct("terms"),
    }
    examples = materialize(examples.withColumns(prepared_cols))
    train_df = examples.filter("split = 'train'").select(
        "terms", explode("labels").alias("label")
    )
    label_aggs = count("*").alias("rows"), F.sum(size("terms")).alias("total")
    label_stats = train_df.groupBy("label").agg(*label_aggs)
    majority_row = label_stats.orderBy(desc("rows"), "label").first()
    majority_label = lit(majority_row.label if majority_row else None).cast("string")

    model = materialize(_fit_term_model(train_df, label_stats))
    predicted_labels = _predict_labels(examples, model, vocabulary=model.count())
    predictions = materialize(
        examples.join(predicted_labels, "example", "left")
        .withColumn(prediction_col, coalesce("answer", majority_label))
        .drop("example", "terms", "answer")
    )
    release_materialized(examples, model)
    accuracies = (
        holdout.fraction_where(array_contains("labels", label))
        for label in (col(prediction_col), majority_label)
    )
    return holdout.report_evaluation(
        predictions, f"{prediction_col} accuracy", *accuracies
    ).drop("labels")


def _fit_term_model(train_df: DataFrame, label_stats: DataFrame) -> DataFrame:
    """Compute each term's ``uses`` and its per-label log-likelihood ``gain`` over an unseen term."""
    term_counts = (
        train_df.withColumn("term", explode("terms")).groupBy("label", "term").count()
    )
    evidence_expr = (
        f"collect_list(struct(label, rows, total, log1p(count / {SMOOTHING}D) AS gain))"
    )
    return (
        salted_join(term_counts, label_stats, ["label"], "rows", ["term"])
        .groupBy("term")
        .agg(F.sum("count").alias("uses"), expr(evidence_expr).alias("evidence"))
    )


def _predict_labels(
    examples: DataFrame, model: DataFrame, vocabulary: int
) -> DataFrame:
    """Predict a label (``answer``) for each example with at least one in-vocabulary term."""
    (total_terms,) = examples.agg(F.sum(size("terms"))).first()
    num_blocks = math.ceil((total_terms or 1) / TERMS_PER_BLOCK)
    block_expr = f"pmod(xxhash64(example), {num_blocks}) AS block"
    examples_by_block = examples.filter("size(terms) > 0").selectExpr(
        block_expr, "example", "terms"
    )
    terms_by_block = examples_by_block.select(
        "block", explode("terms").alias("term")
    ).distinct()
    model_by_block = terms_by_block.join(model, "term").select(
        "block", "term", "evidence"
    )
    return map_blocks(
        examples_by_block,
        model_by_block,
        lambda block_examples, block_model: _predict_block(
            block_examples, block_model, vocabulary
        ),
        "example long, answer string",
    )


def _predict_block(examples: pa.Table, model: pa.Table, vocabulary: int) -> pa.Table:
    """Predict labels for one block, breaking float32 score ties by the smallest label."""
    if not model.num_rows:
        return pa.schema({"example": pa.int64(), "answer": pa.string()}).empty_table()
    evidence = model["evidence"].combine_chunks()
    term_lists = examples["terms"].combine_chunks()
    pairs = pa.Table.from_struct_array(evidence.flatten())
    labels = pairs.group_by(["label", "rows", "total"]).aggregate([]).sort_by("label")
    log_prior = np.log(labels["rows"].to_numpy())
    unseen_log_prob = np.log(
        SMOOTHING / (labels["total"].to_numpy() + SMOOTHING * vocabulary)
    )
    label_indices = pc.index_in(pairs["label"], labels["label"]).to_numpy()
    pair_gains = pairs["gain"].to_numpy()
    labels_per_term = evidence.value_lengths().to_numpy()
    pair_bounds = bounds_of(labels_per_term)

    term_matches = pc.index_in(term_lists.flatten(), model["term"])
    term_indices = term_matches.drop_null().to_numpy()
    example_indices = (
        pc.list_parent_indices(term_lists).filter(term_matches.is_valid()).to_numpy()
    )
    known_term_counts = np.bincount(example_indices, minlength=len(term_lists))
    term_bounds = bounds_of(known_term_counts)
    pair_counts = np.diff(bounds_of(labels_per_term[term_indices])[term_bounds])

    best_label_indices = np.zeros(len(term_lists), np.int64)
    for row_slice in portions(bounds_of(pair_counts + len(labels)), _PAIRS_PER_BATCH):
        batch_terms = term_indices[
            term_bounds[row_slice.start] : term_bounds[row_slice.stop]
        ]
        pair_indices, _ = ranges(pair_bounds[batch_terms], labels_per_term[batch_terms])
        flat_indices = (
            row_numbers(bounds_of(pair_counts[row_slice])) * len(labels)
            + label_indices[pair_indices]
        )
        num_scores = (row_slice.stop - row_slice.start) * len(labels)
        gains = np.bincount(flat_indices, pair_gains[pair_indices], num_scores).reshape(
            -1, len(labels)
        )
        scores = (
            log_prior + known_term_counts[row_slice, None] * unseen_log_prob + gains
        ).astype(np.float32)
        best_label_indices[row_slice] = np.where(gains > 0, scores, -np.inf).argmax(
            axis=1
        )
    predictions = pa.table(
        {
            "example": examples["example"],
            "answer": labels["label"].take(best_label_indices),
        }
    )
    return predictions.filter(known_term_counts > 0)


def _add_prefix(prefix: str, items: Column) -> Column:
    return transform(items, lambda item: concat(lit(prefix), item))
