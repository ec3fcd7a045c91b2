"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a logistic regression over the words and stems of the full text, plus the
predicted probabilities of the preceding categories. Training uses out-of-fold predictions for
those probabilities, so later models don't rely on them more than is justified on unseen text.

Terms are scaled by how confidently they indicate the category (after Wang and Manning, 2012). All
other terms get zero weight, so neither noise nor benign padding accumulates in very long texts.
Feature selection runs in Spark, and only the selected terms are collected to fit the models.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, xxhash64

from reelmill.executors import Batches, map_batches
from reelmill.functions.names import quoted
from reelmill.llm.batches import (
    bytes_of,
    distinct_per_row,
    list_array,
    row_numbers,
    text_slices,
    values_of,
)
from reelmill.llm.corpus import original_columns, select_texts, select_texts_with_row
from reelmill.llm.hashing import HashIndex, span_hashes, word_spans
from reelmill.llm.optimize import minimize
from reelmill.llm.runtime import store
from reelmill.session import release_materialized

MAX_TRAINING_ROWS = 10_000
STEM_BYTES = 4
# Standard errors subtracted from a term's log odds ratio to get its lower confidence bound.
STANDARD_ERRORS = 2.0
PENALTY = 0.3

_NO_FOLD = -1


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain. Its size is bounded by the training sample, so it can be broadcast.

    ``weights`` has one row per category and one column per ``vocabulary`` term. ``links[c]`` holds
    the bias of category c, followed by its weights for the preceding categories' probabilities.
    """

    categories: tuple[str, ...]
    vocabulary: HashIndex
    weights: np.ndarray
    links: tuple[np.ndarray, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per category and one column per text."""
        terms, bounds = _lookup_term_indices(self.vocabulary, *_hash_terms(texts))
        term_matrix = _BinaryTermMatrix(
            row_numbers(bounds), terms, len(texts), len(self.vocabulary)
        )
        inputs = np.ones((1, len(texts)))
        for weights, links in zip(self.weights, self.links):
            inputs = np.vstack(
                [inputs, _sigmoid(term_matrix.times(weights) + links @ inputs)]
            )
        return inputs[1:]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    num_folds: int = 3,
) -> ToxicityChain:
    """Fit a classifier chain on the binary ``categories`` columns of ``labels``, in that order.

    Trains on the full texts of at most ``max_rows`` labelled documents, sampled by id hash. A null
    label excludes the row from that category only, duplicate labels for a document resolve to
    their maximum, and rows with a null id are ignored. A category without positive examples is
    never predicted. Duplicate texts share a fold, and the result doesn't depend on row order.
    """
    if not categories or num_folds < 2:
        raise ValueError("A chain needs a category and at least two folds")
    targets = [f"target{i}" for i in range(len(categories))]
    max_exprs = [
        expr(f"max(double({quoted(c)})) AS {t}") for c, t in zip(categories, targets)
    ]
    labelled = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(*max_exprs)
    eligible = labelled.dropna(how="all", subset=targets).join(
        select_texts(docs), "doc_id", "semi"
    )
    sampled_labels = eligible.orderBy(xxhash64("doc_id")).limit(max_rows)
    texts = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    deduplicated = texts.groupBy("doc_id", *targets).agg(F.max("text").alias("text"))
    with_folds = deduplicated.withColumn(
        "fold", expr(f"pmod(xxhash64(text), {num_folds})")
    )

    def extract_terms(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            terms, bounds = distinct_per_row(*_hash_terms(batch["text"]))
            term_lists = list_array(terms.view(np.int64), bounds)
            yield batch.drop_columns("text").append_column("terms", term_lists)

    schema = f"{with_folds.drop('text').schema.toDDL()}, terms array<bigint>"
    sample = store(map_batches(with_folds, extract_terms, schema))
    specs = [
        _ModelSpec(target, fold)
        for target in targets
        for fold in range(_NO_FOLD, num_folds)
    ]
    log_odds = _compute_log_odds_bounds(sample, specs).toArrow().sort_by("term")
    vocabulary = HashIndex(log_odds["term"].to_numpy().view(np.uint64))
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index_terms(batches: Batches) -> Batches:
        for batch in batches:
            terms, bounds = _lookup_term_indices(
                vocabulary_bc.value, *values_of(batch["terms"])
            )
            term_lists = list_array(terms.astype(np.int64), bounds)
            yield batch.drop_columns("terms").append_column("terms", term_lists)

    rows = map_batches(sample, index_terms, schema).toArrow().sort_by("doc_id")
    release_materialized(sample)
    weights, links = zip(*_fit_chain(rows, log_odds, targets, num_folds))
    return ToxicityChain(tuple(categories), vocabulary, np.array(weights), links)


def score_toxicity(docs: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Return each row's ``doc_id`` and one ``<category>_probability`` column per category.

    A null or empty text is scored as having no known terms. Null and duplicate ids are passed
    through. Long texts are read in full, other columns are ignored, and empty input returns no
    rows.
    """
    score_cols = [f"{category}_probability" for category in chain.categories]
    chain_bc = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            columns = [batch["doc_id"], *chain_bc.value.probabilities(batch["text"])]
            yield pa.record_batch(columns, ["doc_id", *score_cols])

    schema = ", ".join(
        ["doc_id bigint", *(f"{quoted(name)} double" for name in score_cols)]
    )
    return map_batches(select_texts(docs), score, schema)


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, reject: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Drop rows that score above ``threshold`` in any ``reject`` category, without a shuffle.

    The remaining rows are unchanged. Rows are scored independently, so ids may be null or
    duplicated. A null text is scored as empty. Long texts are read in full, other columns may have
    any names, and empty input returns no rows.
    """
    reject_indices = [chain.categories.index(category) for category in reject]
    chain_bc = docs.sparkSession.sparkContext.broadcast(chain)
    rows = select_texts_with_row(docs).select("row")

    def filter_batches(batches: Batches) -> Batches:
        texts = (
            b.append_column("text", b["row"].field("text").fill_null(""))
            for b in batches
        )
        for batch in text_slices(texts):
            is_clean = (
                chain_bc.value.probabilities(batch["text"])[reject_indices] <= threshold
            ).all(axis=0)
            yield batch.select(["row"]).filter(is_clean)

    return map_batches(rows, filter_batches, rows.schema).selectExpr(
        *original_columns(docs)
    )


class _ModelSpec(NamedTuple):
    """Identifies a linear model trained on rows labelled for ``target``, holding out ``fold``."""

    target: str
    fold: int

    @property
    def name(self) -> str:
        return f"{self.target}_{self.fold - _NO_FOLD}"


class _BinaryTermMatrix(NamedTuple):
    """A sparse binary document-term matrix."""

    rows: np.ndarray
    terms: np.ndarray
    height: int
    width: int

    def times(self, term_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, term_values.take(self.terms), self.height)

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.terms, row_values.take(self.rows), self.width)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each lowercased word and its stem, and the row offsets."""
    data, bounds = bytes_of(pc.utf8_lower(texts))
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 0x7F)
    )
    # UTF-8 lead bytes of the two- and three-byte blocks with typographic spaces and punctuation.
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        in_word.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(size),
            False,
            mode="clip",
        )
    starts, lengths, bounds = word_spans(in_word, bounds)
    stems = ~span_hashes(data, starts, np.minimum(lengths, STEM_BYTES))
    return (
        np.column_stack([span_hashes(data, starts, lengths), stems]).ravel(),
        2 * bounds,
    )


def _lookup_term_indices(
    vocabulary: HashIndex, hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the vocabulary indices of each text's distinct known terms, and the row offsets."""
    indices = vocabulary.find(hashes.view(np.uint64))
    known = np.flatnonzero(indices >= 0)
    return distinct_per_row(indices[known], np.searchsorted(known, bounds))


def _compute_log_odds_bounds(sample: DataFrame, specs: list[_ModelSpec]) -> DataFrame:
    """Compute a lower confidence bound on each ``term``'s log odds ratio, per model.

    Only terms with a positive bound for at least one model are returned.
    """

    def class_count_exprs(spec: _ModelSpec) -> list[str]:
        return [
            f"count_if({spec.target} {op} 0 AND fold <> {spec.fold})"
            for op in (">", "<=")
        ]

    def lower_bound_expr(spec: _ModelSpec, totals: list[int]) -> Column:
        with_term = class_count_exprs(spec)
        without_term = [f"{total} - {count}" for total, count in zip(totals, with_term)]
        a, b, c, d = cells = [f"({count} + 0.5D)" for count in with_term + without_term]
        std_error = f"sqrt({' + '.join(f'1 / {cell}' for cell in cells)})"
        lower_bound = f"greatest(ln({a} * {d} / ({b} * {c})) - {STANDARD_ERRORS}D * {std_error}, 0D)"
        return expr(
            f"if({all(totals)} AND {' + '.join(with_term)} > 1, {lower_bound}, 0D) AS {spec.name}"
        )

    totals = sample.selectExpr(
        *(f"array({', '.join(class_count_exprs(spec))})" for spec in specs)
    ).first()
    terms = sample.withColumn("term", explode("terms")).groupBy("term")
    return terms.agg(*map(lower_bound_expr, specs, totals)).filter(
        " OR ".join(f"{spec.name} > 0" for spec in specs)
    )


def _fit_chain(
    rows: pa.Table, log_odds: pa.Table, targets: list[str], num_folds: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    terms, bounds = values_of(rows["terms"])
    term_matrix = _BinaryTermMatrix(
        row_numbers(bounds), terms, len(rows), len(log_odds)
    )
    inputs, fold_ids = np.ones((1, len(rows))), rows["fold"].to_numpy()

    def fit_model(spec: _ModelSpec) -> tuple[np.ndarray, np.ndarray]:
        target = rows[spec.target].to_numpy()
        train_mask = ~np.isnan(target) & (fold_ids != spec.fold)
        return _fit_linear(
            term_matrix, log_odds[spec.name].to_numpy(), inputs, target > 0, train_mask
        )

    for name in targets:
        yield fit_model(_ModelSpec(name, _NO_FOLD))
        if name != targets[-1]:
            oof_probs = np.empty(len(rows))
            for fold in range(num_folds):
                weights, links = fit_model(_ModelSpec(name, fold))
                held_out = fold_ids == fold
                oof_probs[held_out] = _sigmoid(
                    term_matrix.times(weights) + links @ inputs
                )[held_out]
            inputs = np.vstack([inputs, oof_probs])


def _fit_linear(
    present: _BinaryTermMatrix,
    scale: np.ndarray,
    inputs: np.ndarray,
    target: np.ndarray,
    rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an L2-regularised logistic regression on the rows selected by the mask ``rows``.

    Returns the term weights and the weights of the dense ``inputs``.
    """

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, links = np.split(params, [len(scale)])
        logits = present.times(weights * scale) + links @ inputs
        errors = (_sigmoid(logits) - target) * rows
        nll = (np.logaddexp(0, logits) - target * logits) @ rows
        gradient = np.append(present.transposed_times(errors) * scale, inputs @ errors)
        return nll + PENALTY / 2 * (params @ params), gradient + PENALTY * params

    weights, links = np.split(
        minimize(loss, len(scale) + len(inputs), steps=60), [len(scale)]
    )
    return weights * scale, links


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
