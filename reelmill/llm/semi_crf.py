"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into labelled segments. Label 0 marks a single token outside any entity;
the other labels apply to candidate segments of bounded length. The score of a segmentation is the
sum of its segments' feature weights and the transition weights between their labels.
The dynamic programs are vectorized across all sequences in a batch, one position at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelmill.llm.hashing import HashIndex
from reelmill.llm.optimize import minimize

OUTSIDE_LABEL = 0


class Segments(NamedTuple):
    """Candidate segments of ``length`` tokens ending at ``last``, with hashed ``features``.

    ``features`` has one row per candidate, and ``bounds`` holds the sequence offsets. No candidate
    includes a sequence's first or last token.
    """

    bounds: np.ndarray
    last: np.ndarray
    length: np.ndarray
    features: np.ndarray
    max_length: int

    def steps(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return, for each position after the first, its tokens and the candidates ending there."""
        seq_lengths = np.diff(self.bounds)
        positions = np.arange(self.bounds[-1]) - self.bounds[:-1].repeat(seq_lengths)

        def group_by_position(values: np.ndarray) -> list[np.ndarray]:
            ends = np.bincount(values, minlength=seq_lengths.max()).cumsum()
            return np.split(np.argsort(values, kind="stable"), ends[:-1])[1:]

        return list(
            zip(group_by_position(positions), group_by_position(positions[self.last]))
        )


@dataclass(frozen=True)
class SemiCrf:
    """A fitted semi-Markov CRF.

    ``weights`` has one column per entity label and one row per known feature, plus a final row of
    zeros for unknown features.
    """

    features: HashIndex
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        segments: Segments,
        gold: np.ndarray,
        num_labels: int,
        penalty: float,
        max_iter: int,
    ) -> SemiCrf:
        """Fit the model by maximising the L2-regularised log-likelihood of ``gold``.

        ``gold`` holds each candidate's true entity label, or ``OUTSIDE_LABEL``.
        """
        hashes, counts = np.unique(segments.features, return_counts=True)
        index = HashIndex(hashes[counts > segments.max_length])
        feature_rows = _feature_rows(index, segments)
        steps = segments.steps()
        gold_one_hot = np.eye(num_labels)[gold, 1:]
        gold_counts = _transition_counts(segments, gold, num_labels)

        def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            transitions, weights = np.split(params, [num_labels * num_labels])
            weights = np.append(weights, np.zeros(num_labels - 1)).reshape(
                -1, num_labels - 1
            )
            return weights, transitions.reshape(num_labels, num_labels)

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = unpack_params(params)
            scores = _score_segments(weights, feature_rows)
            log_z, marginals, expected_counts = forward_backward(
                segments, scores, transitions, steps
            )
            nll = (
                log_z
                - (scores * gold_one_hot).sum()
                - (transitions * gold_counts).sum()
            )
            errors = marginals - gold_one_hot
            # Skip negligible gradients: most candidates quickly reach near-zero probability.
            active = np.flatnonzero(np.abs(errors).sum(axis=1) > 1e-6)
            active_rows = feature_rows[:, active].ravel()
            label_errors = np.tile(errors[active].T, len(feature_rows))
            weight_grads = [
                np.bincount(active_rows, error, len(weights)) for error in label_errors
            ]
            gradient = np.append(
                expected_counts - gold_counts, np.transpose(weight_grads)[:-1]
            )
            return nll + penalty / 2 * (params @ params), gradient + penalty * params

        return cls(
            index,
            *unpack_params(
                minimize(loss, num_labels**2 + len(index) * (num_labels - 1), max_iter)
            ),
        )

    def decode(self, segments: Segments) -> np.ndarray:
        """Return each candidate's label in the best segmentation (``OUTSIDE_LABEL`` if unused)."""
        scores = _score_segments(self.weights, _feature_rows(self.features, segments))
        return viterbi_decode(segments, scores, self.transitions)


def viterbi_decode(
    segments: Segments, scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode segment boundaries and labels jointly; ``scores`` has one column per entity label."""
    num_tokens = segments.bounds[-1]
    num_labels = len(transitions)
    # For each token and next label: the best prefix score, and the token's label on that path.
    prefix_scores = np.tile(transitions[OUTSIDE_LABEL], (num_tokens, 1))
    backpointers = np.zeros((num_tokens, num_labels), np.int8)
    best_segments = np.zeros((num_tokens, num_labels), np.int32)
    for token_idx, segment_idx in segments.steps():
        best_scores = np.full((len(token_idx), num_labels), -np.inf)
        best_scores[:, OUTSIDE_LABEL] = prefix_scores[token_idx - 1, OUTSIDE_LABEL]
        last = segments.last[segment_idx]
        row = np.searchsorted(token_idx, last)
        path_scores = (
            prefix_scores[last - segments.length[segment_idx], 1:] + scores[segment_idx]
        )
        np.maximum.at(best_scores[:, 1:], row, path_scores)
        candidate, label = np.nonzero(path_scores == best_scores[row, 1:])
        best_segments[last[candidate], label + 1] = segment_idx[candidate]
        next_scores = best_scores[:, None, :] + transitions.T
        backpointers[token_idx], prefix_scores[token_idx] = next_scores.argmax(
            axis=2
        ), next_scores.max(axis=2)

    result = np.zeros(len(segments.last), np.int8)
    token = segments.bounds[1:] - 1
    first = segments.bounds[:-1]
    label = np.zeros(len(token), np.int8)
    while len(token):
        is_entity = label != OUTSIDE_LABEL
        entities = best_segments[token[is_entity], label[is_entity]]
        result[entities] = label[is_entity]
        token = token - 1
        token[is_entity] -= segments.length[entities] - 1
        active = token > first
        token, first, label = (
            token[active],
            first[active],
            backpointers[token, label][active],
        )
    return result


def forward_backward(
    segments: Segments, scores: np.ndarray, transitions: np.ndarray, steps: list
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm over short sequences.

    Returns the summed log partition function, each candidate's marginal probability per entity
    label, and the expected transition counts.
    """
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    prev_token = segments.last - segments.length
    alpha, alpha_out, beta, beta_in = np.zeros(
        (4, segments.bounds[-1], len(exp_transitions))
    )
    alpha[segments.bounds[:-1], OUTSIDE_LABEL] = 1
    alpha_out[segments.bounds[:-1]] = exp_transitions[OUTSIDE_LABEL]
    for token_idx, segment_idx in steps:
        alpha[token_idx, OUTSIDE_LABEL] = alpha_out[token_idx - 1, OUTSIDE_LABEL]
        last, starts = np.unique(segments.last[segment_idx], return_index=True)
        alpha[last, 1:] = np.add.reduceat(
            alpha_out[prev_token[segment_idx], 1:] * exp_scores[segment_idx], starts
        )
        alpha_out[token_idx] = alpha[token_idx] @ exp_transitions

    ends = segments.bounds[1:] - 1
    beta[ends, OUTSIDE_LABEL] = 1 / alpha[ends, OUTSIDE_LABEL]
    for token_idx, segment_idx in reversed(steps):
        beta[token_idx] += beta_in[token_idx] @ exp_transitions.T
        beta_in[token_idx - 1, OUTSIDE_LABEL] = beta[token_idx, OUTSIDE_LABEL]
        beta_in[prev_token[segment_idx], 1:] += (
            exp_scores[segment_idx] * beta[segments.last[segment_idx], 1:]
        )

    marginals = alpha_out[prev_token, 1:] * exp_scores * beta[segments.last, 1:]
    return (
        np.log(alpha[ends, OUTSIDE_LABEL]).sum(),
        marginals,
        (alpha.T @ beta_in) * exp_transitions,
    )


def _feature_rows(index: HashIndex, segments: Segments) -> np.ndarray:
    """Return the weight row index per feature type and candidate; unknown features get the last."""
    hashes = np.ascontiguousarray(segments.features.T)
    return index.find(hashes.ravel()).reshape(hashes.shape).astype(np.intp) % (
        len(index) + 1
    )


def _score_segments(weights: np.ndarray, feature_rows: np.ndarray) -> np.ndarray:
    scores = np.zeros((feature_rows.shape[1], weights.shape[1]))
    for feature in feature_rows:
        scores += weights.take(feature, axis=0)
    return scores


def _transition_counts(
    segments: Segments, gold: np.ndarray, num_labels: int
) -> np.ndarray:
    token_labels = np.zeros(segments.bounds[-1], int)
    is_segment_start = np.ones(segments.bounds[-1], bool)
    for entity in np.flatnonzero(gold):
        stop = segments.last[entity] + 1
        token_labels[stop - segments.length[entity] : stop] = gold[entity]
        is_segment_start[stop - segments.length[entity] + 1 : stop] = False
    is_segment_start[segments.bounds[:-1]] = False
    starts = np.flatnonzero(is_segment_start)
    pairs = token_labels[starts - 1] * num_labels + token_labels[starts]
    return np.bincount(pairs, minlength=num_labels**2).reshape(num_labels, num_labels)
