"""A linear-chain conditional random field, vectorized over batches of sequences.

Each token has one feature index per feature template, selecting a row of the feature-by-label
weight matrix.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shopdex.llm.optimize import minimize, sum_rows_by
from shopdex.llm.text import lengths_to_bounds, bounds_to_group_ids

_SEGMENT_TOKENS = 256


class PackedSequences:
    """Sequences in time-major order: all first tokens, then all second ones, longest sequence first.

    The sequences active at a time step are a prefix of those at the previous step, so no padding
    is needed. ``rows`` maps token indices to packed rows, and ``tokens`` is the inverse mapping.
    """

    def __init__(self, bounds: np.ndarray):
        sequence_ids = bounds_to_group_ids(bounds)
        ranks = np.argsort(np.argsort(-np.diff(bounds), kind="stable"))
        time_steps = np.arange(len(sequence_ids)) - bounds[sequence_ids]
        step_offsets = lengths_to_bounds(np.bincount(time_steps))
        self.rows = step_offsets[time_steps] + ranks[sequence_ids]
        self.tokens = np.empty_like(self.rows)
        self.tokens[self.rows] = np.arange(len(sequence_ids))
        # Row slices of the (previous, current) tokens for each time step after the first.
        self.links = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, _), (start, end) in pairwise(
                pairwise(step_offsets.tolist())
            )
        ]


@dataclass(frozen=True)
class Crf:
    weights: np.ndarray
    transitions: np.ndarray

    def decode(
        self,
        features: np.ndarray,
        bounds: np.ndarray,
        piece_tokens: int = _SEGMENT_TOKENS,
    ) -> np.ndarray:
        """Return the most likely labels for the sequences delimited by ``bounds``, using Viterbi.

        Long sequences are split into segments that are decoded in parallel. A fix-up pass then
        recomputes steps from each segment boundary until one is unchanged, so the segment size
        does not affect the result (Maleki, Musuvathi and Mytkowicz, PPoPP 2014).
        """
        time_steps = np.arange(bounds[-1]) - bounds[bounds_to_group_ids(bounds)]
        starts = np.flatnonzero(time_steps % piece_tokens == 0)
        has_prev = np.append(time_steps > 0, False)
        packed = PackedSequences(np.append(starts, len(time_steps)))
        split_points = starts[has_prev[starts]]
        rows = packed.rows

        trellis = _emission_scores(self.weights, features)[packed.tokens].T.copy()
        for prev, curr in packed.links:
            trellis[:, curr] = self._forward(trellis[:, prev], trellis[:, curr])
        positions = split_points
        while len(positions):
            emissions = _emission_scores(self.weights, features[:, positions]).T
            scores = self._forward(trellis[:, rows[positions - 1]], emissions)
            changed = (scores != trellis[:, rows[positions]]).any(axis=0)
            trellis[:, rows[positions]] = scores
            positions = positions[changed & has_prev[positions + 1]] + 1

        labels = trellis.argmax(axis=0)
        for prev, curr in reversed(packed.links):
            labels[prev] = self._backward(trellis[:, prev], labels[curr])
        positions = split_points - 1
        while len(positions):
            new_labels = self._backward(
                trellis[:, rows[positions]], labels[rows[positions + 1]]
            )
            changed = new_labels != labels[rows[positions]]
            labels[rows[positions]] = new_labels
            positions = positions[changed & has_prev[positions]] - 1
        return labels[rows]

    def _forward(self, prev_scores: np.ndarray, emissions: np.ndarray) -> np.ndarray:
        scores = emissions + (prev_scores[:, None] + self.transitions[:, :, None]).max(
            axis=0
        )
        # Only relative scores matter, and normalizing preserves precision at any sequence length.
        return scores - scores[0]

    def _backward(self, scores: np.ndarray, next_labels: np.ndarray) -> np.ndarray:
        return (scores + self.transitions[:, next_labels]).argmax(axis=0)


def train_crf(
    features: np.ndarray,
    labels: np.ndarray,
    bounds: np.ndarray,
    shape: tuple[int, int],
    l2_penalty: float = 0.1,
    max_iterations: int = 60,
) -> Crf:
    """Fit a CRF by L2-regularized maximum likelihood. ``shape`` is (feature count, label count)."""
    feature_count, label_count = shape
    packed = PackedSequences(bounds)
    features, labels = features[:, packed.tokens], labels[packed.tokens]

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = Crf(*np.split(parameters, [feature_count]))
        loss, gradient = negative_log_likelihood(model, features, labels, packed)
        return (
            loss + l2_penalty * np.vdot(parameters, parameters) / 2,
            gradient + l2_penalty * parameters,
        )

    fitted = minimize(
        objective, np.zeros((feature_count + label_count, label_count)), max_iterations
    )
    return Crf(*np.split(fitted.astype(np.float32), [feature_count]))


def negative_log_likelihood(
    model: Crf, features: np.ndarray, labels: np.ndarray, packed: PackedSequences
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient with respect to the weights and transitions.

    ``features`` and ``labels`` must be in packed (time-major) order.
    """
    scores = _emission_scores(model.weights, features)
    scores -= scores.max(axis=1, keepdims=True)
    exp_emissions = np.exp(scores)
    exp_transitions = np.exp(model.transitions)

    scales = exp_emissions.sum(axis=1, keepdims=True)
    forward = exp_emissions / scales
    for prev, curr in packed.links:
        unnormalized = forward[prev] @ exp_transitions * exp_emissions[curr]
        scales[curr] = unnormalized.sum(axis=1, keepdims=True)
        forward[curr] = unnormalized / scales[curr]

    backward = np.ones_like(exp_emissions)
    expected = np.zeros_like(exp_transitions)
    observed = np.zeros_like(exp_transitions)
    for prev, curr in reversed(packed.links):
        message = exp_emissions[curr] * backward[curr] / scales[curr]
        backward[prev] = message @ exp_transitions.T
        expected += forward[prev].T @ message * exp_transitions
        np.add.at(observed, (labels[prev], labels[curr]), 1)

    errors, gold_index = forward * backward, (np.arange(len(labels)), labels)
    errors[gold_index] -= 1
    errors = np.asfortranarray(errors)
    weight_gradient = sum(
        sum_rows_by(template, errors, len(model.weights)) for template in features
    )
    loss = (
        np.log(scales).sum()
        - scores[gold_index].sum()
        - np.vdot(observed, model.transitions)
    )
    return loss, np.vstack([weight_gradient, expected - observed])


def _emission_scores(
    weights: np.ndarray, features: np.ndarray, chunk_size: int = 4096
) -> np.ndarray:
    """Compute each token's score for each label, in chunks that fit in the CPU cache."""
    scores = np.empty((features.shape[1], weights.shape[1]), weights.dtype)
    for start in range(0, len(scores), chunk_size):
        chunk = slice(start, start + chunk_size)
        weights.take(features[:, chunk], axis=0).sum(axis=0, out=scores[chunk])
    return scores
