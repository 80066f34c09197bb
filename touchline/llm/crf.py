"""Batched linear-chain conditional random fields (CRFs)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from touchline.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from touchline.llm.training import Sparse, minimize


class Posterior(NamedTuple):
    """Per-item label marginals, expected transition counts, and the log partition function summed over sequences."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


class PackedSequences:
    """Sequences packed in time-major order, longest first, so one matrix product advances all of them by a step."""

    def __init__(self, offsets: np.ndarray):
        sequence_ids = offsets_to_parent_indices(offsets)
        timesteps = np.arange(len(sequence_ids)) - offsets[sequence_ids]
        step_offsets = lengths_to_offsets(np.bincount(timesteps, minlength=1))
        length_ranks = np.argsort(np.argsort(-np.diff(offsets), kind="stable"))
        self._places = step_offsets[timesteps] + length_ranks[sequence_ids]
        self._followers = np.flatnonzero(timesteps)
        self._first = slice(0, step_offsets[1])
        self._moves = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, start), (_, end) in pairwise(
                pairwise(step_offsets.tolist())
            )
        ]

    def forward_backward(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> Posterior:
        """Compute the posterior from log potentials: ``scores`` per item and label, ``transitions`` per label pair.

        Messages are normalized at every step to prevent overflow and underflow at any sequence length.
        """
        max_scores = scores.max(axis=1, keepdims=True)
        emissions = np.empty(scores.shape)
        emissions[self._places] = np.exp(scores - max_scores)
        exp_transitions = np.exp(np.maximum(transitions - transitions.max(), -200))

        forward = emissions.copy()
        normalizers = np.empty((len(emissions), 1))
        ones = np.ones((len(exp_transitions), 1))
        normalizers[self._first] = forward[self._first] @ ones
        forward[self._first] /= normalizers[self._first]
        for prev_step, step in self._moves:
            message = forward[step]
            message *= forward[prev_step] @ exp_transitions
            normalizers[step] = normalizer = message @ ones
            message /= normalizer

        backward = np.ones(emissions.shape)
        weighted_backward = emissions / normalizers
        for prev_step, step in reversed(self._moves):
            message = weighted_backward[step]
            message *= backward[step]
            backward[prev_step] = message @ exp_transitions.T

        pair_weights = (
            forward[self._places[self._followers - 1]].T
            @ weighted_backward[self._places[self._followers]]
        )
        log_partition = (
            np.log(normalizers).sum()
            + max_scores.sum()
            + transitions.max() * len(self._followers)
        )
        return Posterior(
            (forward * backward)[self._places],
            pair_weights * exp_transitions,
            log_partition,
        )


def fit_crf(
    features: np.ndarray | Sparse,
    items: np.ndarray,
    offsets: np.ndarray,
    evidence: np.ndarray,
    penalty: float,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transitions by maximizing the likelihood of ``evidence`` with an L2 ``penalty``.

    Item ``i`` uses row ``items[i]`` of ``features``. ``evidence`` is the log likelihood of each item's
    observation under each label. Hard labels use 0 for the true label and negative infinity for the
    others; soft labels use values in between.
    """
    num_labels = evidence.shape[1]
    sequences = PackedSequences(offsets)
    item_to_row = Sparse(
        items,
        np.arange(len(items)),
        np.ones(len(items)),
        (features.shape[0], len(items)),
    )

    def unpack(theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        matrix = theta.reshape(-1, num_labels)
        return matrix[:-num_labels], matrix[-num_labels:]

    def objective(theta: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(theta)
        scores = (features @ weights)[items]
        free = sequences.forward_backward(scores, transitions)
        clamped = sequences.forward_backward(scores + evidence, transitions)
        weight_gradient = features.transpose() @ (
            item_to_row @ (free.marginals - clamped.marginals)
        )
        gradient = np.vstack(
            [weight_gradient, free.transitions - clamped.transitions]
        ).ravel()
        return (
            free.log_partition - clamped.log_partition + penalty * (theta @ theta) / 2,
            gradient + penalty * theta,
        )

    return unpack(
        minimize(objective, (features.shape[1] + num_labels) * num_labels, tolerance)
    )
