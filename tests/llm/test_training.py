import itertools

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, create_labels_df
from touchline.llm.crf import PackedSequences
from touchline.llm.training import SampleLimits, fit_on_sample, minimize


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 8, 9, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    log_partition = 0
    for start, end in itertools.pairwise(offsets):
        positions = np.arange(start, end)
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=len(positions))
        ]
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        log_partition += np.log(weights.sum())
        for path, prob in zip(paths, weights / weights.sum()):
            marginals[positions, path] += prob
            np.add.at(transition_counts, (path[:-1], path[1:]), prob)

    posterior = PackedSequences(offsets).forward_backward(scores, transitions)
    assert np.allclose(posterior.marginals, marginals) and np.allclose(
        posterior.transitions, transition_counts
    )
    assert posterior.log_partition == pytest.approx(log_partition)


def test_forward_backward_is_numerically_stable_on_long_sequence_with_extreme_scores():
    scores = np.random.default_rng(0).normal(size=(5000, 2)) * 1000
    posterior = PackedSequences(np.array([0, 5000])).forward_backward(
        scores, np.eye(2) * 50
    )
    assert np.allclose(posterior.marginals.sum(axis=1), 1)


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1, 30, 1000])
    optimum = np.array([3, -2, 0.5])
    solution = minimize(
        lambda x: (curvature @ (x - optimum) ** 2, 2 * curvature * (x - optimum)),
        3,
        1e-6,
    )
    assert np.allclose(solution, optimum, atol=1e-4)


def test_sample_respects_limits_and_retains_minority_class_regardless_of_partitioning(
    spark,
):
    rows = [(doc_id, "w" * (5000 if doc_id == 50 else 10)) for doc_id in range(400)]
    labels_df = create_labels_df(
        spark,
        [(doc_id, int(doc_id % 50 == 0)) for doc_id in range(400)]
        + [(None, 1), (3, None)],
        "toxic",
    )

    def sample_labels(num_partitions):
        documents_df = create_documents_df(spark, rows, num_partitions)
        return fit_on_sample(
            lambda *sample: sample,
            documents_df,
            labels_df,
            "toxic",
            SampleLimits(40, 1000),
            "doc_id",
            "text",
        )[1]

    baseline = sample_labels(1)
    repartitioned = sample_labels(5)
    assert baseline == repartitioned and 30 < len(baseline) < 40
    assert sum(baseline["toxic"].to_pylist()) == 7
