"""Score document quality as the expected fraction of the text that is in good lines.

A linear-chain conditional random field (CRF) labels each line good or bad, using surface features of the line
and its two neighbours. Only documents are labelled, so line labels are latent variables during training:
a labelling is penalized by the number and length of the lines that disagree with the
document label. This allows a short, clean footer on a low-quality page to be labelled good.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.llm import batches
from touchline.llm.batches import (
    TextBuffer,
    dictionary_encode_strings,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_struct_array,
)
from touchline.llm.crf import PackedSequences, fit_crf
from touchline.llm.training import SampleLimits, fit_on_sample

QUALITY_TYPE = "struct<score: double, lines: array<double>>"

_BAD, _GOOD = 0, 1

# Log-likelihood penalty for a labelling in which every line disagrees with the document label.
_LABEL_MISMATCH_PENALTY = 12.0

# Documents concatenated per training sequence, so that the CRF sees transitions between good and bad lines.
_DOCUMENTS_PER_SEQUENCE = 3

# Combined with regularization, this makes the CRF rely on a neighbour only when the line itself is uninformative.
_NEIGHBOUR_SCALE = 0.3


class QualityModel(NamedTuple):
    """CRF feature and transition weights for the bad and good line labels."""

    weights: np.ndarray
    transitions: np.ndarray


class _LineFeatures(NamedTuple):
    shapes: np.ndarray
    shares: np.ndarray
    counts: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    sample: SampleLimits = SampleLimits(),
    penalty: float = 0.3,
    tolerance: float = 1e-3,
) -> QualityModel:
    """Fit the model on a ``sample`` of the documents whose ``label`` in ``labels`` is 1 (good) or 0 (bad).

    Null labels and labels with no matching document are ignored. If there are no labels, all lines score 0.5.
    """
    labels = labels.select(id_column, col(label).cast("boolean"))
    fit = partial(_fit, label, penalty, tolerance)
    return QualityModel(
        *fit_on_sample(fit, documents, labels, label, sample, id_column, text_column)
    )


def _fit(
    label: str, penalty: float, tolerance: float, texts: pa.Array, labels: pa.Table
) -> tuple:
    lines = _LineFeatures(
        *map(
            np.concatenate,
            zip(*map(_extract_line_features, batches.slice_texts(texts))),
        )
    )
    is_good = np.repeat(labels[label].to_numpy(), lines.counts)
    evidence = np.zeros((len(is_good), 2))
    # Weight lines by squared length, since short lines are often boilerplate common to good and bad pages.
    line_weights = lines.shares**2
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(lines.counts))
    line_weights = np.divide(
        line_weights,
        np.bincount(doc_indices, line_weights)[doc_indices],
        out=line_weights,
        where=line_weights > 0,
    )
    evidence[np.arange(len(is_good)), np.where(is_good, _BAD, _GOOD)] = (
        -_LABEL_MISMATCH_PENALTY * line_weights
    )

    offsets = np.append(
        lengths_to_offsets(lines.counts)[:-1:_DOCUMENTS_PER_SEQUENCE], len(is_good)
    )
    features = np.hstack(list(_iter_context_features(lines.shapes, offsets)))
    return fit_crf(
        features, np.arange(len(is_good)), offsets, evidence, penalty, tolerance
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    output: str = "quality",
) -> DataFrame:
    """Add quality scores as the struct column ``output``, replacing any column of that name. Requires no shuffle.

    ``lines`` holds the probability that each line is good, with the full text split on line feeds.
    ``score`` is their mean, weighted by each line's non-whitespace character count. Null, empty and
    whitespace-only texts score 0. All rows are preserved, including duplicates. Scores depend only on
    the text, so identical texts get the same score. Empty input gives empty output.
    """
    return map_texts(
        documents, text_column, partial(_score_batch, model), output, QUALITY_TYPE
    )


def _score_batch(model: QualityModel, batch: pa.Array) -> pa.Array:
    lines = _extract_line_features(batch)
    offsets = lengths_to_offsets(lines.counts)
    feature_blocks = zip(
        _iter_context_features(lines.shapes, offsets), np.split(model.weights, 3)
    )
    emissions = sum(features @ weights for features, weights in feature_blocks)
    p_good = (
        PackedSequences(offsets)
        .forward_backward(emissions, model.transitions)
        .marginals[:, _GOOD]
    )
    score = np.bincount(
        offsets_to_parent_indices(offsets), p_good * lines.shares, len(batch)
    )
    return to_struct_array(
        score=np.round(score, 9), lines=to_list_array(np.round(p_good, 9), offsets)
    )


def _iter_context_features(
    features: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield features for the current, previous and next lines. At a sequence boundary, a line is its own neighbour."""
    sequence_indices = offsets_to_parent_indices(offsets)
    line_indices = np.arange(len(features))
    yield features
    yield _NEIGHBOUR_SCALE * features[
        np.maximum(line_indices - 1, offsets[sequence_indices])
    ]
    yield _NEIGHBOUR_SCALE * features[
        np.minimum(line_indices + 1, offsets[sequence_indices + 1] - 1)
    ]


def _extract_line_features(batch: pa.Array) -> _LineFeatures:
    """Extract language-agnostic line features, each line's fraction of its text, and the line count per text."""
    texts = TextBuffer(batch)
    char_classes = texts.kinds()
    line_bounds = np.append(0, np.flatnonzero(texts.data == ord("\n")) + 1)
    num_lines = len(line_bounds) - 1
    offsets = np.searchsorted(line_bounds, texts.offsets)
    line_to_doc = offsets_to_parent_indices(offsets)

    line_class_keys = (
        offsets_to_parent_indices(line_bounds) * len(batches.KINDS) + char_classes
    )[texts.data & 0xC0 != 0x80]
    class_counts = np.bincount(
        line_class_keys, minlength=num_lines * len(batches.KINDS)
    ).reshape(num_lines, len(batches.KINDS))
    nonspace_counts = class_counts[:, : batches.SPACE].sum(axis=1)
    doc_nonspace_counts = np.bincount(line_to_doc, nonspace_counts)[line_to_doc]

    words = texts.words(char_classes != batches.SPACE)
    word_offsets = np.searchsorted(words.starts, line_bounds)
    word_to_line = offsets_to_parent_indices(word_offsets)
    word_counts = np.diff(word_offsets)
    line_word_keys = word_to_line * len(words.vocabulary) + words.codes
    first_char_classes = char_classes[words.starts]
    last_char_classes = char_classes[words.ends - 1]

    def compute_word_fraction(word_mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_line[word_mask], minlength=num_lines) / (
            word_counts + 1
        )

    def boundary_word_matches(
        word_mask: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        return np.append(word_mask, False)[word_indices] & (word_counts > 0)

    _, line_codes = dictionary_encode_strings(texts.data, line_bounds)
    _, unique_line_ids, line_frequencies = np.unique(
        line_to_doc * num_lines + line_codes, return_inverse=True, return_counts=True
    )
    proportions = np.column_stack(
        [
            class_counts[:, batches.UPPER : batches.SPACE]
            / (nonspace_counts[:, None] + 4),
            compute_word_fraction(np.diff(line_word_keys, prepend=-1) == 0),
            compute_word_fraction(np.diff(np.sort(line_word_keys), prepend=-1) == 0),
            compute_word_fraction(first_char_classes > batches.DIGIT),
            compute_word_fraction(first_char_classes == batches.UPPER),
            compute_word_fraction(last_char_classes == batches.SYMBOL),
            compute_word_fraction(last_char_classes == batches.PUNCTUATION),
            compute_word_fraction(
                (words.ends - words.starts <= 3) & (first_char_classes <= batches.UPPER)
            ),
        ]
    )
    features = np.column_stack(
        [
            np.ones(num_lines),
            4 * proportions,
            np.log1p(nonspace_counts) / 4,
            np.log1p(nonspace_counts / (word_counts + 1)),
            4 / np.sqrt(nonspace_counts + 4),
            8 / np.sqrt(doc_nonspace_counts + 4),
            boundary_word_matches(
                first_char_classes == batches.UPPER, word_offsets[:-1]
            ),
            boundary_word_matches(
                last_char_classes == batches.PUNCTUATION, word_offsets[1:] - 1
            ),
            (1 - 1 / line_frequencies[unique_line_ids]) * (nonspace_counts > 0),
        ]
    )
    return _LineFeatures(
        features, nonspace_counts / np.maximum(doc_nonspace_counts, 1), np.diff(offsets)
    )
