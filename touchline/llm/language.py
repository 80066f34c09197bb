"""Word-level language identification with support for code-switched text.

A linear-chain conditional random field (CRF) scores each word by its affixes, character n-grams and
lexicon membership. Learned transitions use context to disambiguate words shared by several languages.
Labels are only available per document, so the CRF is trained on randomly concatenated document
fragments. This produces code-switched sequences in which every word's language is known.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm.batches import (
    MARK,
    UPPER,
    TextBuffer,
    Words,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_struct_array,
)
from touchline.llm.crf import PackedSequences, fit_crf
from touchline.llm.training import SampleLimits, Sparse, fit_on_sample

UNDETERMINED = "und"

LANGUAGE_TYPE = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"

_HASH_BITS = 16
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_MEAN_FRAGMENT_WORDS = 12
_SEQUENCE_WORDS = 60


class LanguageModel(NamedTuple):
    """A fitted model: its ``languages``, a lexicon of common words for each, and the CRF parameters."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    documents: DataFrame,
    label: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
    sample: SampleLimits = SampleLimits(rows=2000, text_bytes=4 << 20),
    training_words: int = 100_000,
    lexicon_words: int = 200,
    penalty: float = 2.0,
    tolerance: float = 0.01,
) -> LanguageModel:
    """Fit a language identification model on the documents that have a ``label``.

    Each lexicon holds a language's ``lexicon_words`` most frequent words in a ``sample`` of the
    documents. The CRF is fitted on fragments of that sample totaling up to ``training_words`` words.
    If there are no labeled words, the returned model has no languages.
    """
    labels = documents.select(id_column, label)
    fit_fn = partial(
        _fit,
        label,
        training_words,
        lexicon_words,
        partial(fit_crf, penalty=penalty, tolerance=tolerance),
    )
    return LanguageModel(
        *fit_on_sample(fit_fn, documents, labels, label, sample, id_column, text_column)
    )


def _fit(
    label: str,
    training_words: int,
    lexicon_words: int,
    fit_crf_fn: Callable,
    texts: pa.Array,
    labels: pa.Table,
) -> tuple:
    words = _extract_words(TextBuffer(texts))
    if not len(words.codes):
        return [], [], np.zeros((0, 0)), np.zeros((0, 0))
    languages, text_labels = np.unique(
        labels[label].cast(pa.string()).to_numpy(), return_inverse=True
    )
    observed_labels, word_labels = np.unique(
        text_labels[offsets_to_parent_indices(words.offsets)], return_inverse=True
    )

    lexicons = []
    for language_id in range(len(observed_labels)):
        codes, counts = np.unique(
            words.codes[word_labels == language_id], return_counts=True
        )
        lexicons.append(
            words.vocabulary.take(
                codes[np.argsort(-counts, kind="stable")[:lexicon_words]]
            )
        )

    train_indices = _shuffle_fragments(words.offsets)[:training_words]
    used_codes, feature_rows = np.unique(
        words.codes[train_indices], return_inverse=True
    )
    offsets = np.append(
        np.arange(0, len(train_indices), _SEQUENCE_WORDS), len(train_indices)
    )
    log_evidence = np.where(
        word_labels[train_indices, None] == np.arange(len(observed_labels)),
        0.0,
        -np.inf,
    )
    features = _build_features(words.vocabulary.take(used_codes), lexicons)
    return (
        list(languages[observed_labels]),
        lexicons,
        *fit_crf_fn(features, feature_rows, offsets, log_evidence),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add or replace the struct column ``output`` with language predictions. Requires no shuffle.

    ``lang`` is the language with the highest expected fraction of words in the full text, with ties broken
    by model order, and ``score`` is that fraction. ``spans`` lists runs of words with the same most likely
    language as zero-based character ranges with an exclusive ``end``. The result is ``und`` with score 0
    and no spans if the text is null or has no letters, or if the model has no languages.
    All rows are kept, including duplicates, and only the text is used. Empty input gives an empty result.
    """
    return map_texts(
        documents, text_column, partial(_identify_batch, model), output, LANGUAGE_TYPE
    )


def _identify_batch(model: LanguageModel, batch: pa.Array) -> pa.Array:
    texts = TextBuffer(batch if model.languages else pa.repeat("", len(batch)))
    words = _extract_words(texts)
    text_indices = offsets_to_parent_indices(words.offsets)
    word_counts = np.diff(words.offsets)
    languages = pa.array([*model.languages, UNDETERMINED])
    marginals = np.zeros((0, 1))
    if len(text_indices):
        scores = (_build_features(words.vocabulary, model.lexicons) @ model.weights)[
            words.codes
        ]
        marginals = (
            PackedSequences(words.offsets)
            .forward_backward(scores, model.transitions)
            .marginals
        )
    expected_counts = np.column_stack(
        [np.bincount(text_indices, column, len(batch)) for column in marginals.T]
    )

    predicted_labels = marginals.argmax(axis=1)
    first_words = np.flatnonzero(
        np.diff(text_indices * len(languages) + predicted_labels, prepend=-1)
    )
    last_words = np.append(first_words, len(text_indices))[1:] - 1
    spans = to_struct_array(
        start=texts.characters_before(
            words.starts[first_words], text_indices[first_words]
        ),
        end=texts.characters_before(words.ends[last_words], text_indices[last_words]),
        lang=languages.take(predicted_labels[first_words]),
    )
    return to_struct_array(
        lang=languages.take(
            np.where(
                word_counts > 0, expected_counts.argmax(axis=1), len(model.languages)
            )
        ),
        score=np.round(expected_counts.max(axis=1) / np.maximum(word_counts, 1), 9),
        spans=to_list_array(spans, np.searchsorted(first_words, words.offsets)),
    )


def _extract_words(texts: TextBuffer) -> Words:
    """Tokenize into lowercased runs of letters and combining marks, dropping runs that contain no letter."""
    char_classes = texts.kinds()
    words = texts.words(char_classes <= MARK)
    has_letter = np.minimum.reduceat(char_classes, words.starts) <= UPPER
    filtered_columns = (
        column[has_letter] for column in (words.codes, words.starts, words.ends)
    )
    return Words(
        words.vocabulary,
        *filtered_columns,
        lengths_to_offsets(has_letter)[words.offsets],
    ).lowered()


def _build_features(vocabulary: pa.Array, lexicons: list[pa.Array]) -> Sparse:
    """Build one sparse feature row per word: hashed n-grams, prefixes and suffixes, plus one column per lexicon."""
    offsets = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy())
    code_points = np.frombuffer(
        "".join(vocabulary.to_pylist()).encode("utf-32-le"), np.uint32
    )
    word_indices = offsets_to_parent_indices(offsets)
    remaining_chars = offsets[word_indices + 1] - np.arange(len(code_points))
    multiplier = np.uint32(0x9E3779B1)

    rows = []
    columns = []
    hashes = np.zeros(len(code_points), np.uint32)
    for length in range(1, _MAX_AFFIX_LENGTH + 1):
        hashes = (
            (hashes ^ (hashes >> 15)) + np.roll(code_points, 1 - length)
        ) * multiplier
        is_long_enough = np.diff(offsets) >= length
        starts_by_type = [
            offsets[:-1][is_long_enough],
            offsets[1:][is_long_enough] - length,
        ]
        if length <= _MAX_NGRAM_LENGTH:
            starts_by_type.append(np.flatnonzero(remaining_chars >= length))
        for feature_type, starts in enumerate(starts_by_type):
            rows.append(word_indices[starts])
            columns.append(
                (hashes[starts] + np.uint32(feature_type)) * multiplier
                >> (32 - _HASH_BITS)
            )
    for language_id, lexicon in enumerate(lexicons):
        rows.append(np.flatnonzero(pc.is_in(vocabulary, lexicon)))
        columns.append(np.full(len(rows[-1]), (1 << _HASH_BITS) + language_id))
    rows = np.concatenate(rows)
    columns = np.concatenate(columns, dtype=np.int64)
    return Sparse(
        rows,
        columns,
        np.broadcast_to(1.0, len(rows)),
        (len(vocabulary), (1 << _HASH_BITS) + len(lexicons)),
    )


def _shuffle_fragments(offsets: np.ndarray) -> np.ndarray:
    """Return all word indices as shuffled fragments, none of which crosses a text boundary."""
    rng = np.random.default_rng(0)
    boundaries = np.union1d(
        offsets, np.flatnonzero(rng.random(offsets[-1]) < 1 / _MEAN_FRAGMENT_WORDS)
    )
    order = rng.permutation(len(boundaries) - 1)
    return concat_ranges(boundaries[order], np.diff(boundaries)[order])
