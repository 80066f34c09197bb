"""Toxicity scoring with a classifier chain: one linear model per category, using earlier predictions as features.

A classifier trained on the true labels or in-sample probabilities of earlier categories would rely on them
more than is justified at inference time. Each classifier is therefore trained on out-of-fold probabilities.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.llm.batches import (
    DIGIT,
    TextBuffer,
    Words,
    map_texts,
    offsets_to_parent_indices,
    to_struct_array,
    slice_texts,
)
from touchline.llm.shingles import shingle_sets
from touchline.llm.training import SampleLimits, Sparse, fit_on_sample, minimize

# Keywords that identify the type of abuse in an English text already known to be toxic.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

# Word prefixes of these lengths are also counted as terms, so inflections and compounds share features.
_STEM_LENGTHS = (5, 7)

# Minimum likelihood-ratio statistic for a term to be selected (a p-value of about 0.001).
_SIGNIFICANCE_THRESHOLD = 10.8

# Smoothing added to each text's word count, so that a single word cannot dominate a very short text.
_PRIOR_WORDS = 50

# Near-duplicates in the training sample are detected with a bottom-k sketch of this many shingle hashes.
_SKETCH_SHINGLES = 32
_SHINGLE_WORDS = 5


class _BagOfWords(NamedTuple):
    """Per-text term ``counts`` and ``features``, the square roots of the length-normalized counts."""

    counts: Sparse
    features: Sparse


class CategoryClassifier(NamedTuple):
    """Logistic regression model for one category, over term features and the earlier categories' probabilities."""

    term_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def predict(self, features: Sparse, earlier: np.ndarray) -> np.ndarray:
        return _sigmoid(
            features @ self.term_weights + earlier @ self.earlier_weights + self.bias
        )


class ToxicityModel(NamedTuple):
    """The ``terms`` with nonzero weight, and one classifier per category in chain order."""

    terms: pa.Array
    links: dict[str, CategoryClassifier]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    category_keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample: SampleLimits = SampleLimits(),
    num_folds: int = 4,
    penalty: float = 0.03,
    tolerance: float = 1e-4,
) -> ToxicityModel:
    """Fit a classifier chain on a ``sample`` of the documents that have binary ``labels`` for ``categories``.

    The last of the ``categories`` is the overall toxicity label. ``category_keywords`` prepends unlabelled
    categories to the chain: a toxic document is a positive example if it contains one of the category's keywords.
    Rows missing the overall label are ignored; any other null label excludes the row from that category only.
    Class weights are balanced, so a category's probabilities do not depend on its prevalence. A category with no
    positive examples always has probability 0. Exact and near-duplicates with the same labels are deduplicated;
    otherwise every word of a frequently repeated toxic text would appear predictive of toxicity.
    """
    labels = labels.select(
        id_column, *(col(name).cast("double") for name in categories)
    )
    fit = partial(
        _fit_classifier_chain,
        categories,
        category_keywords,
        num_folds,
        partial(_fit_category_classifier, penalty=penalty, tolerance=tolerance),
    )
    terms, classifiers = fit_on_sample(
        fit, documents, labels, categories[-1], sample, id_column, text_column
    )
    return ToxicityModel(
        terms,
        {name: CategoryClassifier(*params) for name, params in classifiers.items()},
    )


def _fit_classifier_chain(
    categories: Sequence[str],
    category_keywords: Mapping,
    num_folds: int,
    fit_classifier: Callable,
    texts: pa.Array,
    labels: pa.Table,
) -> tuple:
    is_new = _is_new_example(texts, labels.select(list(categories)))
    texts, true_labels = texts.filter(is_new), {
        name: labels[name].to_numpy()[is_new] for name in categories
    }
    is_toxic = true_labels[categories[-1]]
    weak_labels = {
        name: is_toxic * _contains_any_word(texts, words)
        for name, words in category_keywords.items()
        if name not in true_labels
    }

    terms = _recurring_terms(
        texts.filter(np.any([targets == 1 for targets in true_labels.values()], axis=0))
    )
    bag_of_words = _bags(texts, terms)
    # Assign duplicate texts to the same fold to prevent label leakage.
    fold_ids = np.array(
        [xxhash.xxh32_intdigest(text.as_py().encode()) % num_folds for text in texts]
    )

    classifiers = {}
    earlier = np.zeros((len(texts), 0))
    for name, targets in (weak_labels | true_labels).items():
        fit = partial(fit_classifier, bag_of_words, earlier, targets == 1)
        has_label = ~np.isnan(targets)
        classifiers[name] = fit(has_label)
        if name != categories[-1]:
            out_of_fold = np.zeros(len(texts))
            for fold in range(num_folds):
                held_out = fold_ids == fold
                out_of_fold[held_out] = fit(has_label & ~held_out).predict(
                    bag_of_words.features, earlier
                )[held_out]
            earlier = np.column_stack([earlier, out_of_fold])

    has_weight = np.any(
        [classifier.term_weights != 0 for classifier in classifiers.values()], axis=0
    )
    return terms.filter(has_weight), {
        name: (weights[has_weight], *rest)
        for name, (weights, *rest) in classifiers.items()
    }


def _is_new_example(texts: pa.Array, labels: pa.Table) -> np.ndarray:
    """Flag non-duplicate texts: those sharing at most half of their sketch with earlier texts with the same labels."""
    sets = (
        shingle_sets(_SHINGLE_WORDS, 1, chunk).field("tokens")
        for chunk in slice_texts(texts)
        if len(chunk)
    )
    sketches = (
        sketch
        for tokens in sets
        for sketch in pc.list_slice(tokens, 0, _SKETCH_SHINGLES).to_pylist()
    )
    seen, is_new = defaultdict(set), []
    for sketch, row_labels in zip(sketches, zip(*labels.to_pydict().values())):
        is_new.append(2 * len(seen[row_labels].intersection(sketch)) <= len(sketch))
        seen[row_labels].update(sketch)
    return np.array(is_new, bool)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add toxicity scores as the struct column ``output``, replacing any column of that name. Requires no shuffle.

    The struct has one probability per category, computed from the full text. Null texts and texts with no words
    score 0 in every category. All rows are kept, including duplicates. Scores depend only on the text, so identical
    texts score the same. An empty input produces an empty result.
    """
    fields = ", ".join(f"`{name}`: double" for name in model.links)
    return map_texts(
        documents, text_column, partial(_score, model), output, f"struct<{fields}>"
    )


def _score(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    features = _bags(texts, model.terms).features
    earlier = np.zeros((len(texts), 0))
    for classifier in model.links.values():
        earlier = np.column_stack([earlier, classifier.predict(features, earlier)])
    has_words = np.asarray(pc.match_substring_regex(texts, r"[\pL\pM\pN]"))
    return to_struct_array(**dict(zip(model.links, np.round(earlier.T * has_words, 9))))


def _extract_terms(texts: pa.Array) -> tuple[Words, list[pa.Array]]:
    """Return the texts' words and their vocabulary in full and stemmed forms. Words too short to stem give nulls."""
    texts = TextBuffer(texts)
    words = texts.words(texts.kinds() <= DIGIT).lowered()
    forms = [words.vocabulary]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_rpad(
            pc.utf8_slice_codeunits(words.vocabulary, 0, length), length + 1, "*"
        )
        forms.append(
            pc.if_else(
                pc.greater_equal(pc.utf8_length(words.vocabulary), length), stems, None
            )
        )
    return words, forms


def _recurring_terms(texts: pa.Array) -> pa.Array:
    """Return the terms with a document frequency of at least 2."""
    terms = pc.unique(
        pa.chunked_array(
            [form for chunk in slice_texts(texts) for form in _extract_terms(chunk)[1]]
        )
    ).drop_null()
    return terms.filter(
        np.bincount(_bags(texts, terms).counts.columns, minlength=len(terms)) >= 2
    )


def _contains_any_word(texts: pa.Array, words: Sequence[str]) -> np.ndarray:
    pattern = "|".join(rf"\Q{word}\E" for word in words)
    return np.asarray(
        pc.match_substring_regex(texts, rf"(^|\PL)({pattern})(\PL|$)", ignore_case=True)
    )


def _bags(texts: pa.Array, terms: pa.Array) -> _BagOfWords:
    entries, row_offset = [], 0
    for chunk in slice_texts(texts):
        words, forms = _extract_terms(chunk)
        text_indices = offsets_to_parent_indices(words.offsets)
        lengths = np.diff(words.offsets) + _PRIOR_WORDS
        for form in forms:
            columns = pc.index_in(form, terms).fill_null(-1).to_numpy()[words.codes]
            flat_indices, counts = np.unique(
                (text_indices * len(terms) + columns)[columns >= 0], return_counts=True
            )
            rows, columns = np.divmod(flat_indices, max(len(terms), 1))
            entries.append(
                (
                    *np.int32([rows + row_offset, columns, counts]),
                    np.float32(np.sqrt(counts / lengths[rows])),
                )
            )
        row_offset += len(chunk)
    rows, columns, *values = map(np.concatenate, zip(*entries))
    return _BagOfWords(
        *(Sparse(rows, columns, value, (len(texts), len(terms))) for value in values)
    )


def _fit_category_classifier(
    bag_of_words: _BagOfWords,
    earlier: np.ndarray,
    is_positive: np.ndarray,
    train_mask: np.ndarray,
    penalty: float,
    tolerance: float,
) -> CategoryClassifier:
    """Fit L2-regularized logistic regression on the ``train_mask`` rows, scaling each term by its log-count ratio."""
    positive_mask = train_mask & is_positive
    negative_mask = train_mask & ~is_positive
    rows, columns, values, (num_texts, num_terms) = bag_of_words.features
    if not positive_mask.any():
        return CategoryClassifier(
            np.zeros(num_terms), np.zeros(earlier.shape[1]), -np.inf
        )
    log_ratios = _term_log_ratios(bag_of_words.counts, positive_mask, negative_mask)
    entry_indices = np.flatnonzero((log_ratios > 0)[columns])
    selected_terms, remapped_columns = np.unique(
        columns[entry_indices], return_inverse=True
    )
    scaled_features = Sparse(
        rows[entry_indices],
        remapped_columns,
        values[entry_indices] * log_ratios[columns[entry_indices]],
        (num_texts, len(selected_terms)),
    )
    dense_features = np.column_stack([earlier, np.ones(num_texts)])
    sample_weights = (
        negative_mask
        + positive_mask * max(negative_mask.sum(), 1) / positive_mask.sum()
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            scaled_features @ weights[: len(selected_terms)]
            + dense_features @ weights[len(selected_terms) :]
        )
        loss = np.logaddexp(0, np.where(is_positive, -logits, logits)) @ sample_weights
        errors = (_sigmoid(logits) - is_positive) * sample_weights
        gradient = np.concatenate(
            [scaled_features.transpose() @ errors, errors @ dense_features]
        )
        return loss + penalty * (weights @ weights) / 2, gradient + penalty * weights

    weights = minimize(
        objective, len(selected_terms) + dense_features.shape[1], tolerance
    )
    return CategoryClassifier(
        np.bincount(selected_terms, weights[: len(selected_terms)], num_terms)
        * log_ratios,
        weights[len(selected_terms) : -1],
        weights[-1],
    )


def _term_log_ratios(
    counts: Sparse, positive_mask: np.ndarray, negative_mask: np.ndarray
) -> np.ndarray:
    """Return each term's log-count ratio, or 0 unless it is significantly more frequent in positive texts.

    Term frequencies are scaled sublinearly, because repeats within one text are not independent evidence.
    """
    num_terms = counts.shape[1]
    class_masks = [row_mask[counts.rows] for row_mask in (positive_mask, negative_mask)]
    observed = np.array(
        [
            np.bincount(
                counts.columns[mask], 1 + np.log(counts.values[mask]), num_terms
            )
            for mask in class_masks
        ]
    )
    class_proportions = (observed.sum(axis=1, keepdims=True) + 1) / (observed.sum() + 2)
    g_statistic = 2 * (
        observed
        * np.log(
            np.maximum(observed, 1)
            / (class_proportions * np.maximum(observed.sum(axis=0), 1))
        )
    ).sum(axis=0)
    meets_min_doc_freq = (
        np.bincount(counts.columns[class_masks[0]], minlength=num_terms) >= 2
    )
    log_rates = np.log((observed + class_proportions) / class_proportions)
    return (
        np.maximum(log_rates[0] - log_rates[1], 0)
        * (g_statistic >= _SIGNIFICANCE_THRESHOLD)
        * meets_min_doc_freq
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
