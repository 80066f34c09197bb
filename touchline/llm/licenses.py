"""Detect license texts and notices using the Dice coefficient of their word bigrams.

A *passage* is any run of whole sentences or lines, so notices match both standalone and inside long documents.
With ``a`` bigrams in a passage, ``b`` in a template and ``c`` in both, counting duplicates, the
coefficient is ``2c / (a + b)``. It can only reach ``t`` if ``c`` and ``a`` are at least ``b * t / (2 - t)``
and ``a`` is at most ``b * (2 - t) / t``. These size bounds prune nearly all templates for a document, and
then nearly all remaining candidates for each passage, without changing the result.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, count, inline_outer, transform

from touchline.llm.batches import (
    DIGIT,
    SPACE,
    TextBuffer,
    Words,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_struct_array,
)
from touchline.llm.license_templates import TEMPLATES, LicenseTemplate

MATCHES_TYPE = "array<struct<license: string, terms: string, dice: double, start: long, end: long>>"

# British to American spellings, which licenses use interchangeably.
_SPELLING_VARIANTS = {"licenc": "licens", "authoris": "authoriz", "organis": "organiz"}

_EPSILON = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
    text_column: str = "text",
    output: str = "licenses",
) -> DataFrame:
    """Add or replace the array column ``output`` with license matches. Requires no shuffle.

    A match is a passage anywhere in the text whose ``dice`` coefficient with a template is at least ``threshold``.
    It includes the template's ``license`` and ``terms`` and a zero-based character range with an exclusive ``end``.
    Case, punctuation, layout and British spelling are ignored. Matches are sorted best first, and any that overlap
    a better match are dropped. Ties are broken by most shared bigrams, shortest passage, earliest passage and
    then template order.

    Null, empty and unmatched texts get an empty array. All rows are kept, including duplicates,
    and only the text is used. Empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return map_texts(
        documents,
        text_column,
        _TemplateMatcher(templates, threshold).scan,
        output,
        MATCHES_TYPE,
    )


def license_inventory(
    scanned: DataFrame, *group_columns: str, matches: str = "licenses"
) -> DataFrame:
    """Count documents per group and license. Documents with no matches are counted under a null license."""
    distinct_licenses = array_distinct(
        transform(matches, lambda match: match.dropFields("dice", "start", "end"))
    )
    exploded = scanned.select(*group_columns, inline_outer(distinct_licenses))
    return exploded.groupBy(*group_columns, "license", "terms").agg(
        count("*").alias("documents")
    )


class _TemplateMatcher:
    """Matches texts against templates stored as bags of bigram ids, with an inverted index from bigram to templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        self._names = [(template.license, template.terms) for template in templates]
        self._threshold = threshold
        texts = TextBuffer(
            pa.array([template.text for template in templates], pa.string())
        )
        words = _extract_normalized_words(texts, texts.kinds())
        self._sizes = np.diff(words.offsets) - 1
        if not len(templates) or self._sizes.min() < 1:
            raise ValueError("give at least one template, each of at least two words")
        self._least = self._sizes * threshold / (2 - threshold) - _EPSILON
        self._most = self._sizes * (2 - threshold) / threshold + _EPSILON

        self._vocabulary = words.vocabulary
        positions, pair_codes = self._word_pairs(words)
        self._pairs, bigrams = np.unique(pair_codes, return_inverse=True)
        self._bags = [
            Counter(chunk.tolist())
            for chunk in np.split(bigrams, lengths_to_offsets(self._sizes)[1:-1])
        ]
        self._postings = offsets_to_parent_indices(words.offsets)[positions][
            np.argsort(bigrams)
        ]
        self._posting_offsets = lengths_to_offsets(np.bincount(bigrams))

    def scan(self, batch: pa.Array) -> pa.Array:
        texts = TextBuffer(batch)
        char_classes = texts.kinds()
        words = _extract_normalized_words(texts, char_classes)
        positions, pair_codes = self._word_pairs(words)
        is_known = np.isin(pair_codes, self._pairs)
        positions = positions[is_known]
        bigrams = np.searchsorted(self._pairs, pair_codes[is_known])
        hit_offsets = np.searchsorted(positions, words.offsets)
        is_candidate = (
            self._most_shared(
                offsets_to_parent_indices(hit_offsets), bigrams, len(batch)
            )
            >= self._least
        )

        sentence_offsets = _find_sentence_offsets(texts, char_classes, words)
        matches = [[] for _ in range(len(batch))]
        for text_index in np.flatnonzero(is_candidate.any(axis=1)):
            hits = slice(hit_offsets[text_index], hit_offsets[text_index + 1])
            passages = self._passages(
                positions[hits],
                bigrams[hits],
                sentence_offsets,
                np.flatnonzero(is_candidate[text_index]),
            )
            matches[text_index] = _select_non_overlapping(passages)
        return self._described(matches, texts, words)

    def _word_pairs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and integer code of each bigram whose words are both in the template vocabulary."""
        codes = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[words.codes]
        )
        positions = np.flatnonzero(
            (codes[:-1] >= 0)
            & (codes[1:] >= 0)
            & (np.diff(offsets_to_parent_indices(words.offsets)) == 0)
        )
        return (
            positions,
            codes[positions] * len(self._vocabulary) + codes[positions + 1],
        )

    def _most_shared(
        self, text_indices: np.ndarray, bigrams: np.ndarray, num_texts: int
    ) -> np.ndarray:
        """For each text and template, count the template's bigrams that occur anywhere in the text."""
        text_indices, bigrams = np.divmod(
            np.unique(text_indices * len(self._pairs) + bigrams), len(self._pairs)
        )
        posting_lengths = np.diff(self._posting_offsets)[bigrams]
        template_ids = self._postings[
            concat_ranges(self._posting_offsets[bigrams], posting_lengths)
        ]
        flat_indices = (
            np.repeat(text_indices, posting_lengths) * len(self._bags) + template_ids
        )
        return np.bincount(flat_indices, minlength=num_texts * len(self._bags)).reshape(
            num_texts, len(self._bags)
        )

    def _passages(
        self,
        positions: np.ndarray,
        bigrams: np.ndarray,
        sentence_offsets: np.ndarray,
        candidates: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield (dice, shared bigram count, start word, end word, template id) for each match in one text.

        Only passages with a candidate's bigram in their first and last sentence are scored; others score lower.
        """
        in_candidates = np.isin(
            bigrams,
            [
                bigram
                for template_id in candidates
                for bigram in self._bags[template_id]
            ],
        )
        positions = positions[in_candidates]
        bigrams = bigrams[in_candidates]
        starts = np.unique(
            sentence_offsets[np.searchsorted(sentence_offsets, positions, "right") - 1]
        )
        ends = np.unique(
            sentence_offsets[np.searchsorted(sentence_offsets, positions + 1, "right")]
        )
        min_sizes = self._least[candidates]
        max_sizes = self._most[candidates]
        lower_bounds, upper_bounds = np.searchsorted(
            ends, [starts + 1 + min_sizes.min(), starts + 2 + max_sizes.max()]
        ).tolist()
        for start, first_hit, low, high in zip(
            starts.tolist(),
            np.searchsorted(positions, starts),
            lower_bounds,
            upper_bounds,
        ):
            for end in ends[low:high].tolist():
                size = end - start - 1
                hits = bigrams[first_hit : positions.searchsorted(end - 1)]
                bigram_counts = Counter(hits.tolist())
                for template_id in candidates[
                    (min_sizes <= len(hits)) & (size <= max_sizes)
                ].tolist():
                    shared_count = (bigram_counts & self._bags[template_id]).total()
                    dice = 2 * shared_count / (size + self._sizes[template_id])
                    if dice >= self._threshold:
                        yield dice, shared_count, start, end, template_id

    def _described(
        self, matches: list[list[tuple]], texts: TextBuffer, words: Words
    ) -> pa.Array:
        offsets = lengths_to_offsets([len(text_matches) for text_matches in matches])
        flat_matches = np.array(
            [match for text_matches in matches for match in text_matches]
        ).reshape(-1, 5)
        start_words, end_words, template_ids = flat_matches[:, 2:].T.astype(np.int64)
        licenses, terms = (
            pa.array(values).take(template_ids) for values in zip(*self._names)
        )
        start = texts.characters_before(
            words.starts[start_words], offsets_to_parent_indices(offsets)
        )
        end = texts.characters_before(
            words.ends[end_words - 1], offsets_to_parent_indices(offsets)
        )
        return to_list_array(
            to_struct_array(
                license=licenses,
                terms=terms,
                dice=flat_matches[:, 0],
                start=start,
                end=end,
            ),
            offsets,
        )


def _extract_normalized_words(texts: TextBuffer, char_classes: np.ndarray) -> Words:
    words = texts.words(char_classes <= DIGIT)
    normalized = pc.utf8_lower(words.vocabulary)
    for variant, canonical in _SPELLING_VARIANTS.items():
        normalized = pc.replace_substring(normalized, variant, canonical)
    return words.respelled(normalized)


def _find_sentence_offsets(
    texts: TextBuffer, char_classes: np.ndarray, words: Words
) -> np.ndarray:
    """Return sentence boundaries as word offsets. Sentences end at a newline, or at . ! or ? before whitespace."""
    data = texts.data
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    boundaries = np.flatnonzero(
        (data == ord("\n")) | (np.roll(is_terminator, 1) & (char_classes == SPACE))
    )
    return np.union1d([0], np.searchsorted(words.starts, boundaries))


def _select_non_overlapping(passages: Iterator[tuple]) -> list[tuple]:
    """Greedily select passages from best to worst, skipping any that overlap one already selected."""

    def sort_key(passage: tuple) -> tuple:
        dice, shared_count, start, end, template_id = passage
        return -dice, -shared_count, end - start, start, template_id

    selected, covered_indices = [], set()
    for passage in sorted(passages, key=sort_key):
        word_indices = range(*passage[2:4])
        if covered_indices.isdisjoint(word_indices):
            covered_indices.update(word_indices)
            selected.append(passage)
    return selected
