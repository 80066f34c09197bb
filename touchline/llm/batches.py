"""Flat-array utilities for vectorized character and word processing over batches of text.

Nested lists use the Arrow layout: a contiguous values array plus ``offsets``, where list
``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Intermediate arrays use roughly 20x the memory of the text slice being processed.
SLICE_BYTES = 1 << 20

# Both the JVM and the Python worker buffer several batches outside Spark-managed memory.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Character classes. Letters in caseless scripts are classified as lowercase.
LOWER, UPPER, MARK, DIGIT, PUNCTUATION, SYMBOL, SPACE = KINDS = range(7)

_PROSE_PUNCTUATION = ".,;:?'\"()-’‘“”«»„–—…¿。、，"


def map_texts(
    rows: DataFrame,
    text: str,
    func: Callable[[pa.Array], pa.Array],
    output: str,
    output_type: str,
) -> DataFrame:
    """Apply ``func`` to slices of the ``text`` column and store its results, one per text, in ``output``.

    Nulls are passed as empty strings and invalid UTF-8 bytes as replacement characters. Texts are sorted by
    length before slicing, so algorithms that process a slice in lockstep do not hit a straggler in every slice.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        lengths = pc.binary_length(texts).to_numpy()
        order = np.argsort(lengths)
        results = [
            func(texts.take(indices))
            for indices in slice_by_weight(order, lengths[order], SLICE_BYTES)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results).take(np.argsort(order))

    limit_arrow_batch_size(rows.sparkSession)
    return rows.withColumn(
        output, arrow_udf(process_batch, output_type)(sanitize_text(text))
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``BATCH_BYTES`` unless a limit is already configured.

    Spark reads this setting at execution time, so it cannot be restored when an operator returns.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Split ``texts`` into contiguous slices of about ``SLICE_BYTES``, exceeding it by at most one text."""
    return slice_by_weight(texts, pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def slice_by_weight(
    rows: pa.Array | pa.RecordBatch | np.ndarray, weights: np.ndarray, limit: int
) -> Iterator:
    """Split ``rows`` into contiguous slices whose total weight, excluding the last row, is below ``limit``."""
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // limit)) + 1),
        len(rows),
    ]
    return (rows[start:end] for start, end in pairwise(boundaries))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each list."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_struct_array(**fields) -> pa.Array:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_list_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric Arrow list array."""
    return array.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(array).to_numpy()
    )


def flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_strings(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the strings defined by ``data`` and ``offsets``, returning the dictionary and indices."""
    strings = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


class Words(NamedTuple):
    """Tokenized texts: word ``codes`` indexing into ``vocabulary``, word byte ranges, and per-text ``offsets``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def respelled(self, replacements: pa.Array) -> "Words":
        """Return a copy with each vocabulary entry mapped to its replacement, merging any duplicates."""
        encoded = replacements.dictionary_encode()
        return self._replace(
            vocabulary=encoded.dictionary, codes=encoded.indices.to_numpy()[self.codes]
        )

    def lowered(self) -> "Words":
        """Return a copy with all words lowercased."""
        return self.respelled(pc.utf8_lower(self.vocabulary))


class TextBuffer:
    """Concatenated UTF-8 texts, each newline-terminated so that no word or line spans two texts."""

    def __init__(self, texts: pa.Array):
        empty = pa.scalar("", texts.type)
        newline = pa.scalar("\n", texts.type)
        self.data, self.offsets = flatten_binary_array(
            pc.binary_join_element_wise(texts, empty, newline)
        )

    def kinds(self) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        ascii_classes = bytes(
            _classify_character(chr(byte)) for byte in range(128)
        ).ljust(256)
        classes = np.frombuffer(bytearray(self.data).translate(ascii_classes), np.uint8)
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        unique_points, inverse = np.unique(code_points, return_inverse=True)
        non_ascii_classes = np.array(
            [_classify_character(chr(point)) for point in unique_points], np.uint8
        )[inverse]
        classes[non_ascii] = non_ascii_classes[
            np.cumsum(self.data[non_ascii] >= 0xC0) - 1
        ]
        return classes

    def words(self, word_mask: np.ndarray) -> Words:
        """Tokenize into runs of bytes where ``word_mask`` is true. The mask must be false for newlines."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        vocabulary, codes = dictionary_encode_strings(
            self.data[word_mask], lengths_to_offsets(ends - starts)
        )
        return Words(
            vocabulary, codes, starts, ends, np.searchsorted(starts, self.offsets)
        )

    def characters_before(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to character offsets within the texts at ``text_indices``."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[text_indices]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] == "L":
        return UPPER if category in ("Lu", "Lt") else LOWER
    if character.isspace():
        return SPACE
    if character in _PROSE_PUNCTUATION:
        return PUNCTUATION
    return {"M": MARK, "N": DIGIT}.get(category[0], SYMBOL)
