"""Word shingling and prefix-filter signatures. Similar shingle sets are guaranteed to share a signature."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from touchline.llm.batches import (
    TextBuffer,
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_struct_array,
)

SET_TYPE = "struct<size: long, digest: binary, tokens: array<long>>"


def shingle_sets(width: int, share: float, batch: pa.Array) -> pa.Array:
    """Return each text's distinct shingle count, shingle set digest (null for an empty set) and ``tokens``.

    A token is a shingle's 64-bit hash. Only tokens in the lowest ``share`` of the hash range are returned.
    """
    texts = TextBuffer(pc.ascii_lower(batch))
    words = texts.words(
        (texts.data != 0x20) & ((texts.data < 0x09) | (texts.data > 0x0D))
    )
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that shingles never span two texts and a short text still yields one full shingle.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], width - 1), 0
    )
    hashes = np.zeros(len(padded), np.uint64)
    for shift in range(width):
        hashes = _mix_bits(hashes + np.roll(padded, -shift))

    sizes, digests, sampled_tokens = [], [], []
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    for text_idx, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        padded_start = start + text_idx * (width - 1)
        num_shingles = max(end - start - width + 1, min(end - start, 1))
        tokens = np.sort(hashes[padded_start : padded_start + num_shingles])
        tokens = np.append(tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]])
        sizes.append(len(tokens))
        digests.append(xxhash.xxh3_128_digest(tokens) if num_shingles else None)
        sampled_tokens.append(tokens[: tokens.searchsorted(max_hash, "right")])
    return to_struct_array(
        size=pa.array(sizes, pa.int64()),
        digest=pa.array(digests, pa.binary()),
        tokens=to_list_array(
            np.concatenate(sampled_tokens).view(np.int64),
            lengths_to_offsets(list(map(len, sampled_tokens))),
        ),
    )


def prefix_signatures(
    threshold: Fraction, class_limits: tuple[int, ...], sets: pa.RecordBatch
) -> pa.RecordBatch:
    """Build prefix-filter postings from each set's shared ``tokens`` and their ``frequencies``.

    Tokens must be in global order, rarest first. A token whose frequency exceeds ``k - 1`` of the ``class_limits``
    belongs to class ``k``, and is indexed only in combinations of ``k`` tokens from the same hash bucket of that
    class. When a set is scanned in order, the first ``k - 1`` tokens of each bucket add no *coverage* and each
    later token adds one: unless it completes a combination that the other set also has, one more token is missing
    from the other set. The prefix is therefore extended until its coverage exceeds the number of tokens a similar
    set can be missing (Wang, Xiao et al., "Local Similarity Search for Unstructured Text", 2016). Tokens unique
    to a set add coverage without appearing in ``tokens``.

    A posting's ``reach`` is the size of the largest matching set for which it can be the first shared signature.
    """
    sizes = sets["size"].to_numpy()
    tokens, offsets = flatten_list_array(sets["tokens"])
    classes = 1 + np.searchsorted(
        class_limits, flatten_list_array(sets["frequencies"])[0]
    )
    numerator = threshold.numerator
    denominator = threshold.denominator

    # A pair is matched using the larger set's bucket count, so scan each set once per possible bucket count.
    min_bits = _bucket_bits(sizes, threshold, len(class_limits))
    scans_per_set = (
        _bucket_bits(sizes * denominator // numerator, threshold, len(class_limits))
        - min_bits
        + 1
    )
    set_by_scan = np.repeat(np.arange(len(sizes)), scans_per_set)
    lengths = np.repeat(np.diff(offsets), scans_per_set)
    scan_offsets = lengths_to_offsets(lengths)
    token_indices = concat_ranges(offsets[set_by_scan], lengths)
    scan_indices = offsets_to_parent_indices(scan_offsets)
    set_indices = set_by_scan[scan_indices]
    bits = concat_ranges(min_bits, scans_per_set)[scan_indices]
    tokens = tokens[token_indices]
    arity = np.where(bits < 0, 1, classes[token_indices])
    buckets = np.where(arity > 1, tokens & ((1 << np.maximum(bits, 0)) - 1), 0)

    bucket_order = np.lexsort((buckets, arity, scan_indices))
    is_bucket_start = np.any(
        [
            np.diff(key[bucket_order], prepend=-1) != 0
            for key in (scan_indices, arity, buckets)
        ],
        axis=0,
    )
    bucket_starts = np.maximum.accumulate(
        np.where(is_bucket_start, np.arange(len(bucket_order)), 0)
    )
    adds_coverage = np.empty(len(bucket_order), bool)
    adds_coverage[bucket_order] = (
        np.arange(len(bucket_order)) - bucket_starts >= arity[bucket_order] - 1
    )
    coverage = lengths_to_offsets(adds_coverage)
    max_overlap = lengths[scan_indices] - (
        coverage[:-1] - coverage[scan_offsets[scan_indices]]
    )
    in_prefix = max_overlap * denominator >= sizes[set_indices] * numerator

    # Build each combination backwards from its last token, adding one earlier token from the same bucket per step.
    cursors = np.flatnonzero((adds_coverage & in_prefix)[bucket_order])
    end_indices = bucket_order[cursors]
    signatures = tokens[bucket_order[cursors]]
    combinations = []
    for length in range(1, len(class_limits) + 2):
        is_complete = arity[end_indices] == length
        combinations.append((end_indices[is_complete], signatures[is_complete]))
        num_extensions = np.where(is_complete, 0, cursors - bucket_starts[cursors])
        cursors = concat_ranges(bucket_starts[cursors], num_extensions)
        end_indices = np.repeat(end_indices, num_extensions)
        signatures = (
            np.repeat(signatures, num_extensions) ^ tokens[bucket_order[cursors]]
        )

    end_indices, signatures = map(np.concatenate, zip(*combinations))
    set_indices = set_indices[end_indices]
    return pa.record_batch(
        {
            "node": sets["node"].take(set_indices),
            "size": sizes[set_indices],
            "typicality": sets["typicality"].take(set_indices),
            "signature": signatures,
            "reach": max_overlap[end_indices] * (numerator + denominator) // numerator
            - sizes[set_indices],
        }
    )


def _bucket_bits(
    sizes: np.ndarray, threshold: Fraction, num_frequent_classes: int
) -> np.ndarray:
    """Return log2 of the largest per-class bucket count that keeps zero-coverage tokens below the minimum overlap.

    More buckets mean fewer combinations. Returns -1 for sets too small for even one bucket; these index single tokens.
    """
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    zero_coverage_per_bucket = max(
        num_frequent_classes * (num_frequent_classes + 1) // 2, 1
    )
    return (
        np.frexp((min_overlap - 1) // zero_coverage_per_bucket)[1].astype(np.int64) - 1
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))
