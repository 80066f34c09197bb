"""Encode full texts as token ids using a ``tokenizers`` file."""

import json
import os
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from touchline.llm.batches import flatten_binary_array, lengths_to_offsets

TOKENIZER_DIR = "TOKENIZER_DIR"

ID_TYPE = np.dtype("<u4")

# Byte-level pre-tokenization regex. BPE merges apply only within each match.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that a byte-level vocabulary maps to their own code point. The rest map, in order, to code points from 256.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# At many times this length, tiktoken is slow on words and fails on runs of whitespace.
_LONG_RUN_BLOCK_SIZE = 4096


class Vocabulary(NamedTuple):
    """A tokenizer's JSON ``definition``, plus token ``ranks`` if rank-based merging provably gives the same ids."""

    definition: str
    ranks: dict[bytes, int] | None
    added: dict[str, int]


def load_tokenizer(filename: str, folder: str | None = None) -> Vocabulary:
    """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    The result is serialized with the tasks, so only the machine that starts the job needs the file.
    """
    tokenizer = Tokenizer.from_file(
        os.path.join(folder or os.environ[TOKENIZER_DIR], filename)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    definition = tokenizer.to_str()
    config = json.loads(definition)
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    if not _supports_rank_merging(tokenizer, config):
        return Vocabulary(definition, None, added_tokens)
    byte_decoder = {
        256 + i: byte
        for i, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
    }
    tokens = {
        token: rank
        for token, rank in config["model"]["vocab"].items()
        if token not in added_tokens
    }
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in tokens.items()
    }
    return Vocabulary(definition, ranks, added_tokens)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Uses ``tiktoken`` where possible, which does not track alignments and is several times faster.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._definition = vocabulary.definition
        self._general = None
        self._by_rank = None
        if vocabulary.ranks:
            self._by_rank = tiktoken.Encoding(
                "corpus",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=vocabulary.ranks,
                special_tokens=vocabulary.added,
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        ids = list(map(self._encode_one, texts.to_pylist(), _has_long_run(texts)))
        return np.concatenate(ids, dtype=ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_one(self, text: str, has_long_run: bool) -> np.ndarray:
        if self._by_rank and not has_long_run:
            return self._by_rank.encode_to_numpy(text, allowed_special="all")
        self._general = self._general or Tokenizer.from_str(self._definition)
        return np.array(
            self._general.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


def _supports_rank_merging(tokenizer: Tokenizer, config: dict) -> bool:
    """Check for plain byte-level BPE where ids follow merge order and every token encodes to itself."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ):
        return False
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        len(added_tokens) > 1,
    ]
    unsupported_options += [
        model[name]
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported_options += [
        token[name]
        for token in added_tokens
        for name in ("lstrip", "rstrip", "single_word")
    ]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    return (
        not any(unsupported_options)
        and len(model["vocab"].keys() - {token["content"] for token in added_tokens})
        == 256 + len(merged_tokens)
        and all(
            model["vocab"][first] < model["vocab"][second]
            for first, second in pairwise(merged_tokens)
        )
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in merged_tokens)
    )


def _has_long_run(texts: pa.Array) -> np.ndarray:
    """Flag each text that contains the start of a block with no ASCII whitespace or no visible ASCII characters."""
    data, offsets = flatten_binary_array(texts)
    blocks = data[: len(data) // _LONG_RUN_BLOCK_SIZE * _LONG_RUN_BLOCK_SIZE].reshape(
        -1, _LONG_RUN_BLOCK_SIZE
    )
    is_run = (blocks > 0x20).all(axis=1) | ((blocks <= 0x20) | (blocks >= 0x80)).all(
        axis=1
    )
    return (
        np.bincount(
            np.searchsorted(
                offsets, np.flatnonzero(is_run) * _LONG_RUN_BLOCK_SIZE, "right"
            )
            - 1,
            None,
            len(texts),
        )
        > 0
    )
