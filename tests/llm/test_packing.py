import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import fetch_sql_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from touchline.llm import queries
from touchline.llm.packing import assemble_sequences, pack_documents
from touchline.llm.tokens import Encoder, load_tokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}",
    "  ",
    "\n\n",
    "'s",
    "'LL",
    "<|endoftext|>",
    "12",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_tokenizer(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    assert vocabulary.ranks
    return Encoder(vocabulary)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
    ).map("".join)
)
def test_rank_based_bpe_matches_reference_tokenizer(encoder, ids_of, text):
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_encoder_falls_back_for_long_runs_and_other_tokenizer_types(encoder, ids_of):
    text = "a" + " \xa0" * 20_000 + "b" * 20_000
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
    word_bpe = load_tokenizer("word_bpe_49k.json")
    expected = (
        Tokenizer.from_str(word_bpe.definition)
        .encode("Kalo  miren", add_special_tokens=False)
        .ids
    )
    assert (
        word_bpe.ranks is None
        and Encoder(word_bpe).encode(pa.array(["Kalo  miren"]))[0].tolist() == expected
    )


def test_sequences_concatenate_documents_in_order(spark, vocabulary, ids_of):
    rng = random.Random(0)
    rows = list(
        enumerate([*(prose(rng) for _ in range(20)), *EDGE_CASE_TEXTS, prose(rng, 700)])
    )
    rows += [rows[0], rows[0], (None, "without a name")]
    tokens = [[*ids_of(text), 1] for _, text in rows]
    pieces_df = pack_documents(
        create_documents_df(spark, rows, partitions=5),
        vocabulary,
        sequence_length=100,
        separator_id=1,
    )
    sequences = (
        assemble_sequences(pieces_df, 100, padding_id=70_000)
        .orderBy("sequence_id")
        .collect()
    )

    all_tokens = sum(tokens, [])
    assert [token for row in sequences for token in row.input_ids] == all_tokens + [
        70_000
    ] * (-len(all_tokens) % 100)
    reconstructed = []
    for sequence in sequences:
        assert sequence.length == sum(piece.length for piece in sequence.boundaries)
        for offset, length, doc_id, start in sequence.boundaries:
            reconstructed += [(doc_id, [])] if start == 0 else []
            assert start == len(reconstructed[-1][1])
            reconstructed[-1][1].extend(sequence.input_ids[offset : offset + length])
    assert reconstructed == [
        (doc_id, doc_tokens) for (doc_id, _), doc_tokens in zip(rows, tokens)
    ]
    assert pieces_df.select("doc_position").distinct().count() == len(rows)


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert (
        pack_documents(create_documents_df(spark, []), vocabulary, 8, 1).collect() == []
    )


def test_packed_pieces_cover_each_token_once_without_gaps(spark, tiny_tables, ids_of):
    tokens = {
        doc_id: [*ids_of(text), 1]
        for doc_id, text in fetch_sql_rows(
            "SELECT doc_id, text FROM documents", tiny_tables
        )
    }
    packed_counts, position = defaultdict(int), 0
    for piece in (
        queries.packed_pieces(spark, tiny_tables)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        doc_tokens = tokens[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 2048
        ) and piece.offset + piece.length <= 2048
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(doc_tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(doc_tokens[piece.start : piece.start + piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens.items()
    }
