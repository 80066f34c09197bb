"""Pack documents into training sequences by concatenating their tokens and splitting into fixed-length windows.

The first pass tokenizes and stores each document with its offset within its partition. A prefix sum
of the partition totals converts these to offsets in a global token stream, and the second pass splits that
stream into windows. Tokens are never shuffled, and only the final sequence can be short.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
)

from touchline.functions.arrays import array_literal
from touchline.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sanitize_text,
    slice_texts,
    limit_arrow_batch_size,
)
from touchline.llm.tokens import ID_TYPE, Encoder, Vocabulary
from touchline.session import materialize, overridden

# Long documents are chunked across rows so that slicing a window never copies the whole document.
MAX_TOKENS_PER_ROW = 16_384

_BYTES_PER_TOKEN = ID_TYPE.itemsize


def pack_documents(
    documents: DataFrame,
    tokenizer: Vocabulary,
    sequence_length: int,
    separator_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (the part of a document within one sequence).

    ``tokenizer`` comes from ``load_tokenizer``. Each document is encoded as the token ids of its full text followed
    by ``separator_id``, so null or empty text yields only the separator. Documents are concatenated in input
    partition and row order. Every row counts as a document, even if its id is null or duplicated, and other columns
    are ignored. Empty input gives empty output.

    Besides the id, each piece has ``start`` (its token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (its position in that sequence), ``ids`` (as little-endian unsigned 32-bit
    integers) and ``doc_position`` (the document's offset in the stream, which distinguishes duplicates).
    The result is backed by a token table in the shared folder, so it is unaffected by executor loss.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = f"id {texts.dtypes[0][1]}, part int, position long, start long, doc_tokens long, length long, ids binary"
    # Use zstd: half the bytes of each token id are unused, and only entropy coding reclaims that space.
    with overridden(
        documents.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        tokenized = materialize(
            texts.mapInArrow(
                partial(_tokenize_partition, tokenizer, separator_id), schema
            )
        )

    partition_totals = dict(tokenized.groupBy("part").agg(F.sum("length")).collect())
    partition_offsets = accumulate(
        (
            partition_totals.get(partition_id, 0)
            for partition_id in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    stream = tokenized.withColumn(
        "position",
        col("position") + array_literal(list(partition_offsets), "long")[col("part")],
    )

    sequence_ids = expr(
        f"sequence(position DIV {sequence_length}, (position + length - 1) DIV {sequence_length})"
    )
    position = col("position")
    window_start = col("sequence_id") * sequence_length
    piece_start = greatest(position, window_start)
    length = (
        least(position + col("length"), window_start + sequence_length) - piece_start
    )
    return stream.withColumn("sequence_id", explode(sequence_ids)).select(
        col("id").alias(id_column),
        (col("start") + piece_start - position).alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - window_start).alias("offset"),
        substring(
            "ids",
            ((piece_start - position) * _BYTES_PER_TOKEN + 1).cast("int"),
            (length * _BYTES_PER_TOKEN).cast("int"),
        ).alias("ids"),
        (position - col("start")).alias("doc_position"),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, padding_id: int, id_column: str = "doc_id"
) -> DataFrame:
    """Concatenate the pieces from ``pack_documents`` into padded training sequences.

    Each ``sequence_id`` has exactly ``sequence_length`` ``input_ids``, of which ``length`` are not padding, and
    the ``boundaries`` of its pieces, which can be used to reset attention masks and position ids.
    """
    boundary = struct("offset", "length", id_column, "start").alias("boundary")
    sorted_pieces = sort_array(collect_list(struct(boundary, "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        sequence_length * _BYTES_PER_TOKEN,
        lit(padding_id.to_bytes(_BYTES_PER_TOKEN, "little")),
    )
    return sequences.select(
        "sequence_id",
        _unpack_token_ids(padded).alias("input_ids"),
        "length",
        col("pieces.boundary").alias("boundaries"),
    )


def _tokenize_partition(
    tokenizer: Vocabulary, separator_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition into rows of bounded length, each with its token ``position`` in the partition."""
    encoder, position = None, 0
    for batch in batches:
        encoder = encoder or Encoder(tokenizer)
        docs_processed = 0
        for texts in slice_texts(batch["text"]):
            ids, offsets = encoder.encode(texts)
            ids = np.insert(ids, offsets[1:], separator_id)
            offsets = offsets + np.arange(len(offsets))
            doc_tokens = np.diff(offsets)
            row_offsets = lengths_to_offsets(-(-doc_tokens // MAX_TOKENS_PER_ROW))
            doc_indices = offsets_to_parent_indices(row_offsets)
            starts = (
                np.arange(len(doc_indices)) - row_offsets[doc_indices]
            ) * MAX_TOKENS_PER_ROW
            bounds = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "id": batch["id"].take(docs_processed + doc_indices),
                    "part": np.full(
                        len(doc_indices), TaskContext.get().partitionId(), np.int32
                    ),
                    "position": position + bounds[:-1],
                    "start": starts,
                    "doc_tokens": doc_tokens[doc_indices],
                    "length": np.diff(bounds),
                    "ids": to_binary_array(ids, bounds),
                }
            )
            position = position + len(ids)
            docs_processed = docs_processed + len(texts)


def _unpack_token_ids(ids: Column) -> Column:
    def unpack(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(packed)
        return to_list_array(
            data.view(ID_TYPE).astype(np.int32), offsets // _BYTES_PER_TOKEN
        )

    return arrow_udf(unpack, "array<int>")(ids)
