"""Exact top-k inner product search over a vector-approximation file (VA-file).

Vectors are stored in blocks. Alongside the exact vectors, each block stores a quantization grid and every vector's
cell index in each dimension (one byte instead of eight). A cell gives lower and upper bounds on a vector's score.

1. Filter: scan only the quantized vectors to find each query's score threshold (the k-th highest lower bound)
   and the candidate blocks that may contain a score at or above it.
2. Refine: score the exact vectors of those blocks in descending order of upper bound, stopping as soon as no
   remaining vector can displace the k-th result.

Identical vectors tie, and ties are broken by the smaller id. Duplicates beyond the k + 1 smallest ids can never be
returned, so they are not indexed. Otherwise every query near a large duplicate group would have to read every block.

Distance is the negated score here, so ordering by score upper bound is equivalent to ordering by distance lower bound.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    floor,
    forall,
    isnotnull,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm.batches import flatten_list_array, offsets_to_parent_indices
from touchline.llm.columns import all_finite, hash128
from touchline.operators.skew import fits_broadcast, skew_aware_join
from touchline.session import materialize, overridden, scratch_folder

# Number of vector components per stored block, and per batch of queries sent with one filter scan.
BLOCK_VALUES = 1 << 17
SCAN_VALUES = 1 << 22

_BOUNDS_AT_ONCE = 1 << 18
_LARGEST_SCORE = 2**63 - 1

# Each block is a row of about 1 MB, so the Parquet reader must not batch thousands of rows.
_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": 16}

_APPROXIMATION = "ids binary, low binary, width binary, cells binary"


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or non-finite."""
    doubles = (col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    return when(
        all_finite(doubles),
        transform(doubles, lambda component: floor(component * scale)),
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    cell_bits: int = 8,
) -> DataFrame:
    """Return up to ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both inputs need integer ids and integer vectors; see ``to_fixed_point``. The result has ``query_id``, a 1-based
    ``rank``, the matched id and its exact ``score``. Ties go to the smaller id, and a query never matches its own id.

    Rows with a null id, vector or vector component are ignored. Shorter vectors are zero-padded, and scores are
    clamped to the 64-bit range. Duplicate rows are treated as separate queries or candidates. Other columns are
    ignored, and an empty input produces an empty result.
    """
    if k < 1 or not 1 <= cell_bits <= 8:
        raise ValueError("k must be positive, and cell_bits from 1 to 8")
    spark = vectors.sparkSession
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    dimensions = max(vectors.agg(F.max(size("vector"))).first()[0] or 0, 1)
    settings = {**_SETTINGS, "spark.sql.optimizer.windowGroupLimitThreshold": k + 2}

    with overridden(spark, settings), scratch_folder(spark, "search") as folder:
        vectors = _limit_duplicate_vectors(vectors, k, folder)
        blocks = vectors.mapInArrow(
            partial(_build_blocks, dimensions, cell_bits),
            f"{_APPROXIMATION}, exact binary",
        )
        blocks = materialize(
            blocks.withColumn("block", monotonically_increasing_id()), folder
        )
        queries = queries.withColumn("vector", F.slice("vector", 1, dimensions))
        queries = materialize(
            queries.withColumn("query", monotonically_increasing_id()), folder
        )
        num_query_values = max(queries.count() * (dimensions + k), 1)

        num_scans, bounds = -(-num_query_values // SCAN_VALUES), []
        for scan_idx in range(num_scans):
            query_batch = queries.filter(
                pmod(xxhash64("query"), num_scans) == scan_idx
            ).toArrow()
            scan_fn = partial(
                _scan_block_bounds,
                query_batch["query"].to_numpy(),
                *_to_padded_matrix(query_batch, dimensions),
                k,
            )
            scan_bounds = blocks.drop("exact").mapInArrow(
                scan_fn, "query long, block long, bound double"
            )
            bounds.append(materialize(scan_bounds, folder))
        bounds = reduce(DataFrame.union, bounds)

        bound_rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("bound"))
        )
        thresholds = (
            bounds.filter("block IS NULL")
            .withColumn("place", bound_rank)
            .filter(col("place") == k)
        )
        queries_with_threshold = thresholds.select(
            "query", col("bound").alias("floor")
        ).join(queries, "query")
        block_queries = (
            bounds.filter("block IS NOT NULL")
            .join(queries_with_threshold, "query")
            .filter("bound >= floor")
        )
        block_queries = block_queries.groupBy(
            "block",
            pmod(xxhash64("query"), -(-num_query_values // BLOCK_VALUES)).alias(
                "party"
            ),
        )
        block_queries = block_queries.agg(
            collect_list(struct("query", "id", "vector", "floor")).alias("visitors")
        )

        candidates = blocks.hint("merge").join(block_queries, "block")
        candidates = candidates.mapInArrow(
            partial(_search_blocks_exact, dimensions, k),
            "query long, query_id long, id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "id")
        )
        top_k = candidates.withColumn("rank", rank).filter(col("rank") <= k)
        return materialize(
            top_k.select("query_id", "rank", col("id").alias(id_column), "score")
        )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = rows.select(
        col(id_column).cast("long"), col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    return rows.filter(col("id").isNotNull() & forall("vector", isnotnull))


def _limit_duplicate_vectors(vectors: DataFrame, k: int, folder: str) -> DataFrame:
    """Keep the rows with the k + 1 smallest ids per distinct vector: k results plus the query's own id."""
    vectors = vectors.withColumn("digest", hash128("vector"))
    # Spark also applies the window group limit before the shuffle, so no task receives an entire duplicate group.
    id_rank = row_number().over(Window.partitionBy("digest").orderBy("id"))
    ranked = vectors.select("digest", "id").distinct().withColumn("place", id_rank)
    cutoffs = materialize(
        ranked.filter(col("place") == k + 2).selectExpr("digest", "id AS outranked"),
        folder,
    )
    if fits_broadcast(vectors.sparkSession, cutoffs.count()):
        vectors = vectors.join(broadcast(cutoffs), "digest", "left")
    else:
        vectors = skew_aware_join(vectors, cutoffs, ["digest"], "left")
    return vectors.filter("outranked IS NULL OR id < outranked").select("id", "vector")


def _to_padded_matrix(rows: pa.Table, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row ids and a matrix of their vectors, zero-padded to ``dimensions``."""
    values, offsets = flatten_list_array(rows["vector"].combine_chunks())
    row_indices = offsets_to_parent_indices(offsets)
    matrix = np.zeros((len(rows), dimensions), np.int64)
    matrix[row_indices, np.arange(len(values)) - offsets[row_indices]] = values
    return rows["id"].to_numpy(), matrix


def _build_blocks(
    dimensions: int, cell_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Quantize rows into blocks in input order. Each block has its own grid, so outliers only reduce its precision."""
    rows_per_block = max(BLOCK_VALUES // dimensions, 1)
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            ids, exact = _to_padded_matrix(
                pa.table(batch[start : start + rows_per_block]), dimensions
            )
            low = exact.min(axis=0).astype(float)
            width = np.maximum(exact.max(axis=0) - low, 1) / 2**cell_bits
            cells = np.minimum((exact - low) / width, 2**cell_bits - 1).astype(np.uint8)
            fields = {
                "ids": ids,
                "low": low,
                "width": width,
                "cells": cells,
                "exact": exact,
            }
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in fields.items()}
            )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (block for batch in batches for block in batch.to_struct_array())


def _decode_array(block: pa.StructScalar, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(block[name].as_py(), dtype)


def _approximate_scores(
    block: pa.StructScalar, query_ids: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each query chunk's slice, its scores against the vectors' cell centres, and their error bounds.

    A query's own vector scores negative infinity.
    """
    ids = _decode_array(block, "ids", np.int64)
    low = _decode_array(block, "low", float)
    width = _decode_array(block, "width", float)
    centres = (
        low
        + (_decode_array(block, "cells", np.uint8).reshape(len(ids), -1) + 0.5) * width
    )
    rounding_error = (
        (np.abs(centres).max(axis=0) + np.abs(low) + width)
        * (len(low) + 16)
        * np.finfo(float).eps
    )
    in_block = np.isin(query_ids, ids)
    chunk_size = max(_BOUNDS_AT_ONCE // len(ids), 1)
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, start + chunk_size)
        chunk_queries = queries[chunk].astype(float)
        has_self_match = in_block[chunk]
        scores = chunk_queries @ centres.T
        scores[has_self_match] = np.where(
            query_ids[chunk][has_self_match, None] == ids,
            -np.inf,
            scores[has_self_match],
        )
        yield chunk, scores, np.abs(chunk_queries) @ (width / 2 + rounding_error)


def _clip_score_bounds(bounds: np.ndarray) -> np.ndarray:
    return np.where(
        np.isinf(bounds), bounds, np.clip(bounds, -_LARGEST_SCORE, _LARGEST_SCORE)
    )


def _scan_block_bounds(
    query_keys: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's upper bound per candidate block, then its k highest lower bounds with a null ``block``."""
    top_lower_bounds = np.full((len(queries), k), -np.inf)
    for block in _iter_blocks(batches):
        for chunk, scores, error_bounds in _approximate_scores(
            block, query_ids, queries
        ):
            chunk_top_k = top_lower_bounds[chunk]
            max_scores = scores.max(axis=1)
            # After the first few blocks a query's top k rarely improves, and the block's max score is enough to tell.
            improves = max_scores - error_bounds > chunk_top_k.min(axis=1)
            top_scores = np.partition(scores[improves], -min(k, scores.shape[1]))[
                :, -k:
            ]
            lower_bounds = _clip_score_bounds(top_scores - error_bounds[improves, None])
            chunk_top_k[improves] = np.partition(
                np.hstack([chunk_top_k[improves], lower_bounds]), -k
            )[:, -k:]
            upper_bounds = _clip_score_bounds(max_scores + error_bounds)
            is_candidate = upper_bounds >= chunk_top_k.min(axis=1)
            block_ids = pa.repeat(block["block"], is_candidate.sum())
            yield pa.record_batch(
                {
                    "query": query_keys[chunk][is_candidate],
                    "block": block_ids,
                    "bound": upper_bounds[is_candidate],
                }
            )
    null_block_ids = pa.nulls(top_lower_bounds.size, pa.int64())
    yield pa.record_batch(
        {
            "query": np.repeat(query_keys, k),
            "block": null_block_ids,
            "bound": top_lower_bounds.ravel(),
        }
    )


def _search_blocks_exact(
    dimensions: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's top k per assigned query, skipping vectors that cannot reach the query's threshold."""
    for block in _iter_blocks(batches):
        block_queries = pa.Table.from_struct_array(block["visitors"].values)
        query_ids, queries = _to_padded_matrix(block_queries, dimensions)
        ids, exact = _decode_array(block, "ids", np.int64), _decode_array(
            block, "exact", np.int64
        ).reshape(-1, dimensions)
        thresholds = block_queries["floor"].to_numpy()
        results = [
            _top_k_with_early_stopping(
                exact,
                ids,
                query,
                _clip_score_bounds(approx_scores + error_bound),
                threshold,
                k,
            )
            for chunk, scores, error_bounds in _approximate_scores(
                block, query_ids, queries
            )
            for query, approx_scores, error_bound, threshold in zip(
                queries[chunk], scores, error_bounds, thresholds[chunk]
            )
        ]
        query_indices = np.repeat(
            np.arange(len(results)), [len(rows) for rows, _ in results]
        )
        rows, scores = map(np.concatenate, zip(*results))
        query_keys = block_queries["query"].to_numpy()[query_indices]
        yield pa.record_batch(
            {
                "query": query_keys,
                "query_id": query_ids[query_indices],
                "id": ids[rows],
                "score": scores,
            }
        )


def _top_k_with_early_stopping(
    exact: np.ndarray,
    ids: np.ndarray,
    query: np.ndarray,
    upper_bounds: np.ndarray,
    threshold: float,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k row indices and scores, doubling the batch size until the k-th result is final."""
    remaining = np.flatnonzero((upper_bounds >= threshold) & np.isfinite(upper_bounds))
    remaining = remaining[np.argsort(-upper_bounds[remaining])]
    rows = remaining[:0]
    scores = np.zeros(0, np.int64)
    batch_size = k
    while len(remaining) and (
        len(rows) < k or upper_bounds[remaining[0]] >= scores[-1]
    ):
        rows = np.append(rows, remaining[:batch_size])
        scores = np.append(scores, _scores(exact[remaining[:batch_size]], query))
        top_k = np.lexsort((ids[rows], -scores))[:k]
        rows = rows[top_k]
        scores = scores[top_k]
        remaining = remaining[batch_size:]
        batch_size = 2 * batch_size
    return rows, scores


def _scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        np.abs(vectors.astype(float)) @ np.abs(query.astype(float))
    ).max() < _LARGEST_SCORE / 2:
        return vectors @ query
    return np.clip(
        vectors.astype(object) @ query.astype(object), -_LARGEST_SCORE, _LARGEST_SCORE
    ).astype(np.int64)
