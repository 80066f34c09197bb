"""Near-duplicate detection by cosine similarity, prefiltered with int8-quantized tiles and per-vector error bounds.

A unit vector ``u`` is quantized to ``scale * codes`` with a known L2 ``error``. By the Cauchy-Schwarz inequality,
the dot product of two quantized vectors with errors ``e`` and ``f`` is within ``e + f + e * f`` of the true cosine.
The self-join within a group replicates only the quantized tiles, which are an eighth of the float64 size.
Tile pairs are processed in waves, so only a few replicas of a tile are on disk at once, regardless of group size.
Full-precision vectors are fetched only for candidate pairs that may reach the threshold. Their cosine is
recomputed unless the error bound already guarantees a match, as it does for nearly identical vectors.
There are no false negatives, and tasks emit match counts and a spanning forest rather than all matching pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    first,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from touchline.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    flatten_list_array,
    offsets_to_parent_indices,
    to_struct_array,
)
from touchline.llm.clusters import assign_cluster_leaders
from touchline.llm.columns import all_finite, hash128
from touchline.operators.components import label_components
from touchline.operators.skew import (
    skew_aware_join,
    repartition_and_join,
    shuffle_partitions,
    spread,
)
from touchline.session import materialize, overridden, scratch_folder

_LARGEST_CODE = 127

# Safety margin, well above any float32 rounding error from computing the bound itself.
_ROUNDING = 1e-5

_VALUES_AT_ONCE = 1 << 20

# Tiles are multiplied in square blocks of this size so that the products fit in the CPU cache.
PATCH_ROWS = 512

# Approximate maximum number of vector elements per tile, regardless of group size.
_LARGEST_TILE = 1 << 22

# Each wave pairs a tile with this many tiles on either side, so its replicas total roughly its float64 size.
WAVE_DISTANCES = 4

_SETTINGS = {
    # Each tile is a multi-megabyte row, so the reader must not batch thousands of them.
    "spark.sql.parquet.columnarReaderBatchSize": 16,
    # Each wave's output is written to storage, so its shuffle files can be deleted before the next wave starts.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
}

_LINKS = "a long, b long, links long"
_TILE_PAIR = ["group", "left", "right"]


class _TileSlice(NamedTuple):
    """A contiguous range of ``rows`` from a tile."""

    rows: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


class _CandidateBlock(NamedTuple):
    """Masks of possible and guaranteed matches between ``rows`` of the left tile and ``columns`` of the right."""

    rows: np.ndarray
    columns: np.ndarray
    possible: np.ndarray
    certain: np.ndarray


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float,
    group_column: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_rows: int = 4096,
) -> DataFrame:
    """Cluster vectors with the same dimension and ``group_column`` whose cosine similarity is at least ``threshold``.

    Returns each row's id, ``n_links`` (the number of other rows it matches directly), ``component_id`` (the minimum
    id in its connected component) and ``kept`` (whether that is its own id). Similarities use double precision.

    A row has no matches if its group is null, or if its vector is null, empty, all zeros or has a null or
    non-finite element. Rows with duplicate or null ids are still counted; ``component_id`` is null only if
    every id in the component is null. Other columns are ignored, and empty input produces an empty result.
    """
    if not -1 <= threshold <= 1 or tile_rows < 1:
        raise ValueError(
            "the threshold must be a cosine, and tile_rows must be positive"
        )
    vector = col(vector_column).cast("array<double>")
    group = col(group_column) if group_column else lit(0)
    is_valid = group.isNotNull() & all_finite(vector) & exists(vector, lambda x: x != 0)
    rows = vectors.select(
        col(id_column).alias("id"),
        hash128(group, size(vector)).alias("group"),
        when(is_valid, hash128(group, vector)).alias("digest"),
        vector.alias("vector"),
    )

    spark = vectors.sparkSession
    with overridden(spark, _SETTINGS), scratch_folder(
        spark, "embedding-dedup"
    ) as folder:
        nodes = materialize(_deduplicate_vectors(rows), folder)
        tiles = materialize(_build_tiles(nodes, tile_rows), folder)
        max_distance = (tiles.agg(F.max("tiles")).first()[0] or 0) // 2
        for min_distance in range(0, max_distance + 1, WAVE_DISTANCES):
            _find_edges(
                _build_tile_pairs(tiles, min_distance), nodes, threshold
            ).write.mode("append").parquet(f"{folder}/links")
        edges = spark.read.schema(_LINKS).parquet(f"{folder}/links")

        matched_nodes = edges.groupBy(col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        matched_nodes = matched_nodes.join(
            nodes.selectExpr("node", "node AS component", "smallest"), "node"
        )
        matched_nodes = assign_cluster_leaders(
            matched_nodes, edges.filter("a != b"), folder
        )
        clusters_by_digest = nodes.join(
            matched_nodes.select("node", "links", "leader"), "node", "left"
        ).selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(leader, smallest) AS leader",
        )
        clusters_by_digest = materialize(clusters_by_digest.filter("links > 0"), folder)
        component_id = coalesce("leader", "id")
        result = skew_aware_join(
            rows.select("id", "digest"), clusters_by_digest, ["digest"], "left"
        ).select(
            col("id").alias(id_column),
            coalesce("links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
        return materialize(result)


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return one quantized ``node`` per distinct valid vector in each group, with its row count in ``copies``."""
    quantize_udf = arrow_udf(
        _quantize, "struct<codes: binary, scale: double, error: double>"
    )
    nodes = rows.filter("digest IS NOT NULL").groupBy("digest")
    nodes = nodes.agg(
        first("group").alias("group"),
        first("vector").alias("vector"),
        count("*").alias("copies"),
        F.min("id").alias("smallest"),
    )
    return nodes.withColumn("quantized", quantize_udf("vector")).withColumn(
        "node", monotonically_increasing_id()
    )


def _build_tiles(nodes: DataFrame, tile_rows: int) -> DataFrame:
    """Hash-partition each group, returning the ``members`` of each ``tile`` and the group's tile count in ``tiles``.

    Each tile is replicated once per tile in its group. Once a wave has enough pairs to fill all shuffle partitions,
    the tile count is therefore capped and tiles grow beyond ``tile_rows`` instead, up to the memory limit.
    """
    num_partitions = shuffle_partitions(nodes.sparkSession)
    parallelism_cap = lit(
        max(math.isqrt(8 * num_partitions), num_partitions // WAVE_DISTANCES)
    )
    target_tiles = least(ceil(count("*") / tile_rows), parallelism_cap)
    min_tiles = ceil(F.sum(length("quantized.codes")) / _LARGEST_TILE)
    tile_counts = nodes.groupBy("group").agg(
        greatest(target_tiles, min_tiles).alias("tiles")
    )
    return (
        skew_aware_join(
            nodes.select("group", "node", "quantized"), tile_counts, ["group"]
        )
        .groupBy("group", "tiles", pmod(xxhash64("node"), col("tiles")).alias("tile"))
        .agg(collect_list(struct("node", "quantized")).alias("members"))
    )


def _build_tile_pairs(tiles: DataFrame, min_distance: int) -> DataFrame:
    """Build one wave of tile pairs, starting at ring distance ``min_distance``, distributed across all partitions.

    A group's tiles form a ring, so waves covering distances up to half the ring produce each pair exactly once.
    """
    distances = f"sequence({min_distance}L, least({min_distance + WAVE_DISTANCES - 1}, tiles DIV 2))"
    replicas = tiles.filter(col("tiles") >= 2 * min_distance).selectExpr(
        "*", f"explode({distances}) AS distance"
    )

    def build_side(alias: str, left_expr: str, right_expr: str) -> DataFrame:
        keyed = replicas.selectExpr(
            "*", f"{left_expr} AS left", f"{right_expr} AS right"
        )
        return keyed.filter("2 * distance < tiles OR left < right").select(
            *_TILE_PAIR, col("members").alias(alias)
        )

    left_tiles = build_side("rows", "tile", "pmod(tile + distance, tiles)")
    return repartition_and_join(
        left_tiles,
        build_side("columns", "pmod(tile - distance, tiles)", "tile"),
        _TILE_PAIR,
    )


def _find_edges(tile_pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Prefilter tile pairs for candidate nodes, then verify the candidates using their full-precision vectors."""
    schema = "group string, left long, right long, is_left boolean, node long"
    candidate_ids = tile_pairs.mapInArrow(
        partial(_screen_tile_pairs, threshold), schema
    )
    candidates = candidate_ids.join(
        nodes.select("node", "copies", "quantized", "vector"), "node"
    )
    by_pair = spread(candidates, *_TILE_PAIR).groupBy(*_TILE_PAIR)
    return by_pair.applyInArrow(
        lambda table: _verify_candidates(threshold, table), _LINKS
    )


def _quantize(vectors: pa.Array) -> pa.Array:
    values, offsets = flatten_list_array(vectors)
    vector_indices = offsets_to_parent_indices(offsets)
    scaled = (
        values
        / np.maximum.reduceat(np.abs(values), offsets[:-1])[vector_indices]
        * _LARGEST_CODE
    )
    codes = np.rint(scaled)
    scales = 1 / np.sqrt(np.bincount(vector_indices, scaled**2))
    errors = scales * np.sqrt(np.bincount(vector_indices, (scaled - codes) ** 2))
    return to_struct_array(
        codes=to_binary_array(codes.astype(np.int8), offsets),
        scale=scales,
        error=errors,
    )


def _slice_tile(quantized: pa.Array) -> list[_TileSlice]:
    """Slice a tile, casting codes to floats wide enough for exact dot products because integer matmul is slow."""
    codes = (
        flatten_binary_array(quantized.field("codes"))[0]
        .view(np.int8)
        .reshape(len(quantized), -1)
    )
    dtype = np.float32 if codes.shape[1] * _LARGEST_CODE**2 < 2**24 else np.float64
    scales, errors = (
        quantized.field(name).to_numpy().astype(dtype) for name in ("scale", "error")
    )
    tile = np.arange(len(codes)), codes.astype(dtype), scales, errors
    return list(
        map(
            _TileSlice,
            *(
                np.split(values, range(PATCH_ROWS, len(codes), PATCH_ROWS))
                for values in tile
            ),
        )
    )


def _find_candidate_blocks(
    threshold: float, left: pa.Array, right: pa.Array, is_diagonal: bool
) -> Iterator[_CandidateBlock]:
    """Yield blocks where a cosine may reach the threshold. Comparing a tile with itself yields each pair once."""
    right_slices = _slice_tile(right)
    for i, a in enumerate(right_slices if is_diagonal else _slice_tile(left)):
        for b in right_slices[i if is_diagonal else 0 :]:
            estimates = a.codes @ b.codes.T
            estimates *= b.scales
            max_errors = (1 + a.errors) * (1 + b.errors.max()) - (1 - _ROUNDING)
            if (estimates.max(axis=1) * a.scales + max_errors < threshold).all():
                continue
            estimates *= a.scales[:, None]
            error_bounds = np.outer(1 + a.errors, 1 + b.errors) - (1 - _ROUNDING)
            candidate_mask = estimates + error_bounds >= threshold
            candidate_mask = np.triu(candidate_mask, 1) if a is b else candidate_mask
            yield _CandidateBlock(
                a.rows,
                b.rows,
                candidate_mask,
                candidate_mask & (estimates - error_bounds >= threshold),
            )


def _screen_tile_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate nodes that may have a match within each tile pair."""
    for batch in batches:
        for i in range(len(batch)):
            left = batch["rows"][i].values
            right = batch["columns"][i].values
            is_diagonal = batch["left"][i] == batch["right"][i]
            is_candidate = np.zeros(len(left) + len(right), bool)
            quantized = left.field("quantized"), right.field("quantized")
            for rows, columns, candidate_mask, _ in _find_candidate_blocks(
                threshold, *quantized, is_diagonal
            ):
                rows = rows[candidate_mask.any(axis=1)]
                columns = columns[candidate_mask.any(axis=0)]
                is_candidate[rows] = is_candidate[
                    columns if is_diagonal else columns + len(left)
                ] = True
            candidates = np.flatnonzero(is_candidate)
            keys = batch.select(_TILE_PAIR).take(np.full(len(candidates), i))
            nodes = np.append(left.field("node"), right.field("node"))[candidates]
            yield keys.append_column(
                "is_left", pa.array(candidates < len(left))
            ).append_column("node", pa.array(nodes))


def _verify_candidates(threshold: float, candidates: pa.Table) -> pa.Table:
    """Return each matched node ``a`` in a tile pair, with its local match count ``links`` and component root ``b``."""
    candidates = candidates.sort_by([("is_left", "descending")])
    is_diagonal = candidates["left"][0] == candidates["right"][0]
    right_start = 0 if is_diagonal else int(candidates["is_left"].to_numpy().sum())
    quantized = candidates["quantized"].combine_chunks()
    row_counts = candidates["copies"].to_numpy()
    vectors = flatten_list_array(candidates["vector"].combine_chunks())[0].reshape(
        len(candidates), -1
    )
    # Scale by a power of two to keep the squared norms from overflowing while preserving the cosine exactly.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)

    degrees = np.zeros(len(candidates), np.int64)
    roots = np.arange(len(candidates))
    left = quantized[: right_start or None]
    right = quantized[right_start:]
    for rows, columns, candidate_mask, is_match in _find_candidate_blocks(
        threshold, left, right, is_diagonal
    ):
        columns = columns + right_start
        unverified = np.flatnonzero(candidate_mask & ~is_match)
        for flat_indices in np.array_split(
            unverified, len(unverified) * vectors.shape[1] // _VALUES_AT_ONCE + 1
        ):
            a = rows[flat_indices // len(columns)]
            b = columns[flat_indices % len(columns)]
            cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / np.sqrt(
                squared_norms[a] * squared_norms[b]
            )
            is_match.flat[flat_indices] = cosines >= threshold
        degrees[rows] += np.einsum("ij,j->i", is_match, row_counts[columns])
        degrees[columns] += np.einsum("ij,i->j", is_match, row_counts[rows])
        a, b = np.nonzero(is_match & (roots[rows, None] != roots[columns]))
        if len(a):
            roots = label_components(roots[rows[a]], roots[columns[b]], len(roots))[
                roots
            ]
    return pa.table(
        {"a": candidates["node"], "b": candidates["node"].take(roots), "links": degrees}
    ).filter(degrees > 0)
