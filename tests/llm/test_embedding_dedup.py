import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, sort_rows, rows_of
from tests.llm.corpus import table
from touchline.llm import embedding_dedup, queries, sql
from touchline.llm.embedding_dedup import (
    _find_candidate_blocks,
    _quantize,
    _build_tile_pairs,
    cluster_embeddings,
)
from touchline.operators.skew import HOT_KEY_ROWS_SETTING
from touchline.session import overridden

SCHEMA = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float64()),
    "label": pa.int32(),
}

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [None] + [1.0] * 7,
    [math.nan] + [1.0] * 7,
    [-math.inf] + [1.0] * 7,
]


def brute_force_clusters(rows: list[tuple], threshold: float) -> list[tuple]:
    def normalize(vector):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            return np.array(vector) / math.hypot(*vector)

    unit_vectors = [
        None if label is None else normalize(vector) for _, vector, label in rows
    ]
    valid_indices = [i for i, vector in enumerate(unit_vectors) if vector is not None]
    adjacency = np.eye(len(rows), dtype=bool)
    for a in valid_indices:
        for b in valid_indices:
            is_comparable = (rows[a][2], len(unit_vectors[a])) == (
                rows[b][2],
                len(unit_vectors[b]),
            )
            adjacency[a, b] |= (
                is_comparable and unit_vectors[a] @ unit_vectors[b] >= threshold
            )
    reachable = np.linalg.matrix_power(adjacency, 512)
    cluster_ids = [
        min({rows[member][0] for member in np.flatnonzero(mask)} - {None}, default=None)
        for mask in reachable
    ]
    return sort_rows(
        (row[0], neighbors.sum() - 1, cluster_id, cluster_id == row[0])
        for row, neighbors, cluster_id in zip(rows, adjacency, cluster_ids)
    )


def test_clusters_match_brute_force_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PATCH_ROWS", 7)
    monkeypatch.setattr(embedding_dedup, "WAVE_DISTANCES", 2)
    rng = np.random.default_rng(0)
    center = rng.normal(size=8)
    angles = [0, math.acos(0.93) - 1e-9, -math.acos(0.93) - 1e-9]
    vectors = [
        *(((center + rng.normal(size=8) * 0.35).tolist(), 1) for _ in range(150)),
        *((rng.normal(size=8).tolist(), i % 3) for i in range(60)),
        *(([math.cos(angle), math.sin(angle)], 1) for angle in angles),
        *(([math.cos(step / 3), math.sin(step / 3), 0.0], 2) for step in range(15)),
        *(
            ((center * scale).tolist(), label)
            for scale in (1e-300, 1e300)
            for label in (1, 2, None)
        ),
        *[(center.tolist(), 1)] * 40,
        *((vector, 1) for vector in INVALID_VECTORS * 2),
    ]
    rows = [
        (int(vec_id), *vector)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    rows += [rows[0], (None, *rows[1][1:]), (None, None, None)]
    with overridden(spark, {HOT_KEY_ROWS_SETTING: 40}):
        clusters = cluster_embeddings(
            table(spark, SCHEMA, rows), 0.93, "label", tile_rows=40
        )
    assert rows_of(clusters) == brute_force_clusters(rows, 0.93)


def test_waves_cover_each_tile_pair_once_with_bounded_replication(spark):
    sizes = [1, 2, 3, 8, 9, 20]
    rows = [
        {"group": size, "tiles": size, "tile": tile, "members": tile}
        for size in sizes
        for tile in range(size)
    ]
    tiles = spark.createDataFrame(pa.Table.from_pylist(rows))
    seen_pairs = []
    for min_distance in range(0, 11, embedding_dedup.WAVE_DISTANCES):
        tile_pairs = (
            _build_tile_pairs(tiles, min_distance)
            .select("group", "rows", "columns")
            .collect()
        )
        replica_counts = Counter(
            (group, tile) for group, *pair in tile_pairs for tile in pair
        )
        assert max(replica_counts.values()) <= 2 * embedding_dedup.WAVE_DISTANCES
        seen_pairs += [(group, *sorted(pair)) for group, *pair in tile_pairs]
    assert sorted(seen_pairs) == [
        (size, a, b) for size in sizes for a in range(size) for b in range(a, size)
    ]


def count_screening_results(
    vectors: np.ndarray, threshold: float, is_diagonal: bool = False
) -> np.ndarray:
    """Count how often screening marks each pair as a possible match and as a certain match."""
    quantized = _quantize(pa.array(vectors.tolist()))
    counts = np.zeros((2, len(vectors), len(vectors)), int)
    for rows, columns, *masks in _find_candidate_blocks(
        threshold, quantized, quantized, is_diagonal
    ):
        counts[:, rows[:, None], columns] += masks
    return counts


@pytest.mark.parametrize("dimensions", [2, 16, 1040, 1100])
def test_screening_is_correct_and_leaves_only_borderline_pairs_undecided(dimensions):
    rng = np.random.default_rng(1)
    vectors = rng.standard_t(2, size=(600, 16)) @ rng.normal(size=(16, dimensions))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines, (possible, certain) = (
        unit_vectors @ unit_vectors.T,
        count_screening_results(vectors, 0.5) > 0,
    )
    assert possible[cosines >= 0.5].all() and cosines[possible].min() > 0.47
    assert certain[cosines >= 0.53].all() and cosines[certain].min() >= 0.5


def test_screening_has_no_false_negatives_and_few_false_positives():
    vectors = np.random.default_rng(1).standard_t(2, size=(600, 16))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines, (possible, _) = (
        unit_vectors @ unit_vectors.T,
        count_screening_results(vectors, 0.5) > 0,
    )
    assert possible[cosines >= 0.5].all() and cosines[possible].min() > 0.47


def test_pair_at_threshold_is_undecided_even_with_lossless_quantization():
    vectors = np.array([[127.0, 0.0], [127.0, 50.0]])
    possible, certain = count_screening_results(vectors, 127 / math.hypot(127, 50))
    assert possible[0, 1] and not certain[0, 1]


def test_near_duplicates_in_one_tile_are_paired_once_without_recomputation():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=64) + rng.normal(size=(1100, 64)) * 0.05
    assert (
        count_screening_results(vectors, 0.93, is_diagonal=True)
        == np.triu(np.ones((1100, 1100)), 1)
    ).all()


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(table(spark, SCHEMA, []), 0.9).collect() == []


def test_query_matches_reference_sql(spark, tiny_tables):
    result = queries.near_duplicate_embeddings(spark, tiny_tables)
    assert_matches_sql(result, sql.NEAR_DUPLICATE_EMBEDDINGS, tiny_tables)
