import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, sort_rows, rows_of
from tests.llm.corpus import table
from touchline.llm import queries, search, sql
from touchline.llm.search import to_fixed_point, top_k_search
from touchline.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from touchline.session import overridden

SCHEMA = {"vec_id": pa.int64(), "vector": pa.list_(pa.int64())}

INT64_MAX = 2**63 - 1


def brute_force_top_k(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    def filter_valid(records):
        return [
            (vec_id, vector)
            for vec_id, vector in records
            if vec_id is not None and vector is not None and None not in vector
        ]

    def clamped_dot(left, right):
        return max(min(sum(x * y for x, y in zip(left, right)), INT64_MAX), -INT64_MAX)

    results = []
    for query_id, query in filter_valid(query_rows):
        ranked = sorted(
            (-clamped_dot(query, vector), vec_id)
            for vec_id, vector in filter_valid(rows)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(results)


@pytest.mark.parametrize("k, cell_bits", [(5, 8), (400, 2)])
def test_top_k_matches_brute_force_across_blocks(spark, monkeypatch, k, cell_bits):
    monkeypatch.setattr(search, "BLOCK_VALUES", 200)
    monkeypatch.setattr(search, "SCAN_VALUES", 20 * (6 + k))
    rng = np.random.default_rng(0)
    vectors = [
        *rng.integers(-500, 500, (200, 6)).tolist(),
        *[[400, -300, 200, 0, 0, 9]] * 60,
    ]
    edge_cases = [
        [],
        [0] * 6,
        [7],
        None,
        [1, None],
        [2**62] * 6,
        [2**61, -(2**61), 1],
        [-(2**63)],
        [2**40, 3],
    ]
    rows = [
        (int(vec_id), vector)
        for vec_id, vector in zip(rng.permutation(400), vectors + edge_cases)
    ]
    rows += [rows[0], (None, [999] * 6)]
    query_rows = [*rows[:260:13], *rows[260:], (1000, [1] * 9)]
    result_df = top_k_search(
        table(spark, SCHEMA, rows),
        table(spark, SCHEMA, query_rows),
        k,
        cell_bits=cell_bits,
    )
    assert rows_of(result_df) == brute_force_top_k(rows, query_rows, k)


def test_duplicate_vectors_are_capped_without_changing_results(spark, tmp_path):
    rows = [
        *((vec_id, [9, 9]) for vec_id in [0, 0, 0, *range(100)]),
        (100, [1, 2]),
        (101, [10, 9]),
    ]
    vectors_df = table(spark, SCHEMA, rows)
    with overridden(spark, {BROADCAST_ROWS_SETTING: 0, HOT_KEY_ROWS_SETTING: 50}):
        candidates_df = search._limit_duplicate_vectors(
            vectors_df.selectExpr("vec_id AS id", "vector"), 3, str(tmp_path)
        )
        assert sorted(row.id for row in candidates_df.collect()) == [
            0,
            0,
            0,
            0,
            1,
            2,
            3,
            100,
            101,
        ]
    query_rows = [*rows, (0, [0, 1]), (2, [-1, 5])]
    assert rows_of(
        top_k_search(vectors_df, table(spark, SCHEMA, query_rows), 3)
    ) == brute_force_top_k(rows, query_rows, 3)


def test_scoring_stops_early_once_top_k_is_final(monkeypatch):
    scanned, original_scores = [], search._scores
    monkeypatch.setattr(
        search,
        "_scores",
        lambda vectors, query: scanned.extend(vectors[:, 0])
        or original_scores(vectors, query),
    )
    values = np.random.default_rng(0).permutation(1000)
    _, top_scores = search._top_k_with_early_stopping(
        values[:, None], np.arange(1000), np.array([1]), values + 2.5, -np.inf, 3
    )
    assert top_scores.tolist() == [999, 998, 997] and scanned == list(
        range(999, 990, -1)
    )


def test_fixed_point_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.3, -0.3, 0.0], [], None, [1.0, None], [math.nan], [math.inf]]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    assert [
        row[0] for row in vectors_df.select(to_fixed_point("vector", 4)).collect()
    ] == [[1, -2, 0], [], *[None] * 4]


def test_empty_input_returns_no_results(spark):
    empty_df = table(spark, SCHEMA, [])
    single_row_df = table(spark, SCHEMA, [(1, [1])])
    assert (
        top_k_search(empty_df, single_row_df, 3).collect()
        == top_k_search(single_row_df, empty_df, 3).collect()
        == []
    )


def test_nearest_embeddings_matches_reference_sql(spark, medium_tables):
    assert_matches_sql(
        queries.nearest_embeddings(spark, medium_tables),
        sql.NEAREST_EMBEDDINGS,
        medium_tables,
    )
