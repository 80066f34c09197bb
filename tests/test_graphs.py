import random
from collections import Counter
from itertools import combinations_with_replacement

import pytest

from tests.compare import sort_rows, rows_of
from touchline.operators.components import connected_components
from touchline.operators.cooccurrence import count_co_occurrences
from touchline.session import overridden


def compute_expected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (node, min(component), len(component)) for node, component in components.items()
    )


@pytest.mark.usefixtures("busy_keys_split")
def test_connected_components_across_many_small_blocks(spark):
    rng = random.Random(0)
    edges = [
        *((f"chain{i:03}", f"chain{i + 1:03}") for i in range(300)),
        *(("hub", f"spoke{i}") for i in range(300)),
        *((f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(250)),
        *[("alone", "alone"), ("twin", "")] * 100,
    ]
    edges_df = spark.createDataFrame([*edges, ("dangling", None)], "a string, b string")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert rows_of(
            connected_components(edges_df, "a", "b", edges_per_block=25)
        ) == compute_expected_components(edges)


def test_co_occurrences_across_multiple_matrix_products(spark):
    rng = random.Random(0)
    baskets = [rng.sample(range(-2000, 2000), rng.randrange(6)) for _ in range(900)] * 2
    expected = Counter(
        pair
        for basket in baskets
        for pair in combinations_with_replacement(sorted(basket), 2)
    )
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "items array<long>"
    ).coalesce(1)
    assert rows_of(count_co_occurrences(baskets_df, "items")) == sort_rows(
        (*pair, count) for pair, count in expected.items()
    )
