import operator
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tests.compare import sort_rows, rows_of
from touchline.operators.skew import find_hot_keys
from touchline.operators.timeline import (
    after,
    with_measures,
    at_or_after,
    at_or_before,
    before,
    ever,
    lookup_measures,
    running_measures,
    with_trailing_count,
)

SCHEMA = "key string, timestamp long, value long"
SPANS = {
    before: operator.lt,
    at_or_before: operator.le,
    after: operator.gt,
    at_or_after: operator.ge,
    ever: lambda fact_time, probe_time: True,
}
AGGREGATES = {F.min: min, F.max: max, F.sum: sum}
MEASURE_SPECS = [(span, aggregate) for span in SPANS for aggregate in AGGREGATES]
MEASURES = {
    f"m{i}": span(aggregate, "value")
    for i, (span, aggregate) in enumerate(MEASURE_SPECS)
}


def generate_slice_boundary_rows(rng, keys, num_rows):
    return [
        (
            rng.choice(keys),
            3600 * rng.randint(-8, 8) + rng.randint(-2, 1),
            rng.choice([None, *range(-20, 20)]),
        )
        for _ in range(num_rows)
    ]


def brute_force_measures(probes, facts):
    def compute_measure(probe, span, aggregate):
        values = [
            value
            for key, time, value in facts
            if key == probe[0] and SPANS[span](time, probe[1])
        ]
        values = [value for value in values if value is not None]
        return AGGREGATES[aggregate](values) if values else None

    return sort_rows(
        (*probe, *(compute_measure(probe, *spec) for spec in MEASURE_SPECS))
        for probe in probes
    )


@pytest.mark.usefixtures("either_route")
def test_lookup_measures_match_brute_force(spark):
    rng = random.Random(0)
    probes = 2 * generate_slice_boundary_rows(rng, ["a", "b", None, "no facts"], 150)
    facts = 2 * generate_slice_boundary_rows(
        rng, ["a", "a", "a", "b", None, "no probes"], 90
    )
    result = lookup_measures(
        spark.createDataFrame(probes, SCHEMA),
        spark.createDataFrame(facts, SCHEMA),
        ["key"],
        **MEASURES,
    )
    assert rows_of(result) == brute_force_measures(set(probes), facts)


@pytest.mark.usefixtures("either_route")
def test_running_measures_aggregate_duplicates_but_return_distinct_rows(spark):
    rows = 2 * generate_slice_boundary_rows(random.Random(1), ["a", "b", None], 120)
    result = running_measures(spark.createDataFrame(rows, SCHEMA), ["key"], **MEASURES)
    assert rows_of(result) == brute_force_measures(set(rows), rows)


@pytest.mark.usefixtures("either_route")
def test_with_measures_preserves_duplicate_rows(spark):
    rng = random.Random(2)
    rows = 2 * generate_slice_boundary_rows(rng, ["a", "b", "no facts"], 100)
    facts = generate_slice_boundary_rows(rng, ["a", "b"], 90)
    dfs = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(facts, SCHEMA)
    result = with_measures(*dfs, ["key"], find_hot_keys(["key"], *dfs), **MEASURES)
    assert rows_of(result) == brute_force_measures(rows, facts)


def test_rejects_non_mergeable_aggregates(spark):
    df = spark.createDataFrame([], SCHEMA)
    with pytest.raises(ValueError):
        lookup_measures(df, df, ["key"], mean=before(avg, "value"))


@pytest.mark.parametrize("seconds", [1, 2, 3600, 7201])
def test_trailing_count_matches_brute_force(spark, seconds):
    rows = generate_slice_boundary_rows(random.Random(seconds), ["a", None], 200)
    result = with_trailing_count(
        spark.createDataFrame(rows, SCHEMA), ["key"], seconds, "count"
    )
    expected = [
        (
            *row,
            sum(
                key == row[0] and 0 <= row[1] - time < seconds for key, time, _ in rows
            ),
        )
        for row in rows
    ]
    assert rows_of(result) == sort_rows(expected)
