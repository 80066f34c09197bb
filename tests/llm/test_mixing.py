import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.llm.corpus import create_documents_df
from touchline.llm import queries, rounding
from touchline.llm.columns import word_count
from touchline.llm.mixing import (
    compute_capped_targets,
    compute_mix,
    resample_documents,
    assign_cyclic_weights,
)


def generate_corpus_rows() -> list[tuple]:
    """Generate documents of widely varying length in two languages, from one large, two small and a null source."""
    rng = random.Random(0)
    sources = ["big"] * 900 + ["mid"] * 300 + [None] * 200 + ["tiny"] * 5
    return [
        (
            doc_id,
            "w " * int(rng.lognormvariate(3, 1) + 1),
            rng.choice(["en", "en", "de"]),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


def collect_mix_decisions(mixed):
    decisions = (
        mixed.select("doc_id", "source", "lang", "mix.*")
        .toPandas()
        .fillna({"source": "null"})
    )
    return decisions.assign(
        taken=decisions["size"] * decisions["copies"],
        expected=decisions["size"] * decisions["rate"],
    )


def test_excess_over_cap_is_redistributed_iteratively():
    sizes = np.array([10.0, 100, 890, 0, 50])
    weights = np.array([5.0, 2, 1, 5, 0])
    assert compute_capped_targets(sizes, weights, 1000, 3).tolist() == [
        30,
        300,
        670,
        0,
        0,
    ]
    assert compute_capped_targets(sizes, weights, 9000, 3).tolist() == [
        30,
        300,
        2670,
        0,
        0,
    ]


def test_weights_are_assigned_in_code_point_order_with_null_last(spark):
    corpus = create_documents_df(
        spark,
        [(1, "", "", source) for source in [None, "b", "B", "\U0001f600", "～", "b"]],
    )
    assert assign_cyclic_weights(corpus, "source", (5, 2, 1)) == {
        "B": 5,
        "b": 2,
        "～": 1,
        "\U0001f600": 5,
        None: 2,
    }


def test_rates_are_exponentially_tilted_and_meet_targets_regardless_of_partitioning(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(rounding, "CUT_PLACES", 250)
    edge_case_rows = [
        (2000, None, "en", "big"),
        (2001, " \n", "en", "empty"),
        (2002, "w", "en", "unlisted"),
    ]
    rows = [
        *generate_corpus_rows(),
        *edge_case_rows,
        (None, "w " * 3000, None, "big"),
        *[(2003, "w w", "en", "mid")] * 3,
    ]
    weights = {"source": {"big": 1, "mid": 2, None: 1, "tiny": 5, "empty": 1}}
    mixed, reordered = (
        compute_mix(create_documents_df(spark, input_rows), weights, word_count("text"))
        for input_rows in (rows, rows[::-1])
    )
    assert (
        rows_of(mixed) == rows_of(reordered)
        and mixed.columns == create_documents_df(spark, []).columns
    )

    decisions = collect_mix_decisions(mixed)
    assert (
        len(decisions) == len(rows)
        and ((decisions["copies"] - decisions["rate"]).abs() < 1).all()
    )
    assert decisions[decisions["doc_id"].between(2000, 2002)]["copies"].tolist() == [
        0,
        0,
        0,
    ]
    assert (
        set(decisions[decisions["source"] == "tiny"]["copies"])
        == {3}
        == {decisions["copies"].max()}
    )
    for _, source_rows in decisions.groupby("source"):
        target = source_rows["source_target"].iloc[0]
        assert source_rows["expected"].sum() == pytest.approx(target, rel=1e-6)
        assert abs(source_rows["taken"].sum() - target) <= 0.02 * target
        uncapped = source_rows[source_rows["rate"].between(1e-200, 2.999)]
        assert np.allclose(np.diff(np.log(uncapped["rate"]) / uncapped["size"]), 0)

    resampled = resample_documents(mixed)
    assert resampled.columns == mixed.drop("mix").columns
    assert (
        resampled.agg(F.sum(word_count("text"))).first()[0] == decisions["taken"].sum()
    )
    resampled.explain()
    assert not any(
        node in capsys.readouterr().out for node in ("Python", "Arrow", "RDD")
    )


def test_balancing_two_columns_matches_iterative_proportional_fitting(spark):
    weights = {"source": {"big": 2, "mid": 1, None: 1}, "lang": {"en": 1, "de": 1}}
    decisions = collect_mix_decisions(
        compute_mix(
            create_documents_df(spark, generate_corpus_rows()),
            weights,
            word_count("text"),
            budget=0.5,
            unit="token",
        )
    )
    decisions = decisions[decisions["source"] != "tiny"]
    rates = np.ones(len(decisions))
    for column in ["source", "lang"] * 30:
        rates *= decisions[f"{column}_target"] / (decisions["size"] * rates).groupby(
            decisions[column]
        ).transform("sum")
    assert np.allclose(decisions["rate"], rates, rtol=1e-4)


def test_conflicting_targets_raise_value_error(spark):
    corpus = create_documents_df(
        spark, [(1, "w", "en", "a"), (2, "w", "de", "b")], partitions=1
    )
    with pytest.raises(ValueError, match="meet all targets"):
        compute_mix(
            corpus,
            {"source": {"a": 1, "b": 0}, "lang": {"en": 1, "de": 1}},
            word_count("text"),
        )


def test_empty_input_returns_empty_mix(spark):
    assert (
        compute_mix(
            create_documents_df(spark, []), {"source": {}}, word_count("text")
        ).collect()
        == []
    )


def test_query_allocates_full_word_budget_by_source_weight(spark, small_tables):
    sources = spark.read.parquet(f"{small_tables}/documents.parquet").select(
        "doc_id", "source"
    )
    decisions = (
        queries.source_mix(spark, small_tables).join(sources, "doc_id").toPandas()
    )
    by_source = decisions.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    weights = np.resize([5, 2, 1], len(by_source))
    assert np.allclose(
        by_source["target"], decisions["size"].sum() * weights / weights.sum()
    )
    assert (by_source["size"] == by_source["source_size"]).all() and (
        decisions["taken"] <= 3 * decisions["size"]
    ).all()
    assert np.allclose(by_source["taken"], by_source["target"], rtol=0.05)
