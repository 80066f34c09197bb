import random

import numpy as np
import pytest
from pyspark.sql.functions import col, length, spark_partition_id

from tests.compare import sort_rows, rows_of
from tests.faults import simulate_shuffle_loss
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from touchline.llm import queries, sharding
from touchline.llm.sharding import histogram_sort, write_shards
from touchline.session import overridden


def shard_documents(spark, rows, num_shards, **kwargs):
    return histogram_sort(
        create_documents_df(spark, rows),
        [col("source")],
        length("text"),
        num_shards,
        **kwargs,
    )


def assert_sorted_without_gaps(sharded_df, input_rows):
    sharded_rows = rows_of(sharded_df.select("shard", "slot", "source", "doc_id"))
    assert [row[2:] for row in sharded_rows] == sort_rows(
        (row[3], row[0]) for row in input_rows
    )
    for previous, (shard, slot, *_) in zip([(None, None), *sharded_rows], sharded_rows):
        assert slot == (previous[1] + 1 if previous[0] == shard else 0)


def test_shards_are_balanced_within_tolerance_and_only_hot_key_is_split(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(sharding, "_PROBES_PER_PASS", (40, 40))
    rng = random.Random(0)
    sources = [
        rng.choice(["hot", f'ü"{rng.randrange(3000)}', f"\U0001f600{doc_id}"])
        for doc_id in range(6000)
    ]
    rows = [
        (doc_id, "w" * rng.randrange(40), None, source)
        for doc_id, source in enumerate([*sources, None, ""])
    ]
    with overridden(spark, {"spark.sql.shuffle.partitions": 20}):
        sharded_df = shard_documents(spark, rows, 7, tolerance=0.005)
    assert_sorted_without_gaps(sharded_df, rows)
    rows_before_loss = rows_of(sharded_df)
    simulate_shuffle_loss(spark)
    assert rows_of(sharded_df) == rows_before_loss

    sharded_pdf = sharded_df.withColumn("task", spark_partition_id()).toPandas()
    sizes = sharded_pdf["text"].str.len().groupby(sharded_pdf["shard"]).sum()
    assert np.abs(sizes.cumsum() / sizes.mean() - np.arange(1, 8)).max() <= 0.005
    assert sharded_pdf.groupby("source")["shard"].nunique().loc[
        lambda shard_counts: shard_counts > 1
    ].index.tolist() == ["hot"]
    assert sharded_pdf["task"].value_counts().max() < 0.08 * len(sharded_pdf)
    sharded_df.select("*").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not any(
        node in plan for node in ("Python", "Arrow", "RDD")
    )


@pytest.mark.parametrize("shards", [1, 20])
def test_edge_case_and_duplicate_rows_are_all_assigned_to_shards(spark, shards):
    rows = [
        (index % 3 or None, text, None, None)
        for index, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    sharded_df = shard_documents(spark, rows, shards)
    assert_sorted_without_gaps(sharded_df, rows)
    assert sharded_df.columns == [*create_documents_df(spark, []).columns, "slot"]
    assert sharded_df.where(~col("shard").between(0, shards - 1)).isEmpty()


def test_empty_input_returns_no_shards(spark):
    assert shard_documents(spark, [], 4).collect() == []


def test_each_shard_is_written_in_order_to_its_partition_directory(spark, tmp_path):
    rows = [(doc_id, "ww", None, str(doc_id % 10)) for doc_id in range(40)]
    write_shards(shard_documents(spark, rows, 2), f"{tmp_path}/out")
    second_shard_df = spark.read.parquet(f"{tmp_path}/out/shard=1").select(
        "slot", "source"
    )
    assert rows_of(second_shard_df) == list(enumerate(sorted("56789" * 4)))


def test_query_balances_bytes_and_colocates_identical_texts(spark, medium_tables):
    sharded_pdf = queries.balanced_shards(spark, medium_tables).toPandas()
    sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(16)) and sharded_pdf["doc_id"].is_unique
    assert (sizes - sizes.mean()).abs().max() <= max(
        0.01 * sizes.mean(), sharded_pdf["size"].max()
    )
    assert sharded_pdf.groupby(["text_crc32", "size"])["shard"].nunique().max() == 1
