"""Tests for query plan scalability (skew handling, shuffles and scans) rather than query results."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.compare import rows_of
from touchline.analytics import sketches
from touchline.operators import skew
from touchline.operators.attribution import attribute, last_touch
from touchline.operators.dedupe import dedupe_clicks
from touchline.operators.exposure import count_exposure, potential_attributions
from touchline.operators.logs import USER_ADVERTISER_KEY
from touchline.operators.skew import (
    BROADCAST_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    broadcast_if_small,
    find_hot_keys,
)
from touchline.session import overridden
from touchline.sources.tables import read_logs

NUM_ROWS = 300_000


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed_clicks(spark):
    """Yield a click log in which a third of the rows form one continuous click chain from a single device."""
    user_id = when(col("id") % 3 == 0, "stuck").otherwise(
        (col("id") % 10_000).cast("string")
    )
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden(spark, settings):
        yield spark.range(NUM_ROWS).select(
            (col("id") * 15).alias("timestamp"),
            user_id.alias("event_id"),
            lit(1).alias("advertiser_id"),
            user_id.alias("user_id"),
            lit("click").alias("event_type"),
        )


def count_rows_per_partition(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def get_max_partition_share(df) -> float:
    counts = count_rows_per_partition(df)
    return max(counts) / sum(counts)


def test_detects_only_skewed_key_as_hot(skewed_clicks):
    hot_keys = find_hot_keys(USER_ADVERTISER_KEY, skewed_clicks)
    assert rows_of(hot_keys.split(skewed_clicks)[1].select("user_id").distinct()) == [
        ("stuck",)
    ]
    assert not find_hot_keys(
        USER_ADVERTISER_KEY, skewed_clicks.filter("user_id != 'stuck'")
    )


def test_hot_key_threshold_is_relative_to_partition_size_of_each_log(
    spark, skewed_clicks
):
    uniform_df = spark.range(20 * NUM_ROWS).select(
        col("id").cast("string").alias("user_id"), lit(1).alias("advertiser_id")
    )
    assert find_hot_keys(USER_ADVERTISER_KEY, skewed_clicks, uniform_df)
    assert not find_hot_keys(
        USER_ADVERTISER_KEY,
        skewed_clicks.select(*USER_ADVERTISER_KEY).union(uniform_df),
    )


def test_deduplication_spreads_hot_key_across_partitions(skewed_clicks):
    assert get_max_partition_share(dedupe_clicks(skewed_clicks)) < 0.06


def test_attribution_spreads_hot_key_across_partitions(skewed_clicks):
    assert (
        get_max_partition_share(
            last_touch(skewed_clicks, skewed_clicks.drop("event_type"))
        )
        < 0.06
    )


def test_aqe_coalescing_does_not_reintroduce_skew(spark, skewed_clicks):
    hot_clicks = skewed_clicks.filter("user_id = 'stuck'")
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": True}):
        assert (
            get_max_partition_share(
                last_touch(hot_clicks, hot_clicks.drop("event_type"))
            )
            < 0.06
        )


def test_join_spreads_hot_key_across_partitions(spark, skewed_clicks):
    totals = skewed_clicks.groupBy(*USER_ADVERTISER_KEY).count()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined = find_hot_keys(USER_ADVERTISER_KEY, skewed_clicks).join(
            skewed_clicks.repartition(32, "timestamp"), totals
        )
        assert get_max_partition_share(joined) < 0.06
        assert joined.count() == NUM_ROWS


def test_attribution_plan_has_two_shuffles_and_no_python_udfs(
    spark, tiny_tables, capsys
):
    plan = get_query_plan(attribute(*read_logs(spark, tiny_tables)), capsys)
    assert plan.count("Exchange") == 2
    assert not any(node in plan for node in ("Python", "Arrow", "ExistingRDD", "Join"))
    assert "creative_id" not in plan and "delivery_day" not in plan


def test_table_over_row_limit_is_not_broadcast(spark, capsys):
    df = spark.range(100)
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, BROADCAST_ROWS_SETTING: 100}
    ):
        assert "Broadcast" in get_query_plan(
            spark.range(5).join(broadcast_if_small(df, 100), "id"), capsys
        )
        assert "Broadcast" not in get_query_plan(
            spark.range(5).join(broadcast_if_small(df, 101), "id"), capsys
        )


def create_single_user_log(spark, num_rows, timestamp_expr, event_id_expr="id"):
    return spark.range(num_rows).selectExpr(
        f"CAST({timestamp_expr} AS BIGINT) AS timestamp",
        f"CAST({event_id_expr} AS STRING) AS event_id",
        "1 AS advertiser_id",
        "'u' AS user_id",
        "'visit' AS event_type",
    )


@pytest.mark.parametrize(
    "event_time, event_id, impression_time, pairs, broadcast_bytes",
    [
        (
            "4 * id + 1",
            "id",
            "3 * id",
            sum((4 * i + 3) // 3 for i in range(600)),
            "10m",
        ),
        ("id + 1", "id", "0", 600 * 800, -1),
        ("1", "0", "0", 600 * 800, "10m"),
    ],
    ids=["interleaved", "impressions in one second", "copies on both sides"],
)
def test_hot_key_pairs_are_spread_across_partitions(
    spark, event_time, event_id, impression_time, pairs, broadcast_bytes
):
    logs = create_single_user_log(
        spark, 600, event_time, event_id
    ), create_single_user_log(spark, 800, impression_time).drop("event_type")
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
    }
    with overridden(spark, {**settings, HOT_KEY_ROWS_SETTING: 500}):
        counts = count_rows_per_partition(potential_attributions(*logs))
    assert sum(counts) == pairs and max(counts) < pairs / 10


@pytest.mark.parametrize("time, event_id", [("0", "id"), ("NULL", "0")])
def test_events_with_same_timestamp_are_spread_across_partitions(spark, time, event_id):
    logs = create_single_user_log(
        spark, 20_000, time, event_id
    ), create_single_user_log(spark, 10, "id - 5").drop("event_type")
    with overridden(
        spark, {"spark.sql.shuffle.partitions": 32, HOT_KEY_ROWS_SETTING: 5000}
    ):
        counts = count_rows_per_partition(count_exposure(*logs))
    assert sum(counts) == 20_000 and max(counts) < 2000


def test_splits_hot_keys_when_count_exceeds_list_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "LISTED_HOT_KEYS", 3)
    df = spark.range(70).selectExpr("nullif(IF(id < 60, id % 6, id), 0) AS key")
    with overridden(spark, {HOT_KEY_ROWS_SETTING: 10}):
        hot_keys = find_hot_keys(["key"], df)
    assert hot_keys.count == 6 and [
        split_df.count() for split_df in hot_keys.split(df)
    ] == [10, 60]
    assert hot_keys.join(df, df.distinct(), "semi").count() == 60


def test_hot_key_profile_is_cached_for_same_tables(spark, tiny_tables, small_tables):
    table_dirs = tiny_tables, small_tables, tiny_tables
    first, other, cached = (
        find_hot_keys(USER_ADVERTISER_KEY, *read_logs(spark, path))
        for path in table_dirs
    )
    assert cached is first and other is not first


def test_hot_key_plan_pushes_down_filters_and_has_fixed_scan_count(
    spark, small_tables, capsys
):
    with overridden(
        spark, {HOT_KEY_ROWS_SETTING: 2000, "spark.sql.maxMetadataStringLength": 1000}
    ):
        attributions = attribute(*read_logs(spark, small_tables))
        attributions.collect()
        scans = [
            line
            for line in get_query_plan(attributions, capsys)
            .partition("Initial")[0]
            .splitlines()
            if "Scan" in line
        ]
    assert sum("ad_impressions" in scan for scan in scans) == 2
    assert sum("ad_events" in scan for scan in scans) == 5
    assert (
        sum(
            "EqualNullSafe(user_id,00000000-" in scan.partition("PushedFilters")[2]
            for scan in scans
        )
        == 4
    )


@pytest.mark.parametrize("partitions", [4, 40])
def test_sketch_intersection_uses_nearly_all_partitions(spark, partitions):
    impressions = spark.range(120).selectExpr("id AS advertiser_id", "'u' AS user_id")
    with overridden(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert (
            len(sketches.estimate_overlap(impressions).inputFiles()) >= 0.9 * partitions
        )
