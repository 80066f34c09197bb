"""Bound write amplification and rows per task as the input grows, using synthetic logs."""

import pyarrow.parquet as pq
import pytest

from tests.compare import rows_of
from tests.hostile_data import START
from tests.logs import (
    create_log_dfs,
    date_at_offset,
    event,
    impression,
    create_table_df,
)
from tests.writes import written_files
from touchline.models.response import predict_clicks, purchase_propensity
from touchline.models.touch_rates import learned_touch_credit
from touchline.operators.attribution import attribute, count_events_and_users
from touchline.operators.sizing import TASK_ROWS_SETTING
from touchline.operators.skew import BROADCAST_ROWS_SETTING
from touchline.plans.upsert import apply_deliveries, attribution_table
from touchline.session import overridden
from touchline.sinks import table as table_module
from touchline.sinks.grid import Grid
from touchline.sinks.table import StoredTable
from touchline.streaming.attribution import LiveAttributions, LiveReports
from touchline.streaming.clicks import UnmatchedClicks
from touchline.streaming.replay import deliver_logs
from touchline.streaming.sessions import UserSessions
from touchline.streaming.spend import HourlySpend

NUM_USERS = 100
NUM_IMPRESSIONS = 4000
TASK_ROWS = 500
GRID = Grid(buckets=2)


@pytest.fixture
def large_batches(spark):
    """Lower the broadcast threshold so that every batch exceeds it."""
    with overridden(spark, {BROADCAST_ROWS_SETTING: 1}):
        yield


@pytest.fixture
def small_tasks(spark):
    """Set a low rows-per-task target in a session with a single shuffle partition."""
    settings = {
        "spark.sql.shuffle.partitions": 1,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
    }
    with overridden(spark, {**settings, TASK_ROWS_SETTING: TASK_ROWS}):
        yield
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def create_delivery(spark, delivery_index, users=NUM_USERS, shown=NUM_IMPRESSIONS):
    """Create impressions ten seconds apart, then one click per user. Successive deliveries are offset by one second."""
    common_exprs = (
        f"md5(string(id % {users})) AS user_id",
        "1L AS advertiser_id",
        f"DATE '{date_at_offset(delivery_index)}' AS delivery_day",
    )
    click_exprs = (
        f"{START + 1000 + delivery_index}L AS timestamp",
        "'e' AS event_id",
        "'click' AS event_type",
    )
    impression_exprs = (
        f"{START + delivery_index} + id DIV {users} * 10 AS timestamp",
        "1L AS creative_id",
    )
    return spark.range(users).selectExpr(*click_exprs, *common_exprs), spark.range(
        shown
    ).selectExpr(*impression_exprs, *common_exprs)


def two_deliveries(spark):
    """Return two deliveries and their union. The second changes the attributions of half the users."""
    first = create_delivery(spark, 0)
    second = create_delivery(spark, 1, NUM_USERS // 2)
    return (
        first,
        second,
        [first_df.union(second_df) for first_df, second_df in zip(first, second)],
    )


def count_user_level_rows(files) -> int:
    return sum(file.rows for file in files if "user_id" in file.columns)


@pytest.mark.usefixtures("large_batches")
def test_live_attributions_write_large_batch_once_sorted_by_user(spark, tmp_path):
    first, second, logs = two_deliveries(spark)
    job = LiveAttributions(spark, str(tmp_path), GRID)
    deliver_logs(job, *first)
    with written_files() as files:
        deliver_logs(job, *second)
    assert rows_of(job.result.read()) == rows_of(attribute(*logs))
    assert NUM_IMPRESSIONS < count_user_level_rows(files) < 1.2 * NUM_IMPRESSIONS
    user_ids_per_file = [
        pq.ParquetFile(file).read()["user_id"].to_pylist()
        for file in tmp_path.glob("*/history/**/*.parquet")
    ]
    assert user_ids_per_file and all(
        user_ids == sorted(user_ids) for user_ids in user_ids_per_file
    )


def test_live_attributions_are_correct_after_history_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "COMMITS_PER_PARTITION", 1)
    job = LiveAttributions(spark, str(tmp_path), Grid(buckets=1))
    deliver_logs(
        job,
        *create_log_dfs(
            spark,
            [event(30), event(30, user="v")],
            [impression(10), impression(10, "v")],
        ),
    )
    deliver_logs(job, *create_log_dfs(spark, [], [impression(20)]))
    assert rows_of(job.result.read()) == [
        (1, "u", "click", 20, 30),
        (1, "v", "click", 10, 30),
    ]


@pytest.mark.usefixtures("large_batches")
def test_live_reports_write_large_batch_once_and_count_unaffected_users_once(
    spark, tmp_path
):
    first, second, logs = two_deliveries(spark)
    job = LiveReports(spark, str(tmp_path), grid=GRID)
    deliver_logs(job, *first)
    with written_files() as files:
        deliver_logs(job, *second)
    assert rows_of(job.result.read()) == rows_of(
        count_events_and_users(attribute(*logs))
    )
    assert NUM_IMPRESSIONS < count_user_level_rows(files) < 1.2 * NUM_IMPRESSIONS


@pytest.mark.usefixtures("large_batches")
def test_large_upsert_does_not_stage_copy_of_history(spark, tmp_path):
    first, _, logs = two_deliveries(spark)
    table = attribution_table(spark, str(tmp_path), GRID)
    table.replace(attribute(*first))
    with written_files() as files:
        assert apply_deliveries(table, *logs, date_at_offset(1)).count() == NUM_USERS
    assert rows_of(table.read()) == rows_of(attribute(*logs))
    assert count_user_level_rows(files) < 3.5 * NUM_IMPRESSIONS
    assert apply_deliveries(table, *logs, date_at_offset(1)).isEmpty()


@pytest.mark.parametrize("broadcast_rows", [1, 100], ids=["shuffled", "broadcast"])
def test_missing_rows_are_detected_despite_hash_collisions(
    spark, tmp_path, broadcast_rows
):
    table = StoredTable(spark, str(tmp_path), "one string, other string")
    table.write(spark.createDataFrame([("a", None), ("b", "b")], table.schema))
    # Spark's hash skips nulls, so the first two rows collide.
    incoming_df = spark.createDataFrame(
        [("a", None), (None, "a"), ("b", "b"), ("c", "c"), ("c", "c")], table.schema
    )
    with overridden(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        assert rows_of(table.lacking(incoming_df)) == [
            (None, "a"),
            ("c", "c"),
            ("c", "c"),
        ]


@pytest.mark.usefixtures("small_tasks")
def test_click_prediction_builds_features_in_bounded_tasks(spark):
    with written_files() as files:
        assert (
            predict_clicks(
                *create_delivery(spark, 0, users=NUM_IMPRESSIONS), START
            ).count()
            == NUM_IMPRESSIONS
        )
    assert (
        max(file.rows for file in files if "next_click" in file.columns) < 2 * TASK_ROWS
    )


def test_hourly_spend_clusters_staged_impressions_by_user(spark, tmp_path):
    _, impressions_df = create_delivery(spark, 0, users=5000, shown=50_000)
    job = HourlySpend(
        spark, str(tmp_path), create_table_df(spark, "creatives", []), GRID
    )
    with overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ), written_files() as files:
        deliver_logs(job, impressions_df.union(impressions_df))
    assert rows_of(job.result.read().select("impressions")) == [(50_000,)]
    assert sum(file.size for file in files) < 20 * 50_000


@pytest.mark.usefixtures("small_tasks")
def test_learned_credit_assigns_touch_positions_in_bounded_tasks(spark):
    events_df, impressions_df = create_delivery(spark, 0, users=NUM_IMPRESSIONS)
    with written_files() as files:
        credit_df = learned_touch_credit(
            events_df.replace("click", "purchase"),
            impressions_df,
            create_table_df(spark, "creatives", []),
        )
    assert rows_of(credit_df.groupBy("credit").count()) == [(1.0, NUM_IMPRESSIONS)]
    assert (
        max(
            file.rows
            for file in files
            if {"position", "timestamp"} <= set(file.columns)
        )
        < 2 * TASK_ROWS
    )


@pytest.mark.usefixtures("small_tasks")
def test_purchase_propensity_aggregates_pairs_in_bounded_tasks(spark):
    with written_files() as files:
        assert (
            purchase_propensity(
                *create_delivery(spark, 0, users=NUM_IMPRESSIONS), START + 2000
            ).count()
            == NUM_IMPRESSIONS
        )
    assert max(file.rows for file in files if "as_of" in file.columns) < 2 * TASK_ROWS


@pytest.mark.usefixtures("large_batches")
def test_sessions_write_only_changed_rows(spark, tmp_path):
    job = UserSessions(spark, str(tmp_path), grid=Grid(buckets=1))
    initial_rows = [
        (0, "joined"),
        (1800, "joined"),
        (0, "filled"),
        (9, "filled"),
        (0, "idle"),
    ]
    deliver_logs(
        job, *create_log_dfs(spark, [], [impression(*row) for row in initial_rows])
    )
    with written_files() as files:
        deliver_logs(
            job,
            *create_log_dfs(
                spark,
                [event(5, "purchase", user) for user in ("joined", "filled", "new")],
                [],
            ),
        )
    assert rows_of(job.result.read()) == [
        ("filled", 0, 9, 2, 1, 1),
        ("idle", 0, 0, 1, 0, 0),
        ("joined", 0, 1800, 2, 1, 1),
        ("new", 5, 5, 0, 1, 1),
    ]
    assert count_user_level_rows(files) == 5


@pytest.mark.usefixtures("large_batches")
def test_unmatched_clicks_do_not_stage_copy_of_batch(spark, tmp_path):
    job = UnmatchedClicks(spark, str(tmp_path), grid=Grid(buckets=1))
    deliver_logs(
        job,
        *create_log_dfs(
            spark, [event(1000, user=user) for user in ("idle", "resent", "u")], []
        ),
    )
    with written_files() as files:
        deliver_logs(
            job,
            *create_log_dfs(
                spark, [event(1000, user="resent")], map(impression, range(1000))
            ),
        )
    assert rows_of(job.result.read()) == [(1, "idle", 1000, 1), (1, "resent", 1000, 2)]
    assert count_user_level_rows(files) < 10
