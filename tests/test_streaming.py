"""Streaming jobs must match the batch result regardless of arrival order or point of failure."""

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from tests.compare import assert_matches_sql, rows_of
from tests.faults import inject_commit_failure
from tests.hostile_data import DAY, START
from tests.logs import create_log_dfs, event, create_events_df, impression
from touchline.sources.feeds import read_feed_stream
from touchline.sources.tables import read_creatives, read_table
from touchline.streaming import sql
from touchline.streaming.attribution import LiveAttributions, LiveReports
from touchline.streaming.clicks import ClickBursts, DedupedClicks, UnmatchedClicks
from touchline.streaming.loading import EventLoader
from touchline.streaming.replay import (
    deliver_logs,
    delivery_batch_filters,
    replay_tables,
)
from touchline.streaming.sessions import UserSessions
from touchline.streaming.spend import HourlySpend

BOTH_LOGS = ["ad_events", "ad_impressions"]
JOBS = {
    DedupedClicks: (["ad_events"], sql.STREAM_DEDUPE_CLICKS),
    ClickBursts: (["ad_events"], sql.STREAM_CLICK_BURSTS),
    HourlySpend: (["ad_impressions"], sql.STREAM_HOURLY_SPEND),
    LiveAttributions: (BOTH_LOGS, sql.STREAM_EFFECTIVE_ATTRIBUTION),
    LiveReports: (BOTH_LOGS, sql.STREAM_ATTRIBUTION_REPORTS),
    UnmatchedClicks: (BOTH_LOGS, sql.STREAM_UNMATCHED_CLICKS),
    UserSessions: (BOTH_LOGS, sql.STREAM_USER_SESSIONS),
}


@pytest.mark.usefixtures("busy_keys_split")
@pytest.mark.parametrize("job_type", JOBS)
def test_matches_batch_result_after_out_of_order_input_and_commit_failure(
    spark, hostile_tables, tmp_path, job_type
):
    table_names, reference_sql = JOBS[job_type]
    lookup_tables = (
        [read_creatives(spark, hostile_tables)] if job_type is HourlySpend else []
    )
    logs = [read_table(spark, hostile_tables, name) for name in table_names]

    def create_job():
        return job_type(spark, str(tmp_path), *lookup_tables)

    def deliver_bucket(bucket):
        deliver_logs(
            create_job(),
            *(log.filter(pmod(F.hash(*log.columns), 3) == bucket) for log in logs),
        )

    deliver_bucket(0)
    with inject_commit_failure(of_table=create_job().result.path), pytest.raises(
        StreamingQueryException
    ):
        deliver_bucket(1)
    deliver_bucket(2)
    assert_matches_sql(
        create_job().result.read().drop("cpm_total"), reference_sql, hostile_tables
    )


def test_streams_day_partitioned_table_in_place_in_multiple_batches(
    spark, tiny_tables, tmp_path
):
    for name in BOTH_LOGS:
        read_table(spark, tiny_tables, name).write.partitionBy("delivery_day").parquet(
            f"{tmp_path}/{name}.parquet"
        )
    job = LiveReports(spark, f"{tmp_path}/job")
    assert_matches_sql(
        replay_tables(job, str(tmp_path), *BOTH_LOGS),
        sql.STREAM_ATTRIBUTION_REPORTS,
        tiny_tables,
    )
    assert job.result.next_version() == 3
    assert not (tmp_path / "job/inbox").exists()


@pytest.mark.parametrize(
    "days_per_batch, parts", [(1, [[0], [1], [5], [6]]), (9, [[0, 1], [5, 6]])]
)
def test_batch_filters_cover_each_delivery_day_once(spark, days_per_batch, parts):
    log = create_events_df(spark, [event(day, delivered=day) for day in (0, 1, 5, 6)])
    assert [
        [row[0] for row in rows_of(log.filter(predicate))]
        for predicate in delivery_batch_filters([log], days_per_batch)
    ] == parts


@pytest.mark.parametrize("job_type", [LiveAttributions, UserSessions, HourlySpend])
def test_single_row_batch_reads_under_five_percent_of_stored_rows(
    spark, small_tables, tmp_path, job_type
):
    table_names, _ = JOBS[job_type]
    job = job_type(
        spark,
        str(tmp_path),
        *([read_creatives(spark, small_tables)] if job_type is HourlySpend else []),
    )
    deliver_logs(job, *(read_table(spark, small_tables, name) for name in table_names))
    row_counts = {
        file: pq.read_metadata(file).num_rows
        for file in tmp_path.glob("**/rows/**/*.parquet")
    }

    single_row_batch = dict(
        zip(BOTH_LOGS, create_log_dfs(spark, [], [impression(START + 40 * DAY)]))
    )
    with mock.patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=DataFrameReader.parquet
    ) as read_spy:
        deliver_logs(job, *(single_row_batch[name] for name in table_names))
    read_paths = {path for call in read_spy.call_args_list for path in call.args[1:]}
    assert (
        0
        < sum(
            count
            for file, count in row_counts.items()
            if str(file.parent) in read_paths
        )
        < sum(row_counts.values()) / 20
    )
    assert not (tmp_path / "progress/state").exists()


def test_late_impression_updates_attribution_with_int32_ids(spark, tmp_path):
    job = LiveAttributions(spark, str(tmp_path))
    for events, impressions in [
        ([event(30, "visit")], [impression(10)]),
        ([event(40, "visit")], [impression(20)]),
    ]:
        logs = create_log_dfs(spark, events, impressions)
        deliver_logs(
            job,
            *(
                log.withColumn("advertiser_id", log.advertiser_id.cast("int"))
                for log in logs
            ),
        )
    assert rows_of(job.result.read()) == [(1, "u", "visit", 20, 30)]


def test_loader_deduplicates_redelivered_rows_after_commit_failure(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = EventLoader(spark, f"{tmp_path}/job")

    def ingest_file(file_name, text):
        (input_dir / file_name).write_text(text)
        job.start(read_feed_stream(spark, "event", str(input_dir))).awaitTermination()

    ingest_file("a.csv", "1,,1,u,click\n1,,1,u,click\n2,e,1,,visit\n")
    with inject_commit_failure(of_table=job.result.path), pytest.raises(
        StreamingQueryException
    ):
        ingest_file("b.csv", "1,,1,u,click\n3,e,1,u,visit\n2,e,1,,visit\n")
    ingest_file("c.csv", "3,e,1,u,visit\n")
    assert rows_of(job.result.read()) == [
        (1, None, 1, "u", "click"),
        (3, "e", 1, "u", "visit"),
    ]
    assert rows_of(job.quarantine.read()) == [(2, "e", 1, None, "visit", 2)]


def test_rejects_existing_results_without_checkpoint(spark, tmp_path):
    job = DedupedClicks(spark, str(tmp_path))
    job.result.write(create_events_df(spark, [event(0)]))
    with pytest.raises(RuntimeError, match="no saved progress"):
        deliver_logs(job, create_events_df(spark, [event(100)]))


def test_late_click_recomputes_deduplication(spark, tmp_path):
    job = DedupedClicks(spark, str(tmp_path))

    def process_clicks(*timestamps):
        deliver_logs(job, create_events_df(spark, map(event, timestamps)))
        return [row[0] for row in rows_of(job.result.read())]

    assert process_clicks(50, 100) == [50]
    assert process_clicks(0) == [0, 100]
    assert process_clicks(160, 161) == [0, 100, 161]


def test_reports_quarantine_late_rows_and_retract_stale_counts(spark, tmp_path):
    job = LiveReports(spark, str(tmp_path))
    deliver_logs(
        job, *create_log_dfs(spark, [event(START + 50)], [impression(START + 40)])
    )
    assert rows_of(job.result.read()) == [(1, "click", 1, 1)]

    late_events = [
        event(START + 30, delivered=3),
        event(START + 50, "visit", delivered=4),
    ]
    deliver_logs(
        job, *create_log_dfs(spark, late_events, [impression(START, delivered=4)])
    )
    assert rows_of(job.result.read()) == []
    assert rows_of(job.late_rows.read().select("feed", "timestamp")) == [
        ("event", START + 50),
        ("impression", START),
    ]


def test_late_row_merges_two_sessions(spark, tmp_path):
    job = UserSessions(spark, str(tmp_path))
    deliver_logs(
        job, *create_log_dfs(spark, [event(1800, "purchase")], [impression(0)])
    )
    assert job.result.read().count() == 2
    deliver_logs(job, *create_log_dfs(spark, [], [impression(1)]))
    assert rows_of(job.result.read()) == [("u", 0, 1800, 2, 1, 1)]
