import pytest

from tests.compare import rows_of
from tests.faults import inject_commit_failure
from tests.hostile_data import DAY, START
from tests.logs import (
    create_log_dfs,
    date_at_offset,
    event,
    impression,
    create_impressions_df,
    create_table_df,
)
from touchline.operators.attribution import attribute
from touchline.plans.backfill import backfill, daily_report_table
from touchline.plans.impression_history import (
    create_history,
    history_table,
    merge_deliveries,
)
from touchline.plans.retargeting import export_audience, read_audience
from touchline.plans.upsert import apply_deliveries, attribution_table
from touchline.sources.tables import read_logs


def test_merge_recovers_from_commit_failure_and_counts_each_line_once(spark, tmp_path):
    history = history_table(spark, str(tmp_path))
    create_history(
        history,
        create_impressions_df(
            spark, [impression(5, creative=None), impression(6), impression(START)]
        ),
    )
    original_rows = rows_of(history.read())
    first_file = [
        ("a.csv", line_number, line, date_at_offset(1))
        for line_number, line in enumerate(["5,1,,u", "7,1,1,u", "7,1,1,u"], 1)
    ]

    def merge(lines):
        return rows_of(
            merge_deliveries(history, create_table_df(spark, "impression_lines", lines))
        )

    with inject_commit_failure(), pytest.raises(InterruptedError):
        merge(first_file)
    assert rows_of(history.read()) == original_rows

    updated_row = (5, 1, None, "u", "update", date_at_offset(0), date_at_offset(1), 2)
    inserted_row = (7, 1, 1, "u", "insert", date_at_offset(1), date_at_offset(1), 2)
    assert merge(first_file[:1]) == [updated_row]
    assert merge(first_file) == [updated_row, inserted_row]
    version = history.next_version()
    assert merge(first_file) == [updated_row, inserted_row]
    assert history.next_version() == version
    assert merge([("b.csv", 1, "7,1,1,u", date_at_offset(2))]) == [
        (7, 1, 1, "u", "update", date_at_offset(1), date_at_offset(2), 3)
    ]
    assert rows_of(history.read().select("timestamp", "copies")) == [
        (5, 2),
        (6, 1),
        (7, 3),
        (START, 1),
    ]


@pytest.mark.usefixtures("busy_keys_split")
def test_upsert_matches_full_recompute_and_is_idempotent(
    spark, hostile_tables, tmp_path
):
    logs = read_logs(spark, hostile_tables)
    since = date_at_offset(20)
    table = attribution_table(spark, str(tmp_path))
    table.replace(
        attribute(*(log_df.filter(log_df.delivery_day < since) for log_df in logs))
    )

    changes_df = apply_deliveries(table, *logs, since)
    assert rows_of(changes_df.select("action").distinct()) == [
        ("delete",),
        ("insert",),
        ("update",),
    ]
    assert rows_of(table.read()) == rows_of(attribute(*logs))

    version = table.next_version()
    assert apply_deliveries(table, *logs, since).isEmpty()
    assert table.next_version() == version


def test_upsert_initializes_new_table_from_all_deliveries(spark, tmp_path):
    table = attribution_table(spark, str(tmp_path))
    apply_deliveries(
        table,
        *create_log_dfs(spark, [event(5)], [impression(1)]),
        since=date_at_offset(9),
    )
    assert rows_of(table.read()) == [(1, "u", "click", 1, 5)]


def test_upsert_matches_existing_rows_when_logs_have_narrower_id_type(spark, tmp_path):
    logs = create_log_dfs(
        spark, [event(30, "visit")], [impression(10), impression(20, delivered=1)]
    )
    logs = [
        log_df.withColumn("advertiser_id", log_df.advertiser_id.cast("int"))
        for log_df in logs
    ]
    table = attribution_table(spark, str(tmp_path))
    table.replace(
        attribute(
            *(log_df.filter(log_df.delivery_day < date_at_offset(1)) for log_df in logs)
        )
    )
    assert [
        row[3:5] for row in rows_of(apply_deliveries(table, *logs, date_at_offset(1)))
    ] == [(10, "delete"), (20, "insert")]
    assert rows_of(table.read()) == [(1, "u", "visit", 20, 30)]


def test_upsert_catches_up_skipped_day_without_processed_deliveries(spark, tmp_path):
    table = attribution_table(spark, str(tmp_path))
    apply_deliveries(
        table,
        *create_log_dfs(spark, [event(15, "visit")], [impression(10)]),
        date_at_offset(0),
    )
    new_events = [event(20, "visit", delivered=2), event(30, "purchase", delivered=1)]
    apply_deliveries(table, *create_log_dfs(spark, new_events, []), date_at_offset(2))
    assert rows_of(table.read()) == [
        (1, "u", "purchase", 10, 30),
        (1, "u", "visit", 10, 15),
    ]


def create_daily_visit_logs(spark, day_offsets, users=("u",)):
    """Create logs with one visit per user on each given day, each preceded by an impression the previous evening."""
    events = [
        event(START + offset * DAY, "visit", user)
        for offset in day_offsets
        for user in users
    ]
    impressions = [
        impression(START + offset * DAY - 1, user)
        for offset in day_offsets
        for user in users
    ]
    return *create_log_dfs(spark, events, impressions), create_table_df(
        spark, "advertisers", []
    )


def test_interrupted_backfill_resumes_with_missing_days(spark, tmp_path):
    table = daily_report_table(spark, str(tmp_path))
    inputs = create_daily_visit_logs(spark, range(3))
    with inject_commit_failure(after=1), pytest.raises(InterruptedError):
        backfill(table, *inputs, days_per_commit=2)
    assert rows_of(table.read().select("day")) == [
        (date_at_offset(0),),
        (date_at_offset(1),),
    ]

    assert backfill(table, *inputs, resume=True) == [date_at_offset(2)]
    assert rows_of(table.read()) == [
        (date_at_offset(offset), 1, "visit", 1, 1) for offset in range(3)
    ]
    assert {partition_dir.name for partition_dir in tmp_path.rglob("day=*")} == {
        f"day={date_at_offset(offset)}" for offset in range(3)
    }


def test_backfill_rerun_overwrites_only_requested_date_range(spark, tmp_path):
    table = daily_report_table(spark, str(tmp_path))
    backfill(table, *create_daily_visit_logs(spark, range(4)))
    backfill(
        table,
        *create_daily_visit_logs(spark, [0, 2, 3], users=("u", "v")),
        first_day=date_at_offset(1),
        last_day=date_at_offset(2),
    )
    assert rows_of(table.read().select("day", "users")) == [
        (date_at_offset(0), 1),
        (date_at_offset(2), 2),
        (date_at_offset(3), 1),
    ]


def test_export_overwrites_previous_output_for_all_readers(spark, tmp_path):
    path = tmp_path / "audience"
    impressions = [impression(1, advertiser=1), impression(1, advertiser=2)]
    responses = [event(5, advertiser=1), event(5, "visit", advertiser=2)]

    def export_and_list_partitions(events):
        export_audience(*create_log_dfs(spark, events, impressions), str(path))
        return sorted(entry.name for entry in path.iterdir() if entry.is_dir())

    assert export_and_list_partitions(responses) == [
        "advertiser_id=1",
        "advertiser_id=2",
    ]
    assert export_and_list_partitions(
        [*responses, event(5, "purchase", advertiser=2)]
    ) == ["advertiser_id=1"]
    assert rows_of(spark.read.parquet(str(path))) == [("u", 1, 5, 1)]
    assert rows_of(read_audience(spark, str(path))) == [(1, "u", 1, 5)]


def test_export_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        export_audience(*create_log_dfs(spark, [], []), str(tmp_path))
