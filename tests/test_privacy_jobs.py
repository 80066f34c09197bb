from tests.compare import rows_of
from tests.hostile_data import DAY, START
from tests.logs import (
    create_log_dfs,
    date_at_offset,
    event,
    impression,
    create_table_df,
)
from touchline.operators.attribution import attribute
from touchline.plans.erasure import create_store, erase_users
from touchline.plans.retention import attribute_after_expiry, expire_logs
from touchline.sinks.reports import read_report
from touchline.sources.tables import read_logs, read_table


def test_erasure_preserves_other_rows_recomputes_reports_and_is_idempotent(
    spark, tmp_path
):
    users = ["gone", "Gone", "Gone", None]
    logs = create_log_dfs(
        spark,
        [event(2, user=user) for user in users],
        [impression(1, user) for user in users],
    )
    requests_df = create_table_df(
        spark,
        "erasure_requests",
        [
            ("gone", date_at_offset(0)),
            ("gone", date_at_offset(1)),
            (None, date_at_offset(0)),
        ],
    )
    create_store(*logs, f"{tmp_path}/0")
    assert rows_of(read_report(spark, f"{tmp_path}/0/count_of_users")) == [
        (1, "click", 2)
    ]

    assert rows_of(erase_users(requests_df, f"{tmp_path}/0", f"{tmp_path}/1")) == [
        ("attributions", 1, "click", 2, 1, 2, 1),
        ("events", 1, "click", 4, 3, 2, 1),
        ("impressions", 1, None, 4, 3, 2, 1),
    ]
    assert (
        erase_users(requests_df, f"{tmp_path}/1", f"{tmp_path}/2")
        .filter("rows_after < rows_before")
        .isEmpty()
    )
    for retained_df, original_df in zip(read_logs(spark, f"{tmp_path}/2"), logs):
        assert rows_of(retained_df) == [
            row for row in rows_of(original_df) if "gone" not in row
        ]
    assert rows_of(read_table(spark, f"{tmp_path}/2", "attributions")) == [
        (1, "Gone", "click", 1, 2)
    ]
    for report in ("count_of_events", "count_of_users"):
        assert rows_of(read_report(spark, f"{tmp_path}/2/{report}")) == [
            (1, "click", 1)
        ]


def test_direct_and_incremental_expiry_preserve_post_cutoff_attributions(
    spark, hostile_tables, tmp_path
):
    # The cutoff falls within the stuck device's continuous sequence of clicks.
    cutoff = START + 9 * DAY + 1000
    state_df = expire_logs(spark, hostile_tables, f"{tmp_path}/direct", cutoff)
    retained_logs = read_logs(spark, f"{tmp_path}/direct")
    assert {row.kind for row in state_df.collect()} == {
        "impression",
        "claim",
        "open_click",
    }
    assert all(
        log_df.filter(log_df.timestamp < cutoff).isEmpty() for log_df in retained_logs
    )
    expected_df = attribute(*read_logs(spark, hostile_tables)).filter(
        f"event_timestamp >= {cutoff}"
    )
    assert rows_of(attribute_after_expiry(state_df, *retained_logs, cutoff)) == rows_of(
        expected_df
    )

    source_dir = hostile_tables
    for step, step_cutoff in enumerate([cutoff - 20, cutoff, cutoff]):
        incremental_state_df = expire_logs(
            spark, source_dir, f"{tmp_path}/{step}", step_cutoff
        )
        source_dir = f"{tmp_path}/{step}"
    assert rows_of(incremental_state_df) == rows_of(state_df)
    assert list(map(rows_of, read_logs(spark, source_dir))) == list(
        map(rows_of, retained_logs)
    )
