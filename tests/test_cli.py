import pytest

from tests.logs import event, create_events_df
from touchline.cli import main

PUBLISH_ARGS = ["publish", "--events", "e", "--impressions", "i", "--output", "o"]


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        PUBLISH_ARGS[:-2],
        [*PUBLISH_ARGS[:-1], ""],
        [*PUBLISH_ARGS, "--colour", "red"],
        [*PUBLISH_ARGS, "--partitions", "0"],
        ["query", "no_such_query", "--data", "d"],
        ["backfill", "--data", "d", "--table", "t", "--first-day", "yesterday"],
        [
            "backfill",
            "--data",
            "d",
            "--table",
            "t",
            "--first-day",
            "2025-04-01",
            "--last-day",
            "2025-03-01",
        ],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


@pytest.mark.usefixtures("spark")
def test_publish_uses_custom_repeat_range(tmp_path):
    (tmp_path / "events").write_text("2,e,1,u,click\n9,e,1,u,click\n")
    (tmp_path / "impressions").write_text("1,1,1,u\n8,1,1,u\n")
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("events", "impressions", "output")
    ]
    main(["publish", *path_args, "--repeat-range=5"])
    assert (tmp_path / "output/processed/count_of_events.csv").read_text().splitlines()[
        1:
    ] == ["1,click,2"]


def test_query_writes_parquet_output(spark, tiny_tables, tmp_path):
    main(
        [
            "query",
            "event_id_conflicts",
            "--data",
            tiny_tables,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0


def test_stream_resumes_from_checkpoint(spark, tmp_path, capsys):
    for time in (0, 100):
        create_events_df(spark, [event(time), event(time + 1)]).write.mode(
            "append"
        ).parquet(f"{tmp_path}/ad_events.parquet")
        main(
            [
                "stream",
                "kept-clicks",
                "--data",
                str(tmp_path),
                "--folder",
                f"{tmp_path}/job",
            ]
        )
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        "1",
        "2",
    ]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "command", [["upsert", "--since=2025-01-01"], ["backfill", "--resume"]]
)
def test_maintenance_job_rerun_is_noop(tiny_tables, tmp_path, capsys, command):
    for _ in range(2):
        main([*command, "--data", tiny_tables, "--table", str(tmp_path)])
    first_count, second_count = (
        int(line.split()[0]) for line in capsys.readouterr().out.splitlines()
    )
    assert first_count > 0 and second_count == 0


@pytest.mark.usefixtures("spark")
def test_merge_rerun_reports_same_count_without_new_commit(
    tiny_tables, tmp_path, capsys
):
    for _ in range(2):
        main(["merge-impressions", "--data", tiny_tables, "--table", str(tmp_path)])
        assert len(list(tmp_path.glob("commits/0*"))) == 2
    first_count, second_count = (
        int(line.split()[0]) for line in capsys.readouterr().out.splitlines()
    )
    assert first_count == second_count > 0


def test_validate_accepts_or_quarantines_every_line(spark, tiny_tables, tmp_path):
    main(["validate", "event", "--data", tiny_tables, "--output", str(tmp_path)])
    row_counts = [
        spark.read.parquet(f"{tmp_path}/{name}/event").count()
        for name in ("accepted", "quarantine")
    ]
    assert (
        all(row_counts)
        and sum(row_counts)
        == spark.read.parquet(f"{tiny_tables}/event_lines.parquet").count()
    )
