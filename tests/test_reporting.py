import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from touchline.plans import queries, reporting
from touchline.plans.reporting import ReportJob, publish_reports, write_reports
from touchline.sinks.reports import publish_report

HEADER = "advertiser_id,event_type,count\n"
EVENTS = """timestamp,event_id,advertiser_id,user_id,event_type
20,a,10,ann,click
20,b,2,ann,visit
40,c,2,ann,visit
20,d,2,ann, visit
20,e,2,ann,"sign,up"
"""
IMPRESSIONS = "10,10,1,ann\n10,2,1,ann\n30,2,1,ann\n"
EXPECTED = {
    "count_of_events": HEADER + '2, visit,1\n2,"sign,up",1\n2,visit,2\n10,click,1\n',
    "count_of_users": HEADER + '2, visit,1\n2,"sign,up",1\n2,visit,1\n10,click,1\n',
}


@pytest.fixture
def job(tmp_path):
    (tmp_path / "events.csv").write_text(EVENTS)
    (tmp_path / "impressions.csv").write_text(IMPRESSIONS)
    return ReportJob(
        f"{tmp_path}/events.csv",
        f"{tmp_path}/impressions.csv",
        f"{tmp_path}/out",
        partitions=3,
    )


def read_single_file(report_dir: str) -> str:
    (file,) = Path(report_dir).glob("*.csv")
    return file.read_text()


def read_published_reports(job: ReportJob) -> dict[str, str]:
    assert [entry.name for entry in Path(job.output_dir).iterdir()] == ["processed"]
    return {
        file.stem: file.read_text()
        for file in Path(job.output_dir).glob("processed/*.csv")
    }


def test_each_report_is_single_sorted_file_with_strings_preserved(spark, job):
    assert {
        name: read_single_file(report_dir)
        for name, report_dir in write_reports(spark, job).items()
    } == EXPECTED
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_shuffles_use_job_partition_count(spark, job, monkeypatch, capsys):
    def explain_and_abort(attributions_df):
        attributions_df.explain()
        raise InterruptedError

    monkeypatch.setattr(reporting, "count_events_and_users", explain_and_abort)
    with pytest.raises(InterruptedError):
        write_reports(spark, job)
    assert re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out
    ) == ["3", "3"]


def test_job_fails_before_writing_if_report_directory_exists(spark, job):
    Path(job.output_dir, "count_of_users").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        write_reports(spark, job)
    assert [entry.name for entry in Path(job.output_dir).rglob("*")] == [
        "count_of_users"
    ]


def test_report_query_does_not_overwrite_existing_output(spark, tiny_tables, tmp_path):
    queries.count_of_events(spark, tiny_tables, str(tmp_path))
    original_content = read_single_file(f"{tmp_path}/count_of_events")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        queries.count_of_events(spark, tiny_tables, str(tmp_path))
    assert read_single_file(f"{tmp_path}/count_of_events") == original_content


def test_restart_recovers_from_partial_publish(spark, job, monkeypatch):
    def publish_only_events(spark, report_dir, target):
        if "count_of_users" in target:
            raise InterruptedError
        publish_report(spark, report_dir, target)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(reporting, "publish_report", publish_only_events)
        publish_reports(spark, job)
    assert list(read_published_reports(job)) == ["count_of_events"]
    publish_reports(spark, job)
    assert read_published_reports(job) == EXPECTED


def test_rerun_overwrites_reports_even_without_attributions(spark, job):
    publish_reports(spark, job)
    Path(job.events_path).write_text("")
    publish_reports(spark, job)
    assert read_published_reports(job) == {
        "count_of_events": HEADER,
        "count_of_users": HEADER,
    }


def test_incomplete_report_is_not_published(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text(HEADER)
    with pytest.raises(RuntimeError):
        publish_report(spark, str(tmp_path), f"{tmp_path}/report.csv")
    assert not (tmp_path / "report.csv").exists()


@pytest.mark.parametrize(
    "change",
    [
        {"events_path": ""},
        {"output_dir": None},
        {"partitions": 0},
        {"range_seconds": -1},
    ],
)
def test_invalid_arguments_are_rejected(job, change):
    with pytest.raises(ValueError):
        replace(job, **change)
