"""Build the two attribution reports from raw CSV files."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline import filesystem
from touchline.operators.attribution import (
    REPORT_KEY,
    attribute,
    count_events_and_users,
)
from touchline.operators.dedupe import DEDUPE_WINDOW_SECONDS
from touchline.operators.logs import union_logs, split_logs
from touchline.session import materialize, overridden, scratch_folder, run_concurrently
from touchline.sinks.reports import publish_report, write_report
from touchline.sources.feeds import read_feed
from touchline.sources.schemas import EVENT, IMPRESSION

# Maps each report name to the metric in its ``count`` column.
REPORTS = {"count_of_events": "events", "count_of_users": "users"}

PUBLISHED_FOLDER = "processed"


@dataclass(frozen=True)
class ReportJob:
    """Validated arguments for a report run. ``partitions`` overrides the session's shuffle partitions."""

    events_path: str
    impressions_path: str
    output_dir: str
    partitions: int | None = None
    range_seconds: int = DEDUPE_WINDOW_SECONDS

    def __post_init__(self) -> None:
        for name in ("events_path", "impressions_path", "output_dir"):
            if not getattr(self, name):
                raise ValueError(f"{name} is required")
        if self.partitions is not None and self.partitions < 1:
            raise ValueError("partitions must be at least 1")
        if self.range_seconds < 0:
            raise ValueError("range_seconds must not be negative")


@contextmanager
def _compute_reports(
    spark: SparkSession, job: ReportJob
) -> Iterator[dict[str, DataFrame]]:
    logs = union_logs(
        read_feed(spark, EVENT, job.events_path),
        read_feed(spark, IMPRESSION, job.impressions_path),
    )
    with (
        overridden(spark, {"spark.sql.shuffle.partitions": job.partitions}),
        scratch_folder(spark, "reports") as scratch_dir,
    ):
        # Attribution scans its inputs more than once, so materialize to Parquet to avoid reparsing the CSV.
        attributions = attribute(
            *split_logs(materialize(logs, scratch_dir)), job.range_seconds
        )
        metrics = materialize(count_events_and_users(attributions), scratch_dir)
        yield {
            name: metrics.select(*REPORT_KEY, col(metric).alias("count"))
            for name, metric in REPORTS.items()
        }


def write_reports(spark: SparkSession, job: ReportJob) -> dict[str, str]:
    """Write each report to ``<output_dir>/<report>/`` and return the directories keyed by report name.

    Fails before any computation if a report directory already exists.
    """
    report_dirs = {name: f"{job.output_dir}/{name}" for name in REPORTS}
    for report_dir in report_dirs.values():
        if filesystem.exists(spark, report_dir):
            raise FileExistsError(f"{report_dir} exists already")
    with _compute_reports(spark, job) as reports:
        run_concurrently(
            spark, lambda name: write_report(reports[name], report_dirs[name]), reports
        )
    return report_dirs


def publish_reports(spark: SparkSession, job: ReportJob) -> dict[str, str]:
    """Publish each report as ``<output_dir>/processed/<report>.csv`` and return the paths keyed by report name.

    Each report is written to a per-run staging directory and renamed once complete. Readers see
    either the old file or the new one, and a run interrupted at any point is safe to retry.
    """
    report_paths = {
        name: f"{job.output_dir}/{PUBLISHED_FOLDER}/{name}.csv" for name in REPORTS
    }
    with _compute_reports(spark, job) as reports:
        for name, report in reports.items():
            with filesystem.working_folder(
                spark, job.output_dir, f"_{name}"
            ) as staging_dir:
                write_report(report, f"{staging_dir}/report")
                publish_report(spark, f"{staging_dir}/report", report_paths[name])
    return report_paths
