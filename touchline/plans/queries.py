"""Entry points that run each batch job on a data directory, writing to a new path under the shared directory."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from touchline.functions.times import utc_midnight_seconds
from touchline.operators import attribution
from touchline.plans import erasure, reporting
from touchline.plans.backfill import backfill, daily_report_table
from touchline.plans.impression_history import (
    create_history,
    history_table,
    merge_deliveries,
)
from touchline.plans.loading import load_feed, load_with_quarantine
from touchline.plans.retargeting import export_audience, read_audience
from touchline.plans.retention import expire_logs
from touchline.plans.upsert import apply_deliveries, attribution_table
from touchline.session import new_shared_path, scratch_folder, run_concurrently
from touchline.sinks.reports import read_report, write_report
from touchline.sources.feeds import restore_files
from touchline.sources.schemas import EVENT, FEEDS, IMPRESSION
from touchline.sources.tables import (
    EVENT_LOG,
    IMPRESSION_LOG,
    read_advertisers,
    read_impressions,
    read_lines,
    read_logs,
    read_table,
    write_tables,
)

DEFAULT_UPSERT_SINCE = datetime.date(2025, 4, 7)
DEFAULT_RETENTION_CUTOFF = utc_midnight_seconds(datetime.date(2025, 4, 1))


def _restore_feed(spark: SparkSession, data_dir: str, feed: str, folder: str) -> str:
    return restore_files(read_lines(spark, data_dir, feed), f"{folder}/{feed}s")


def _build_report_job(spark: SparkSession, data_dir: str) -> reporting.ReportJob:
    job_dir = new_shared_path(spark, "report-job")
    events_path, impressions_path = run_concurrently(
        spark,
        lambda feed: _restore_feed(spark, data_dir, feed, job_dir),
        [EVENT, IMPRESSION],
    )
    return reporting.ReportJob(events_path, impressions_path, f"{job_dir}/output")


def _write_and_read_report(
    report: DataFrame, name: str, output_dir: str | None
) -> DataFrame:
    spark = report.sparkSession
    report_dir = f"{output_dir or new_shared_path(spark, 'report')}/{name}"
    write_report(report, report_dir)
    return read_report(spark, report_dir)


def attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the attribution job on the raw CSV files and return the union of both reports."""
    report_dirs = reporting.write_reports(spark, _build_report_job(spark, data_dir))
    reports = (
        read_report(spark, report_dir, "int").select(lit(name).alias("report"), "*")
        for name, report_dir in report_dirs.items()
    )
    return reduce(DataFrame.union, reports)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both reports and return their rows with file names and row numbers."""
    report_paths = reporting.publish_reports(spark, _build_report_job(spark, data_dir))
    # A single task reads each report file in order, so the generated IDs are consecutive from zero.
    row_no = (monotonically_increasing_id() + 1).alias("row_no")
    reports = (
        read_report(spark, path, "int").select(
            lit(f"{name}.csv").alias("file_name"), row_no, "*"
        )
        for name, path in report_paths.items()
    )
    return reduce(DataFrame.union, reports)


def count_of_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the count of attributed events per advertiser and event type."""
    report = attribution.count_of_events(
        attribution.attribute(*read_logs(spark, data_dir))
    )
    return _write_and_read_report(report, "count_of_events", output_dir)


def count_of_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the count of distinct users with an attributed event per advertiser and event type."""
    report = attribution.count_of_users(
        attribution.attribute(*read_logs(spark, data_dir))
    )
    return _write_and_read_report(report, "count_of_users", output_dir)


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event files into a typed table and return it."""
    load_dir = new_shared_path(spark, "load")
    return load_feed(
        spark,
        EVENT,
        _restore_feed(spark, data_dir, EVENT, load_dir),
        f"{load_dir}/table",
    )


def load_impression_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the impression files into a typed table and return it."""
    load_dir = new_shared_path(spark, "load")
    impressions = load_feed(
        spark,
        IMPRESSION,
        _restore_feed(spark, data_dir, IMPRESSION, load_dir),
        f"{load_dir}/table",
    )
    return impressions.withColumnRenamed("timestamp", "impression_timestamp")


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds and return the quarantined lines with their source location and rejection reason."""
    load_dir = new_shared_path(spark, "checked-load")
    rejected = run_concurrently(
        spark,
        lambda feed: load_with_quarantine(
            read_lines(spark, data_dir, feed), feed, load_dir
        ),
        FEEDS,
    )
    return reduce(DataFrame.union, rejected)


def merge_impression_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the new impression files into the history table and return the inserted and updated rows."""
    history = history_table(spark, new_shared_path(spark, "impression-history"))
    create_history(history, read_impressions(spark, data_dir))
    return merge_deliveries(history, read_lines(spark, data_dir, IMPRESSION))


def upsert_attributions(
    spark: SparkSession, data_dir: str, since: datetime.date = DEFAULT_UPSERT_SINCE
) -> DataFrame:
    """Build the attribution table from deliveries before ``since``, upsert the rest and return the changes."""
    events, impressions = read_logs(spark, data_dir)
    table = attribution_table(spark, new_shared_path(spark, "attributions"))
    is_historical = col("delivery_day") < since
    table.replace(
        attribution.attribute(
            events.filter(is_historical), impressions.filter(is_historical)
        )
    )
    return apply_deliveries(table, events, impressions, since)


def backfill_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the report of attributed event and user counts per local day."""
    table = daily_report_table(spark, new_shared_path(spark, "daily-report"))
    backfill(table, *read_logs(spark, data_dir), read_advertisers(spark, data_dir))
    return table.read()


def retargeting_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the users who responded to an ad and have not purchased since."""
    path = new_shared_path(spark, "audience")
    export_audience(*read_logs(spark, data_dir), path)
    return read_audience(spark, path)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests and return row and user counts before and after erasure."""
    with scratch_folder(spark, "before-erasure") as store_dir:
        erasure.create_store(*read_logs(spark, data_dir), store_dir)
        return erasure.erase_users(
            read_table(spark, data_dir, "erasure_requests"),
            store_dir,
            new_shared_path(spark, "store"),
        )


def expire_old_logs(
    spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_RETENTION_CUTOFF
) -> DataFrame:
    """Expire logs before ``cutoff`` and return the state that later attribution needs per user and advertiser."""
    with scratch_folder(spark, "before-expiry") as store_dir:
        write_tables(
            store_dir,
            dict(zip((EVENT_LOG, IMPRESSION_LOG), read_logs(spark, data_dir))),
        )
        return expire_logs(spark, store_dir, new_shared_path(spark, "store"), cutoff)
