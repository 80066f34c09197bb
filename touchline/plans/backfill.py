"""Resumable backfill of the daily attribution report, in each advertiser's local time zone."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.functions.times import DAY, local_date, utc_midnight_seconds
from touchline.operators.attribution import (
    REPORT_KEY,
    attribute,
    count_events_and_users,
)
from touchline.operators.incremental import diff_tables
from touchline.operators.logs import with_time_zone
from touchline.session import materialize, scratch_folder
from touchline.sinks.table import StoredTable

DAILY_KEY = ("day", *REPORT_KEY)

DAYS_PER_COMMIT = 31


def daily_report_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the daily report table at ``path``, partitioned by day."""
    schema = (
        "day date, advertiser_id bigint, event_type string, events bigint, users bigint"
    )
    return StoredTable(spark, path, schema, key=DAILY_KEY, partition_by="day")


def daily_report(attributions: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Count events and users by local event date. Advertisers without a valid time zone default to UTC."""
    with_day = with_time_zone(attributions, advertisers).withColumn(
        "day", local_date("event_timestamp", "zone")
    )
    return count_events_and_users(with_day, DAILY_KEY)


def backfill(
    table: StoredTable,
    events: DataFrame,
    impressions: DataFrame,
    advertisers: DataFrame,
    first_day: datetime.date | None = None,
    last_day: datetime.date | None = None,
    resume: bool = False,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> list[datetime.date]:
    """Overwrite the days from ``first_day`` through ``last_day`` (all by default) and return the days processed.

    Each day is committed atomically, so an interrupted backfill can be rerun with the same arguments.
    With ``resume``, days already in the table are skipped instead of overwritten.
    """
    if first_day and last_day and first_day > last_day:
        raise ValueError("first_day must not be after last_day")
    in_range = lit(True)
    if first_day:
        in_range &= col("day") >= first_day
    if last_day:
        in_range &= col("day") <= last_day
        # Earlier rows can affect results in the range, but later rows cannot. The extra day covers any UTC offset.
        before_cutoff = col("timestamp") < utc_midnight_seconds(last_day) + 2 * DAY
        events = events.filter(before_cutoff)
        impressions = impressions.filter(before_cutoff)

    with scratch_folder(table.spark, "backfill") as scratch_dir:
        report = materialize(
            daily_report(attribute(events, impressions), advertisers).filter(in_range),
            scratch_dir,
        )
        existing = table.read(lambda df: df.filter(in_range))
        days = sorted(
            _collect_days(report) - _collect_days(existing)
            if resume
            else _collect_days(report) | _collect_days(existing)
        )
        for start in range(0, len(days), days_per_commit):
            in_batch = col("day").isin(days[start : start + days_per_commit])
            table.write(
                diff_tables(
                    existing.filter(in_batch), report.filter(in_batch), DAILY_KEY
                )
            )
    return days


def _collect_days(report: DataFrame) -> set[datetime.date]:
    return {row["day"] for row in report.select("day").distinct().collect()}
