"""Queries that run each attribution step against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import attribution, dedupe, exposure
from touchline.operators.logs import CLICK, exclude_event_type, filter_event_type
from touchline.session import stores_only_its_result
from touchline.sources.activity import json_remainder, split_activity_log
from touchline.sources.tables import (
    read_events,
    read_impressions,
    read_logs,
    read_table,
)

# The activity log has no advertiser column, so the id is derived as property ``k`` modulo this value.
ACTIVITY_LOG_ADVERTISERS = 3


def click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click events, the only events subject to deduplication."""
    return filter_event_type(read_events(spark, data_dir), CLICK)


def non_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-click events with a non-null type, which bypass deduplication."""
    return exclude_event_type(read_events(spark, data_dir), CLICK)


def dedupe_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clicks with the same event id within a one-minute window."""
    return dedupe.dedupe_clicks(read_events(spark, data_dir))


def dedupe_clicks_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clicks regardless of event id, counting the rows merged into each retained click."""
    return dedupe.dedupe_clicks_by_user(read_events(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log without duplicate clicks or rows with a null event type."""
    return dedupe.clean_events(read_events(spark, data_dir)).withColumnRenamed(
        "timestamp", "event_timestamp"
    )


def grouped_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect impression timestamps into a list per advertiser and user."""
    return exposure.exposure_history(read_impressions(spark, data_dir))


def daily_exposure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposure history at daily grain, which bounds the row size for any user."""
    return exposure.daily_exposure_history(read_impressions(spark, data_dir))


def event_impression_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean event to its user's total and prior impression counts."""
    return exposure.count_exposure(*read_logs(spark, data_dir))


def potential_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each clean event with every earlier impression it could be attributed to."""
    return exposure.potential_attributions(*read_logs(spark, data_dir))


def last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest impression before each clean event."""
    return attribution.last_touch(*read_logs(spark, data_dir))


def effective_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level attributions that both reports aggregate."""
    return attribution.attribute(*read_logs(spark, data_dir))


def events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attributed events per user, advertiser and event type."""
    return attribution.events_per_user(effective_attribution(spark, data_dir))


@stores_only_its_result
def activity_log_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both report metrics from the general activity log, treating views as impressions."""
    advertiser_id = json_remainder("props", "k", ACTIVITY_LOG_ADVERTISERS).cast("int")
    events, impressions = split_activity_log(
        read_table(spark, data_dir, "events"), advertiser_id
    )
    return attribution.count_events_and_users(
        attribution.attribute(events, impressions)
    )
