"""Queries that replay a data directory's tables through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from touchline.session import new_shared_path
from touchline.sources.schemas import EVENT
from touchline.sources.tables import (
    EVENT_LOG,
    IMPRESSION_LOG,
    read_creatives,
    read_lines,
)
from touchline.streaming.attribution import LiveAttributions, LiveReports
from touchline.streaming.clicks import ClickBursts, DedupedClicks, UnmatchedClicks
from touchline.streaming.loading import EventLoader
from touchline.streaming.replay import replay_lines, replay_tables
from touchline.streaming.sessions import UserSessions
from touchline.streaming.spend import HourlySpend


def stream_load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct complete events from the incoming event files."""
    job = EventLoader(spark, new_shared_path(spark, "event-loader"))
    return replay_lines(job, EVENT, read_lines(spark, data_dir, EVENT))


def stream_dedupe_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated clicks from the event stream."""
    job = DedupedClicks(spark, new_shared_path(spark, "kept-clicks"))
    return replay_tables(job, data_dir, EVENT_LOG)


def stream_effective_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level attributions from the event and impression streams."""
    job = LiveAttributions(spark, new_shared_path(spark, "live-attributions"))
    return replay_tables(job, data_dir, EVENT_LOG, IMPRESSION_LOG)


def stream_attribution_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributed event and user counts, excluding rows delivered more than three days late."""
    job = LiveReports(spark, new_shared_path(spark, "live-reports"))
    return replay_tables(job, data_dir, EVENT_LOG, IMPRESSION_LOG)


def stream_hourly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly impressions and spend per campaign."""
    job = HourlySpend(
        spark, new_shared_path(spark, "hourly-spend"), read_creatives(spark, data_dir)
    )
    return replay_tables(job, data_dir, IMPRESSION_LOG).drop("cpm_total")


def stream_unmatched_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks with no matching impression in the preceding 30 minutes."""
    job = UnmatchedClicks(spark, new_shared_path(spark, "unmatched-clicks"))
    return replay_tables(job, data_dir, EVENT_LOG, IMPRESSION_LOG)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's browsing sessions, using a 30-minute inactivity gap."""
    job = UserSessions(spark, new_shared_path(spark, "sessions"))
    return replay_tables(job, data_dir, EVENT_LOG, IMPRESSION_LOG)


def stream_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for users with eight or more clicks in a five-minute window."""
    job = ClickBursts(spark, new_shared_path(spark, "click-bursts"))
    return replay_tables(job, data_dir, EVENT_LOG)
