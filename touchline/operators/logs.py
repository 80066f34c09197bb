"""Shared constants, filters and projections for the event and impression logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from touchline.functions.times import DAY, iana_zone_or_null, utc_midnight_seconds

# Event types with special handling. Any other string is also a valid type, matched exactly.
CLICK = "click"
VISIT = "visit"
PURCHASE = "purchase"

# Composite key for a user-advertiser pair. user_id comes first because Spark's sort compares a
# prefix of the first column before comparing full rows, and user_id has much higher cardinality.
USER_ADVERTISER_KEY = ("user_id", "advertiser_id")

# Composite key for an advertiser's creative.
CREATIVE_KEY = ("advertiser_id", "creative_id")

# Rows with a null in any of these fields are excluded from attribution.
REQUIRED_FIELDS = ("timestamp", "advertiser_id", "user_id", "event_type")

# Cast timestamps to BIGINT before any arithmetic to avoid 32-bit overflow.
LONG_TIMESTAMP_EXPR = "CAST(timestamp AS BIGINT) AS timestamp"


def is_complete(log: DataFrame) -> Column:
    """Return a predicate checking that every required field present in ``log`` is non-null."""
    return expr(
        " AND ".join(
            f"`{name}` IS NOT NULL" for name in REQUIRED_FIELDS if name in log.columns
        )
    )


def with_long_timestamp(log: DataFrame) -> DataFrame:
    """Cast the ``timestamp`` column to BIGINT."""
    return log.withColumn("timestamp", expr(LONG_TIMESTAMP_EXPR))


def complete_rows(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Select user, advertiser, timestamp and ``extra_cols`` from complete rows, keeping duplicates."""
    return log.filter(is_complete(log)).selectExpr(
        *USER_ADVERTISER_KEY, LONG_TIMESTAMP_EXPR, *extra_cols
    )


def complete_events(events: DataFrame) -> DataFrame:
    """Select the five event fields from complete event rows, keeping duplicates."""
    return complete_rows(events, "event_id", "event_type")


def union_logs(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Union the rows and columns of both logs needed for attribution. Impressions get a null ``event_type``."""
    return complete_events(events).unionByName(
        complete_rows(impressions), allowMissingColumns=True
    )


def click_id() -> Column:
    """Return ``event_id`` for clicks and null for other rows, whose ids are not used in attribution."""
    return when(col("event_type") == CLICK, col("event_id")).alias("event_id")


def split_logs(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`union_logs` back into events and impressions."""
    return df.filter("event_type IS NOT NULL"), df.filter("event_type IS NULL").drop(
        "event_id", "event_type"
    )


def filter_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """Return events whose type exactly matches ``event_type``."""
    return events.filter(col("event_type") == event_type)


def exclude_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """Return events whose type is non-null and differs from ``event_type``."""
    return events.filter(col("event_type") != event_type)


def select_purchases(events: DataFrame) -> DataFrame:
    """Select user, advertiser and timestamp from complete purchase rows."""
    return complete_rows(filter_event_type(events, PURCHASE))


def select_clicks(events: DataFrame) -> DataFrame:
    """Select user, advertiser and timestamp from complete click rows, without deduplicating."""
    return complete_rows(filter_event_type(events, CLICK))


def select_touches(impressions: DataFrame) -> DataFrame:
    """Select complete impression rows with a non-null ``creative_id``."""
    return complete_rows(impressions, "creative_id").filter(
        col("creative_id").isNotNull()
    )


def first_impressions(impressions: DataFrame) -> DataFrame:
    """Return the earliest impression ``timestamp`` for each user and advertiser."""
    return (
        complete_rows(impressions)
        .groupBy(*USER_ADVERTISER_KEY)
        .agg(F.min("timestamp").alias("timestamp"))
    )


def with_time_zone(df: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Add the advertiser's reporting ``zone``, defaulting to UTC if it is missing or invalid."""
    zones = advertisers.select(
        "advertiser_id", iana_zone_or_null("time_zone").alias("zone")
    )
    return df.join(zones, "advertiser_id", "left").fillna("UTC", "zone")


def observed_period(events: DataFrame, impressions: DataFrame) -> tuple[int, int]:
    """Return the start of the first delivery day and the end of the last, in epoch seconds."""
    days = events.select("delivery_day").union(impressions.select("delivery_day"))
    first_day, last_day = days.agg(F.min("delivery_day"), F.max("delivery_day")).first()
    return (
        (utc_midnight_seconds(first_day), utc_midnight_seconds(last_day) + DAY)
        if first_day
        else (0, 0)
    )
