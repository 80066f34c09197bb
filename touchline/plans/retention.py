"""Expire old log rows without changing any later attribution.

Attribution has an unbounded lookback window, but each user-advertiser pair's history compacts to a few state rows:

``impression``
    the latest impression, which later events may still be attributed to;
``claim``
    per event type, the earliest event attributed to that impression, so that it is not credited twice;
``open_click``
    each deduplicated click close enough to the cutoff that a later click can still be a duplicate of it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from touchline import filesystem
from touchline.functions.times import utc_date
from touchline.operators.attribution import keep_first_event_per_impression
from touchline.operators.dedupe import DEDUPE_WINDOW_SECONDS, clean_events
from touchline.operators.logs import (
    CLICK,
    USER_ADVERTISER_KEY,
    complete_events,
    complete_rows,
    filter_event_type,
)
from touchline.operators.skew import HotKeys, find_hot_keys
from touchline.operators.timeline import before, lookup_measures
from touchline.session import empty_table, materialize, scratch_folder
from touchline.sources.tables import EVENT_LOG, IMPRESSION_LOG, read_logs, write_tables

CARRIED_STATE = "carried_state"

_STATE_KINDS = ("impression", "claim", "open_click")
_STATE_SCHEMA = "kind string, advertiser_id bigint, user_id string, event_type string, event_id string, timestamp bigint"


def read_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state carried over from expired rows, or return an empty DataFrame if none have expired yet."""
    path = f"{data_dir}/{CARRIED_STATE}.parquet"
    return (
        spark.read.schema(_STATE_SCHEMA).parquet(path)
        if filesystem.exists(spark, path)
        else empty_table(spark, _STATE_SCHEMA)
    )


def expire_logs(
    spark: SparkSession, data_dir: str, output_dir: str, cutoff: int
) -> DataFrame:
    """Write the logs from ``cutoff`` onward and the state of the expired rows to ``output_dir``; return the state.

    A row with a null timestamp expires if it was delivered before the cutoff date. The cutoff must not precede
    one already applied to ``data_dir``. The owner deletes ``data_dir`` once all readers have moved to ``output_dir``.
    """
    events, impressions = read_logs(spark, data_dir)
    is_before_cutoff = col("timestamp") < cutoff
    is_expired = coalesce(is_before_cutoff, col("delivery_day") < utc_date(lit(cutoff)))
    hot_keys, cleaned_events, valid_impressions = _resume_from_state(
        read_state(spark, data_dir),
        events.filter(is_before_cutoff),
        impressions.filter(is_before_cutoff),
    )

    with scratch_folder(spark, "retention") as scratch_dir:
        cleaned_events = materialize(cleaned_events, scratch_dir)
        latest_impressions = materialize(
            valid_impressions.groupBy(*USER_ADVERTISER_KEY).agg(
                F.max("timestamp").alias("shown_at")
            ),
            scratch_dir,
        )
        claims = (
            hot_keys.join(cleaned_events, latest_impressions)
            .filter("timestamp > shown_at")
            .groupBy(*USER_ADVERTISER_KEY, "event_type")
        )
        claims = claims.agg(F.min("timestamp").alias("timestamp"))
        open_clicks = filter_event_type(cleaned_events, CLICK).filter(
            f"kind IS NULL AND timestamp >= {cutoff - DEDUPE_WINDOW_SECONDS}"
        )
        state = empty_table(spark, _STATE_SCHEMA)
        for kind, df in zip(
            _STATE_KINDS,
            (
                latest_impressions.withColumnRenamed("shown_at", "timestamp"),
                claims,
                open_clicks,
            ),
        ):
            state = state.unionByName(
                df.withColumn("kind", lit(kind)), allowMissingColumns=True
            )
        retained_logs = {
            EVENT_LOG: events.filter(~is_expired),
            IMPRESSION_LOG: impressions.filter(~is_expired),
        }
        write_tables(output_dir, {CARRIED_STATE: state, **retained_logs})
    return read_state(spark, output_dir)


def attribute_after_expiry(
    state: DataFrame, events: DataFrame, impressions: DataFrame, cutoff: int
) -> DataFrame:
    """Attribute events from ``cutoff`` onward using the state and retained logs, matching a run on the full logs."""
    hot_keys, cleaned_events, valid_impressions = _resume_from_state(
        state, events, impressions
    )
    matched_events = lookup_measures(
        cleaned_events.drop("event_id"),
        valid_impressions,
        USER_ADVERTISER_KEY,
        hot_keys,
        impression_timestamp=before(F.max, "timestamp"),
    )
    matched_events = matched_events.filter(
        "impression_timestamp IS NOT NULL"
    ).withColumnRenamed("timestamp", "event_timestamp")
    return keep_first_event_per_impression(matched_events).filter(
        col("event_timestamp") >= cutoff
    )


def _resume_from_state(
    state: DataFrame, events: DataFrame, impressions: DataFrame
) -> tuple[HotKeys, DataFrame, DataFrame]:
    """Combine ``state`` with the logs that follow it and return the hot keys, cleaned events and valid impressions.

    Carried-over claims are already cleaned. They are the only returned events with a non-null ``kind``.
    """
    latest_impressions, claims, open_clicks = (
        state.filter(col("kind") == kind) for kind in _STATE_KINDS
    )
    events = complete_events(events)
    valid_impressions = complete_rows(impressions)
    hot_keys = find_hot_keys(USER_ADVERTISER_KEY, events, valid_impressions)
    cleaned_events = clean_events(
        events.union(complete_events(open_clicks)), hot=hot_keys
    )
    cleaned_events = cleaned_events.unionByName(claims, allowMissingColumns=True)
    return (
        hot_keys,
        cleaned_events,
        valid_impressions.union(complete_rows(latest_impressions.drop("event_type"))),
    )
