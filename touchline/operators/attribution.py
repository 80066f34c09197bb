"""Last-touch attribution of events to impressions.

1. Clicks are deduplicated.
2. Each event is matched to the latest strictly earlier impression of its user and advertiser, with no lookback limit.
3. An impression gets at most one attribution per event type, from the earliest matching event. The other
   events go unattributed; they do not fall back to an older impression.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    struct,
)

from touchline.operators.dedupe import DEDUPE_WINDOW_SECONDS, clean_events
from touchline.operators.logs import USER_ADVERTISER_KEY, complete_events, complete_rows
from touchline.operators.skew import HotKeys, find_hot_keys
from touchline.operators.timeline import before, lookup_measures

ATTRIBUTION_KEY = ("advertiser_id", "user_id", "event_type", "impression_timestamp")
REPORT_KEY = ("advertiser_id", "event_type")


def _candidate_events(
    events: DataFrame, range_seconds: int, route: HotKeys
) -> DataFrame:
    return clean_events(events, range_seconds, hot=route).select(
        "advertiser_id", "user_id", "event_type", "timestamp"
    )


def _match_last_touch(
    route: HotKeys, events: DataFrame, shown: DataFrame, range_seconds: int
) -> DataFrame:
    candidates = _candidate_events(events, range_seconds, route)
    return (
        lookup_measures(
            candidates,
            shown,
            USER_ADVERTISER_KEY,
            route,
            impression_timestamp=before(F.max, "timestamp"),
        )
        .filter("impression_timestamp IS NOT NULL")
        .withColumnRenamed("timestamp", "event_timestamp")
    )


def last_touch(
    events: DataFrame,
    impressions: DataFrame,
    range_seconds: int = DEDUPE_WINDOW_SECONDS,
) -> DataFrame:
    """Match cleaned events, distinct by second and type, to their latest earlier ``impression_timestamp``."""
    logs = complete_events(events), complete_rows(impressions)
    return find_hot_keys(USER_ADVERTISER_KEY, *logs).per_route(
        partial(_match_last_touch, range_seconds=range_seconds), *logs
    )


def keep_first_event_per_impression(
    last_touches: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the earliest event per impression, event type and any ``extra_keys`` columns."""
    return last_touches.groupBy(*ATTRIBUTION_KEY, *extra_keys).agg(
        F.min("event_timestamp").alias("event_timestamp")
    )


def attribute(
    events: DataFrame,
    impressions: DataFrame,
    range_seconds: int = DEDUPE_WINDOW_SECONDS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per attribution in the raw logs, with ``ATTRIBUTION_KEY`` and ``event_timestamp``.

    Pass the ``hot`` user-advertiser pairs or users from an earlier run to skip the hot key detection scan.
    """

    def attribute_route(
        route: HotKeys, events: DataFrame, shown: DataFrame
    ) -> DataFrame:
        return keep_first_event_per_impression(
            _match_last_touch(route, events, shown, range_seconds)
        )

    logs = complete_events(events), complete_rows(impressions)
    if hot is None:
        hot = find_hot_keys(USER_ADVERTISER_KEY, *logs)
    return hot.per_route(attribute_route, *logs)


def latest_row_sort_key(id_column: str) -> Column:
    """Build a struct whose maximum is the latest row, breaking ties by smallest id, nulls last."""
    return struct("timestamp", bitwise_not(id_column).alias("preference"), id_column)


def attribute_with_min_value(
    events: DataFrame, impressions: DataFrame, column: str
) -> DataFrame:
    """Return attributions with the minimum of an integer ``column`` in the impression's second, nulls last."""

    def attribute_route(
        route: HotKeys, events: DataFrame, shown: DataFrame
    ) -> DataFrame:
        candidates = _candidate_events(events, DEDUPE_WINDOW_SECONDS, route)
        last_touches = (
            lookup_measures(
                candidates,
                shown,
                USER_ADVERTISER_KEY,
                route,
                taken=before(F.max, latest_row_sort_key(column)),
            )
            .filter("taken IS NOT NULL")
            .withColumnRenamed("timestamp", "event_timestamp")
            .select(
                "*",
                col("taken.timestamp").alias("impression_timestamp"),
                f"taken.{column}",
            )
        )
        return keep_first_event_per_impression(last_touches, [column])

    logs = complete_events(events), complete_rows(impressions, column)
    return find_hot_keys(USER_ADVERTISER_KEY, *logs).per_route(attribute_route, *logs)


def attribute_to_creatives(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Return attributions with the credited ``creative_id``, breaking same-second ties by smallest id."""
    return attribute_with_min_value(events, impressions, "creative_id")


def lag_seconds() -> Column:
    """Return the seconds from impression to event for each attribution."""
    return col("event_timestamp") - col("impression_timestamp")


def events_per_user(attributions: DataFrame) -> DataFrame:
    """Return the ``count`` of attributions per advertiser, event type and user."""
    return attributions.groupBy(*REPORT_KEY, "user_id").count()


def count_of_events(attributions: DataFrame) -> DataFrame:
    """Return the ``count`` of attributions per advertiser and event type."""
    return attributions.groupBy(*REPORT_KEY).count()


def count_of_users(attributions: DataFrame) -> DataFrame:
    """Return the exact ``count`` of distinct users with an attribution, per advertiser and event type."""
    return events_per_user(attributions).groupBy(*REPORT_KEY).count()


def count_events_and_users(
    attributions: DataFrame, group_cols: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Count attributed ``events`` and distinct ``users`` per group in one pass."""
    return attributions.groupBy(*group_cols).agg(
        count("*").alias("events"), count_distinct("user_id").alias("users")
    )


def count_impressions_and_attributions(
    shown: DataFrame,
    attributions: DataFrame,
    group_cols: Sequence[str],
    event_types: Sequence[str],
) -> DataFrame:
    """Count ``shown`` rows as ``impressions`` and attributions as ``<type>_count`` per group, including null keys."""
    event_type = col("event_type")
    return (
        shown.select(*group_cols)
        .unionByName(
            attributions.select(*group_cols, event_type), allowMissingColumns=True
        )
        .groupBy(*group_cols)
        .agg(
            count_if(event_type.isNull()).alias("impressions"),
            *(
                count_if(event_type == name).alias(f"{name}_count")
                for name in event_types
            ),
        )
    )
