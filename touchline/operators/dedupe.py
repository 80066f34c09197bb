"""Deduplicate clicks within a time window.

A click is a duplicate if it comes at most ``range_seconds`` after the last *retained* click of its group.
This is not sessionization: with a window of 60, clicks at 0, 40, 60, 61 and 100 reduce to 0 and 61.

Each decision depends on the previous one, but a hot key such as a stuck device must not end up in one task.
Hot keys are therefore split into time slices. A slice's only incoming state is the last retained click,
which can only suppress clicks in the slice's first ``range_seconds``. So each slice computes in parallel
its last retained click for each candidate first click, a short sequential pass over those transition
tables links the slices, and each slice is then deduplicated independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from touchline.functions.arrays import last_retained_from, deduplicate_within_gap
from touchline.functions.times import period_index
from touchline.operators.logs import (
    CLICK,
    LONG_TIMESTAMP_EXPR,
    USER_ADVERTISER_KEY,
    exclude_event_type,
    filter_event_type,
    with_long_timestamp,
)
from touchline.operators.skew import HotKeys, find_hot_keys, spread
from touchline.operators.timeline import SLICE_SECONDS, at_or_before, lookup_measures

# Clicks that share these keys and fall within this many seconds are duplicates.
CLICK_KEYS = ("event_id", *USER_ADVERTISER_KEY)
DEDUPE_WINDOW_SECONDS = 60

# A slice spans at least this many dedupe windows, so its transition table is small relative to the slice.
_WINDOWS_PER_SLICE = 60

_EVENT_FIELDS = ("timestamp", "event_id", "advertiser_id", "user_id", "event_type")


def dedupe_within_window(
    df: DataFrame,
    keys: Sequence[str],
    range_seconds: int | Column = DEDUPE_WINDOW_SECONDS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return ``keys`` and ``timestamp`` of the deduplicated rows. Rows with a null timestamp are dropped.

    Null keys are grouped like any other value. ``range_seconds`` may be an expression over ``keys``, and
    ``hot`` may cover any subset of them.
    """
    if isinstance(range_seconds, int) and range_seconds < 0:
        raise ValueError("range_seconds must not be negative")
    gap = lit(range_seconds).cast("long")
    df = df.filter("timestamp IS NOT NULL").selectExpr(*keys, LONG_TIMESTAMP_EXPR)
    if hot is None:
        hot = find_hot_keys(keys, df)
    deduped_timestamps = explode(deduplicate_within_gap(col("times"), gap)).alias(
        "timestamp"
    )

    def dedupe_route(route: HotKeys, df: DataFrame) -> DataFrame:
        if not route:
            return _collect_distinct_timestamps(df, keys).select(
                *keys, deduped_timestamps
            )
        slice_width = greatest(gap * _WINDOWS_PER_SLICE, lit(SLICE_SECONDS))
        slice_index = period_index("timestamp", slice_width)
        slices = _collect_distinct_timestamps(
            df.withColumn("slice", slice_index), [*keys, "slice"]
        )
        return (
            spread(
                slices.unionByName(
                    _slice_boundary_state(slices, keys, gap, slice_width)
                ),
                *keys,
                "slice"
            )
            .groupBy(*keys, "slice")
            .agg(flatten(sort_array(collect_list("times"))).alias("times"))
            .select(*keys, "slice", deduped_timestamps)
            .filter(col("slice") == slice_index)
            .drop("slice")
        )

    return hot.per_route(dedupe_route, df)


def _collect_distinct_timestamps(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        sort_array(collect_set("timestamp")).alias("times")
    )


def _slice_boundary_state(
    slices: DataFrame, keys: Sequence[str], gap: Column, slice_width: Column
) -> DataFrame:
    """Return the last retained timestamp of each slice with rows near a boundary, keyed by the next slice."""
    times = col("times")
    slice_start = col("slice") * slice_width
    last_timestamp = element_at(times, -1)
    is_near_boundary = (times[0] < slice_start + gap) | (
        last_timestamp + gap >= slice_start + slice_width
    )
    candidate_starts = F.filter(
        times,
        lambda _, index: (index == 0) | (get(times, index - 1) < slice_start + gap),
    )
    transitions = transform(
        candidate_starts,
        lambda first: struct(
            first.alias("first"), last_retained_from(times, first, gap).alias("last")
        ),
    )

    def append_slice_end(acc: Column, slice_transitions: Column) -> Column:
        previous_end = try_element_at(acc, lit(-1))
        valid_transitions = F.filter(
            slice_transitions,
            lambda transition: previous_end.isNull()
            | (transition["first"] > previous_end + gap),
        )
        return concat(acc, F.slice(valid_transitions["last"], 1, 1))

    slice_ends = aggregate("routes", array().cast("array<bigint>"), append_slice_end)
    return (
        spread(slices.filter(is_near_boundary), *keys, "slice")
        .select(*keys, transitions.alias("routes"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("routes")).alias("routes"))
        .select(*keys, explode(slice_ends).alias("timestamp"))
        .select(
            *keys,
            (period_index("timestamp", slice_width) + 1).alias("slice"),
            array("timestamp").alias("times")
        )
    )


def dedupe_clicks(
    events: DataFrame,
    range_seconds: int = DEDUPE_WINDOW_SECONDS,
    event_type: str = CLICK,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Deduplicate clicks per event id, user and advertiser, and return the five event columns."""
    deduped_clicks = dedupe_within_window(
        filter_event_type(events, event_type), CLICK_KEYS, range_seconds, hot
    )
    return deduped_clicks.withColumn("event_type", lit(event_type)).select(
        *_EVENT_FIELDS
    )


def clean_events(
    events: DataFrame,
    range_seconds: int = DEDUPE_WINDOW_SECONDS,
    event_type: str = CLICK,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the union of deduplicated clicks and all other events with a non-null type."""
    other_events = exclude_event_type(events, event_type).select(*_EVENT_FIELDS)
    return other_events.unionByName(
        dedupe_clicks(events, range_seconds, event_type, hot)
    )


def dedupe_clicks_by_user(
    events: DataFrame, range_seconds: int = DEDUPE_WINDOW_SECONDS
) -> DataFrame:
    """Deduplicate clicks regardless of event id, and count the rows merged into each retained click."""
    clicks = with_long_timestamp(
        filter_event_type(events, CLICK).filter("timestamp IS NOT NULL")
    )

    def dedupe_and_count(route: HotKeys, clicks: DataFrame) -> DataFrame:
        clicks_per_second = clicks.groupBy(*USER_ADVERTISER_KEY, "timestamp").count()
        deduped_clicks = dedupe_within_window(
            clicks, USER_ADVERTISER_KEY, range_seconds, route
        )
        return (
            lookup_measures(
                clicks_per_second,
                deduped_clicks,
                USER_ADVERTISER_KEY,
                route,
                kept=at_or_before(F.max, "timestamp"),
            )
            .groupBy("advertiser_id", "user_id", "kept")
            .agg(
                F.sum("count").alias("clicks"),
                F.max("timestamp").alias("last_timestamp"),
            )
            .withColumnRenamed("kept", "timestamp")
        )

    return find_hot_keys(USER_ADVERTISER_KEY, clicks).per_route(
        dedupe_and_count, clicks
    )
