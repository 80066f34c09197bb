"""Attribution audits: event outcome counts, parameter sensitivity and point-in-time reports."""

import datetime
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    weekday,
    when,
)

from touchline.functions.times import DAY, HOUR, WEEK
from touchline.operators.attribution import (
    REPORT_KEY,
    keep_first_event_per_impression,
    count_events_and_users,
    lag_seconds,
)
from touchline.operators.dedupe import CLICK_KEYS, clean_events, dedupe_within_window
from touchline.operators.logs import (
    CLICK,
    USER_ADVERTISER_KEY,
    complete_events,
    complete_rows,
    is_complete,
    exclude_event_type,
    filter_event_type,
)
from touchline.operators.skew import HotKeys, find_hot_keys
from touchline.operators.timeline import with_measures, before, ever, lookup_measures
from touchline.session import empty_table

LOOKBACKS = (HOUR, DAY, WEEK, 30 * DAY)
REPEAT_RANGES = (0, 10, 60, 300, 3600)

_SUNDAY = 6

# Each report date adds one column to the impression shuffle, so dates are processed in batches.
_DATES_PER_BATCH = 26


def count_event_outcomes(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Count raw event rows by outcome, assigning each row to the first outcome that applies.

    The outcomes are ``incomplete``, ``repeated_click``, ``never_exposed``, ``no_earlier_impression``,
    ``attributed`` and ``already_claimed``.
    """

    def count_events_per_last_touch(
        hot_keys: HotKeys, valid_events: DataFrame, shown: DataFrame
    ) -> DataFrame:
        cleaned_events = clean_events(valid_events, hot=hot_keys).drop("event_id")
        return (
            with_measures(
                cleaned_events,
                shown,
                USER_ADVERTISER_KEY,
                hot_keys,
                taken=before(F.max, "timestamp"),
                exposed=ever(F.max, lit(True)),
            )
            .groupBy(*USER_ADVERTISER_KEY, "event_type", "taken", "exposed")
            .agg(count("*").alias("clean"))
        )

    logs = complete_events(events), complete_rows(impressions)
    last_touch_counts = find_hot_keys(USER_ADVERTISER_KEY, *logs).per_route(
        count_events_per_last_touch, *logs
    )
    raw_events = events.select(*REPORT_KEY, is_complete(events).alias("complete"))

    clean_count = col("clean")
    last_touch_ts = col("taken")
    is_exposed = col("exposed")
    outcome_aggs = {
        "incomplete": count_if(~col("complete")),
        "repeated_click": count_if("complete") - coalesce(F.sum(clean_count), lit(0)),
        "never_exposed": F.sum(when(is_exposed.isNull(), clean_count)),
        "no_earlier_impression": F.sum(
            when(is_exposed & last_touch_ts.isNull(), clean_count)
        ),
        "attributed": count(last_touch_ts),
        "already_claimed": F.sum(when(last_touch_ts.isNotNull(), clean_count - 1)),
    }
    return (
        last_touch_counts.unionByName(raw_events, allowMissingColumns=True)
        .groupBy(*REPORT_KEY)
        .agg(*(agg_expr.alias(name) for name, agg_expr in outcome_aggs.items()))
        .unpivot(list(REPORT_KEY), list(outcome_aggs), "outcome", "events")
        .filter("events > 0")
    )


def lookback_sensitivity(
    attributions: DataFrame, lookbacks: Sequence[int] = LOOKBACKS
) -> DataFrame:
    """Count attributed events and users for each lookback window, with the ``share`` of attributions retained."""
    lookback_seconds = explode(lit(list(lookbacks)).cast("array<bigint>"))
    return (
        attributions.withColumn("lookback_seconds", lookback_seconds)
        .groupBy(*REPORT_KEY, "user_id", "lookback_seconds")
        .agg(
            count("*").alias("all"),
            count_if(lag_seconds() <= col("lookback_seconds")).alias("within"),
        )
        .groupBy(*REPORT_KEY, "lookback_seconds")
        .agg(
            F.sum("within").alias("events"),
            count_if(col("within") > 0).alias("users"),
            (F.sum("within") / F.sum("all")).alias("share"),
        )
    )


def dedupe_range_sensitivity(
    events: DataFrame, impressions: DataFrame, ranges: Sequence[int] = REPEAT_RANGES
) -> DataFrame:
    """Count each advertiser's raw, deduplicated and attributed clicks for each deduplication window.

    All windows are evaluated in one pass over the impressions.
    """
    range_seconds = explode(lit(list(ranges)).cast("array<bigint>"))
    clicks = complete_rows(filter_event_type(events, CLICK), "event_id")
    shown = complete_rows(impressions)

    def count_clicks_per_last_touch(
        hot_keys: HotKeys, clicks: DataFrame, shown: DataFrame
    ) -> DataFrame:
        exploded_clicks = clicks.withColumn("range_seconds", range_seconds)
        deduped_clicks = dedupe_within_window(
            exploded_clicks,
            [*CLICK_KEYS, "range_seconds"],
            col("range_seconds"),
            hot_keys,
        )
        return (
            with_measures(
                deduped_clicks.drop("event_id"),
                shown,
                USER_ADVERTISER_KEY,
                hot_keys,
                taken=before(F.max, "timestamp"),
            )
            .groupBy(*USER_ADVERTISER_KEY, "range_seconds", "taken")
            .count()
        )

    deduped_counts = (
        find_hot_keys(USER_ADVERTISER_KEY, clicks, shown)
        .per_route(count_clicks_per_last_touch, clicks, shown)
        .groupBy("advertiser_id", "range_seconds")
        .agg(
            F.sum("count").alias("kept_clicks"),
            count("taken").alias("attributed_clicks"),
        )
    )
    raw_counts = clicks.groupBy("advertiser_id").agg(count("*").alias("raw_clicks"))
    return deduped_counts.join(raw_counts, "advertiser_id").select(
        "advertiser_id",
        "range_seconds",
        "raw_clicks",
        "kept_clicks",
        "attributed_clicks",
    )


def get_delivery_sundays(
    events: DataFrame, impressions: DataFrame
) -> list[datetime.date]:
    """Return the distinct Sunday delivery dates across both logs, in ascending order."""
    delivery_days = events.select("delivery_day").union(
        impressions.select("delivery_day")
    )
    return sorted(
        row[0]
        for row in delivery_days.filter(weekday("delivery_day") == _SUNDAY)
        .distinct()
        .collect()
    )


def reports_as_of(
    events: DataFrame, impressions: DataFrame, dates: Sequence[datetime.date]
) -> DataFrame:
    """Count attributed events and users as of each date, using only the rows delivered by then.

    Only events are replicated per date. Impressions, the larger log, are processed once per batch of dates.
    """
    if not dates:
        schema = "as_of date, advertiser_id bigint, event_type string, events bigint, users bigint"
        return empty_table(events.sparkSession, schema)
    events = complete_rows(events, "event_id", "event_type", "delivery_day")
    shown = complete_rows(impressions, "delivery_day")
    hot_keys = find_hot_keys(USER_ADVERTISER_KEY, events, shown)
    dates = sorted(set(dates))
    date_batches = (
        dates[start : start + _DATES_PER_BATCH]
        for start in range(0, len(dates), _DATES_PER_BATCH)
    )
    batch_attributions = (
        hot_keys.per_route(partial(_attributions_as_of, dates=batch), events, shown)
        for batch in date_batches
    )
    return count_events_and_users(
        reduce(DataFrame.union, batch_attributions), ["as_of", *REPORT_KEY]
    )


def _attributions_as_of(
    hot_keys: HotKeys, events: DataFrame, shown: DataFrame, dates: list[datetime.date]
) -> DataFrame:
    delivered_events = events.withColumn("as_of", explode(lit(dates))).filter(
        "delivery_day <= as_of"
    )
    deduped_clicks = dedupe_within_window(
        filter_event_type(delivered_events, CLICK),
        [*CLICK_KEYS, "event_type", "as_of"],
        hot=hot_keys,
    )
    cleaned_events = (
        exclude_event_type(delivered_events, CLICK)
        .drop("delivery_day")
        .unionByName(deduped_clicks)
        .drop("event_id")
    )
    last_touch_measures = {
        f"latest_{index}": before(
            F.max, when(col("delivery_day") <= date, col("timestamp"))
        )
        for index, date in enumerate(dates)
    }
    last_touch_ts = coalesce(
        *(
            when(col("as_of") == date, col(name))
            for date, name in zip(dates, last_touch_measures)
        )
    )
    last_touches = (
        lookup_measures(
            cleaned_events, shown, USER_ADVERTISER_KEY, hot_keys, **last_touch_measures
        )
        .withColumns(
            {"impression_timestamp": last_touch_ts, "event_timestamp": col("timestamp")}
        )
        .filter("impression_timestamp IS NOT NULL")
    )
    return keep_first_event_per_impression(last_touches, ["as_of"])
