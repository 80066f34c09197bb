"""Journeys: the sequences of impressions between a user's purchases from one advertiser.

A touch is an impression deduplicated by second and creative. It belongs to the journey of the first strictly
later purchase. Touches with no later purchase form the user's non-converting journey, whose
``purchase_timestamp`` is null.

A journey can be arbitrarily long, so it is never collected into an array of touches. Credit models work on
:func:`journey_creatives`, where a journey has at most one row per creative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from touchline.operators.logs import (
    USER_ADVERTISER_KEY,
    select_purchases,
    select_touches,
)
from touchline.operators.skew import HotKeys, find_hot_keys
from touchline.operators.timeline import after, lookup_measures

JOURNEY_KEY = (*USER_ADVERTISER_KEY, "purchase_timestamp")


def journey_touches(
    events: DataFrame, impressions: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Each touch with the ``purchase_timestamp`` that ends its journey."""
    return lookup_measures(
        select_touches(impressions),
        select_purchases(events),
        USER_ADVERTISER_KEY,
        hot,
        purchase_timestamp=after(F.min, "timestamp"),
    )


def journey_creatives(
    events: DataFrame, impressions: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Aggregate ``touches``, ``first_timestamp`` and ``last_timestamp`` per journey and creative."""

    def aggregate_touches(
        route: HotKeys, events: DataFrame, impressions: DataFrame
    ) -> DataFrame:
        return (
            journey_touches(events, impressions, route)
            .groupBy(*JOURNEY_KEY, "creative_id")
            .agg(
                count("*").alias("touches"),
                F.min("timestamp").alias("first_timestamp"),
                F.max("timestamp").alias("last_timestamp"),
            )
        )

    if hot is None:
        hot = find_hot_keys(
            USER_ADVERTISER_KEY, select_purchases(events), select_touches(impressions)
        )
    return hot.per_route(aggregate_touches, events, impressions)


def ends_in_purchase() -> Column:
    """Return a predicate for rows whose journey ends in a purchase."""
    return col("purchase_timestamp").isNotNull()


def first_touch() -> Column:
    """Aggregate :func:`journey_creatives` rows to the timestamp and creative of the first touch."""
    return F.min(struct("first_timestamp", "creative_id"))


def last_touch() -> Column:
    """Aggregate :func:`journey_creatives` rows to the timestamp and creative of the last touch."""
    return F.max(struct("last_timestamp", "creative_id"))
