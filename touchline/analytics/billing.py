"""Billing checks for attributed events: report maturity, invalid traffic, and new versus repeat purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, unix_date, when

from touchline.functions.times import DAY, period_index
from touchline.operators.attribution import (
    REPORT_KEY,
    attribute,
    attribute_with_min_value,
    events_per_user,
)
from touchline.operators.logs import (
    USER_ADVERTISER_KEY,
    PURCHASE,
    complete_rows,
    filter_event_type,
    select_purchases,
)


def report_maturity(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Count attributions by event type and arrival delay (``days_after``) from the event's UTC day.

    An attribution arrives once both its event and its impression are delivered, using the earliest
    delivery for each timestamp. ``share_known`` is the cumulative share, which indicates how long
    to wait for late-arriving data before finalizing a daily report.
    """
    arrival_day = unix_date("delivery_day")
    event_keys = [*USER_ADVERTISER_KEY, "event_type", "event_timestamp"]
    event_arrivals = (
        complete_rows(events, "event_type", "delivery_day")
        .withColumnRenamed("timestamp", "event_timestamp")
        .groupBy(*event_keys)
        .agg(F.min(arrival_day).alias("event_arrival"))
    )
    event_day = period_index("event_timestamp", DAY)
    days_after = greatest("event_arrival", "impression_arrival", event_day) - event_day
    event_type_window = Window.partitionBy("event_type")
    share_known = F.sum("events").over(event_type_window.orderBy("days_after")) / F.sum(
        "events"
    ).over(event_type_window)
    return (
        attribute_with_min_value(
            events,
            impressions.withColumn("impression_arrival", arrival_day),
            "impression_arrival",
        )
        .join(event_arrivals, event_keys)
        .groupBy("event_type", days_after.alias("days_after"))
        .agg(count("*").alias("events"))
        .withColumn("share_known", share_known)
    )


def net_reports(attributions: DataFrame, invalid_users: DataFrame) -> DataFrame:
    """Count attributed events and users before and after excluding ``invalid_users``, which must be distinct."""
    is_valid = col("invalid").isNull()
    return (
        events_per_user(attributions)
        .join(
            invalid_users.select("user_id", lit(True).alias("invalid")),
            "user_id",
            "left",
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.sum("count").alias("gross_events"),
            F.sum(when(is_valid, col("count")).otherwise(0)).alias("net_events"),
            count("*").alias("gross_users"),
            count_if(is_valid).alias("net_users"),
        )
    )


def new_and_repeat_purchases(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Split each advertiser's attributed purchases into new-customer acquisitions and repeat purchases.

    ``won_buyers`` counts the ``buyers`` whose first purchase was attributed. All other
    attributed purchases are ``repeat_purchases``.
    """
    attributions = attribute(filter_event_type(events, PURCHASE), impressions)
    acquired_buyer_count = count_if(col("first_attributed") == col("first_purchase"))
    return (
        attributions.unionByName(select_purchases(events), allowMissingColumns=True)
        .groupBy(*USER_ADVERTISER_KEY)
        .agg(
            F.min("timestamp").alias("first_purchase"),
            F.min("event_timestamp").alias("first_attributed"),
            count("event_timestamp").alias("attributed"),
        )
        .groupBy("advertiser_id")
        .agg(
            count("*").alias("buyers"),
            acquired_buyer_count.alias("won_buyers"),
            (F.sum("attributed") - acquired_buyer_count).alias("repeat_purchases"),
        )
    )
