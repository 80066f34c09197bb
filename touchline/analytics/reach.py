"""Exact reach, audience overlap and frequency metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    flatten,
    get,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
)

from touchline.functions.times import DAY, utc_date
from touchline.operators.cooccurrence import count_co_occurrences
from touchline.operators.logs import USER_ADVERTISER_KEY, complete_rows
from touchline.operators.timeline import with_trailing_count
from touchline.session import materialize


def rolling_reach(impressions: DataFrame, window_days: int = 7) -> DataFrame:
    """Count each advertiser's daily, rolling, new and cumulative distinct users.

    A user enters the rolling window (+1) on each active day and exits (-1) ``window_days`` later
    or on their next active day, whichever comes first. Running sums of these deltas replace distinct counts.
    """

    def build_deltas(day: Column, index: Column) -> Column:
        exit_day = least(date_add(day, window_days), get("days", index + 1))
        return array(
            struct(
                day.alias("day"), lit(1).alias("move"), (index == 0).alias("is_new")
            ),
            struct(
                exit_day.alias("day"), lit(-1).alias("move"), lit(False).alias("is_new")
            ),
        )

    cumulative_window = Window.partitionBy("advertiser_id").orderBy("day")
    return (
        complete_rows(impressions)
        .groupBy(*USER_ADVERTISER_KEY)
        .agg(sort_array(collect_set(utc_date("timestamp"))).alias("days"))
        .select("advertiser_id", inline(flatten(transform("days", build_deltas))))
        .groupBy("advertiser_id", "day")
        .agg(
            count_if(col("move") > 0).alias("daily_users"),
            F.sum("move").alias("move"),
            count_if("is_new").alias("new_users"),
        )
        .select(
            "advertiser_id",
            "day",
            "daily_users",
            F.sum("move").over(cumulative_window).alias("weekly_users"),
            "new_users",
            F.sum("new_users").over(cumulative_window).alias("total_users"),
        )
        .filter("daily_users > 0")
    )


def audience_overlap(impressions: DataFrame) -> DataFrame:
    """Compute the exact shared user count and Jaccard index for each overlapping advertiser pair."""
    users = (
        impressions.dropna(subset=USER_ADVERTISER_KEY)
        .groupBy("user_id")
        .agg(collect_set("advertiser_id").alias("seen"))
    )
    pair_counts = materialize(count_co_occurrences(users, "seen")).select(
        col("item_a").alias("advertiser_a"),
        col("item_b").alias("advertiser_b"),
        col("weight").cast("long").alias("shared_users"),
    )
    audience_sizes = pair_counts.filter("advertiser_a = advertiser_b")
    shared_users = col("shared_users")
    return (
        pair_counts.filter("advertiser_a < advertiser_b")
        .join(
            audience_sizes.select("advertiser_a", shared_users.alias("users_a")),
            "advertiser_a",
        )
        .join(
            audience_sizes.select("advertiser_b", shared_users.alias("users_b")),
            "advertiser_b",
        )
        .select("advertiser_a", "advertiser_b", "users_a", "users_b", shared_users)
        .withColumn(
            "jaccard", shared_users / (col("users_a") + col("users_b") - shared_users)
        )
    )


def frequency_cap_breaches(impressions: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Find users whose impressions in a sliding 24-hour window exceed the advertiser's frequency cap."""
    caps = advertisers.select("advertiser_id", "frequency_cap").dropna()
    impressions_with_caps = (
        complete_rows(impressions, "creative_id").join(caps, "advertiser_id").distinct()
    )
    return (
        with_trailing_count(impressions_with_caps, USER_ADVERTISER_KEY, DAY, "load")
        .filter("load > frequency_cap")
        .groupBy("advertiser_id", "user_id")
        .agg(
            count("*").alias("breaches"),
            F.min("timestamp").alias("first_breach"),
            F.max("load").alias("peak_load"),
        )
    )
