"""Approximate aggregations using fixed-size sketches that are built per task and merged."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from touchline.functions.times import week_start, utc_date
from touchline.operators.attribution import (
    REPORT_KEY,
    attribute,
    events_per_user,
    lag_seconds,
)
from touchline.operators.logs import USER_ADVERTISER_KEY, complete_rows
from touchline.operators.skew import repartition_and_join, shuffle_partitions
from touchline.session import materialize, stores_only_its_result

# Base-2 logarithms of the sketch sizes. Standard error is 0.8% for HLL (16 KB) and 0.4% for theta (about 1 MB).
HLL_PRECISION = 14
THETA_PRECISION = 16

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Every input partition yields a sketch. For the larger sketch types, this caps how many one task merges.
_SUMMARIES_PER_MERGE = 4096


def _partial_merge_key() -> Column:
    return floor(spark_partition_id() / _SUMMARIES_PER_MERGE)


def _user_sketch() -> Column:
    # Sketches ignore empty strings, so hash the ids to integers first.
    return hll_sketch_agg(xxhash64("user_id"), HLL_PRECISION)


def estimate_users(attributions: DataFrame) -> DataFrame:
    """Return exact event counts and approximate distinct user counts per advertiser and event type."""
    return attributions.groupBy(*REPORT_KEY).agg(
        count("*").alias("events"),
        hll_sketch_estimate(_user_sketch()).alias("users_estimate"),
    )


def daily_audience_summaries(impressions: DataFrame) -> DataFrame:
    """Return the ``impressions`` count and a HyperLogLog sketch of ``users`` per advertiser and UTC day."""
    return (
        complete_rows(impressions)
        .groupBy("advertiser_id", utc_date("timestamp").alias("day"))
        .agg(count("*").alias("impressions"), _user_sketch().alias("users"))
    )


def rollup_reach(summaries: DataFrame) -> DataFrame:
    """Estimate reach by advertiser and week from daily summaries. Null keys mark subtotal rows."""
    return (
        summaries.withColumn("week_start", week_start("day"))
        .cube("advertiser_id", "week_start")
        .agg(
            F.sum("impressions").alias("impressions"),
            hll_sketch_estimate(hll_union_agg("users")).alias("reach_estimate"),
        )
    )


def estimate_lag_quantiles(
    attributions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of the lag from impression to event, per event type."""
    quantiles = percentile_approx(
        lag_seconds(),
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        attributions.groupBy("event_type")
        .agg(
            count("*").alias("events"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("lags"),
        )
        .select("*", explode("lags").alias("pct", "lag_estimate"))
        .select("event_type", "pct", "events", "lag_estimate")
    )


@stores_only_its_result
def estimate_overlap(impressions: DataFrame) -> DataFrame:
    """Estimate shared and combined reach for each advertiser pair, using one theta sketch per advertiser.

    Advertisers are hashed into buckets, and each bucket pair is a separate join key. Each sketch is shuffled twice
    per bucket, so there are only enough buckets to give every partition a few join keys.
    """
    sketches = materialize(
        impressions.dropna(subset=USER_ADVERTISER_KEY)
        .withColumn("merge", _partial_merge_key())
        .groupBy("advertiser_id", "merge")
        .agg(theta_sketch_agg(xxhash64("user_id"), THETA_PRECISION).alias("sketch"))
        .groupBy("advertiser_id")
        .agg(theta_union_agg("sketch", THETA_PRECISION).alias("sketch"))
    )
    num_buckets = max(
        min(
            math.isqrt(8 * shuffle_partitions(impressions.sparkSession)),
            sketches.count(),
        ),
        1,
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.select(
            col("advertiser_id").alias(f"advertiser_{suffix}"),
            col("sketch").alias(f"sketch_{suffix}"),
            theta_sketch_estimate("sketch").alias(f"users_{suffix}"),
            pmod(F.hash("advertiser_id"), num_buckets).alias(f"group_{suffix}"),
            explode(sequence(lit(0), lit(num_buckets - 1))).alias(
                f"group_{other_suffix}"
            ),
        )

    intersection_estimate = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        repartition_and_join(
            build_join_side("a", "b"), build_join_side("b", "a"), ["group_a", "group_b"]
        )
        .filter("advertiser_a < advertiser_b")
        .withColumn(
            "shared_estimate", least(intersection_estimate, "users_a", "users_b")
        )
        .withColumn(
            "union_estimate", col("users_a") + col("users_b") - col("shared_estimate")
        )
        .select("advertiser_a", "advertiser_b", "shared_estimate", "union_estimate")
    )


def find_heavy_hitters(impressions: DataFrame, share: float = 0.001) -> DataFrame:
    """Find users with at least ``share`` of all impression rows, without a full per-user aggregation.

    Each task builds a frequent-items sketch whose error is below half that share, and the sketches are merged
    in two stages. The top ``2 / share`` items are guaranteed to include every such user. A second scan counts rows
    per candidate, with all other users in a single group.
    """
    users = impressions.select("user_id").dropna()
    top_k = math.ceil(2 / share)
    candidates = (
        users.withColumn("merge", _partial_merge_key())
        .groupBy("merge")
        .agg(expr(f"approx_top_k_accumulate(user_id, {4 * top_k}) AS summary"))
        # Without a grouping key, Spark fails on the sketch of an empty partition.
        .groupBy(lit("all"))
        .agg(expr(f"approx_top_k_combine(summary, {4 * top_k}) AS summary"))
        .selectExpr(
            f"explode(approx_top_k_estimate(summary, {top_k}).item) AS candidate"
        )
    )
    counts = materialize(
        users.join(broadcast(candidates), col("user_id") == col("candidate"), "left")
        .groupBy(col("candidate").alias("user_id"))
        .agg(count("*").alias("impressions_estimate"))
    )
    return (
        counts.withColumn(
            "total_impressions", counts.agg(F.sum("impressions_estimate")).scalar()
        )
        .filter(col("impressions_estimate") / col("total_impressions") >= share)
        .dropna()
    )


def sampled_preview(
    events: DataFrame, impressions: DataFrame, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Count attributed events per user on a deterministic user-level sample, taken before any shuffle."""
    is_sampled = pmod(xxhash64(lit(seed), "user_id"), sampling_factor) == 0
    return (
        events_per_user(
            attribute(events.filter(is_sampled), impressions.filter(is_sampled))
        )
        .withColumnRenamed("count", "events")
        .withColumn("weighted_events", col("events") * sampling_factor)
    )
