"""Estimate incrementality: how many attributed purchases were caused by the ads.

Users whom an advertiser never targets are poor controls, since targeting correlates with interest. The
control group is instead the users *not yet* exposed to the same advertiser. Their purchase rate is
compared with that of exposed users, stratified by week and by the user's impression volume from
other advertisers. The strata are pooled into a Mantel-Haenszel rate ratio.

The estimate is observational. It understates the effect when users are targeted because of a recent purchase.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    nullifzero,
    sequence,
    sqrt,
)

from touchline.functions.times import WEEK, period_index
from touchline.operators.attribution import attribute
from touchline.operators.logs import (
    USER_ADVERTISER_KEY,
    PURCHASE,
    complete_rows,
    observed_period,
    filter_event_type,
    select_purchases,
)
from touchline.operators.skew import find_hot_keys
from touchline.session import materialize, stores_only_its_result

_STRATUM_KEY = ("advertiser_id", "activity", "week")

# Standard normal critical value for a 95% confidence interval.
_Z_SCORE_95 = 1.96

# Conventional minimum count per group for the interval's normal approximation to hold.
_MIN_RELIABLE_PURCHASES = 5


@stores_only_its_result
def incremental_lift(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Estimate each advertiser's exposed-to-control purchase ``rate_ratio`` and incremental purchases.

    ``incremental_purchases`` is the attributed purchases times ``1 - 1 / rate_ratio``, with a 95% confidence
    interval in ``incremental_low`` and ``incremental_high``. Each advertiser is smoothed with one no-effect
    pseudo-purchase, so small advertisers get a conservative estimate even with no control purchases.
    The estimates are null only when total exposed time or total control time is zero.
    ``reliable`` is false when either group has fewer than five purchases; do not act on those rows.
    """
    exposed_time = col("exposed_seconds")
    total_time = col("exposed_seconds") + col("control_seconds")
    exposed_share = exposed_time / total_time
    overall_share = F.sum(exposed_time) / F.sum(total_time)
    smoothing_term = nullifzero(overall_share * (1 - overall_share))
    exposed_purchases = col("exposed_purchases")
    control_purchases = col("control_purchases")
    pooled = (
        _aggregate_strata(events, impressions)
        .groupBy("advertiser_id")
        .agg(
            F.sum(exposed_purchases).alias("exposed_purchases"),
            F.sum(control_purchases).alias("control_purchases"),
            (F.sum(exposed_purchases * (1 - exposed_share)) + smoothing_term).alias(
                "with_ads"
            ),
            (F.sum(control_purchases * exposed_share) + smoothing_term).alias(
                "without_ads"
            ),
            (
                F.sum(
                    (exposed_purchases + control_purchases)
                    * exposed_share
                    * (1 - exposed_share)
                )
                + smoothing_term
            ).alias("spread"),
        )
    )
    attributed_counts = (
        attribute(filter_event_type(events, PURCHASE), impressions)
        .groupBy("advertiser_id")
        .agg(count("*").alias("attributed_purchases"))
    )
    pooled = pooled.join(attributed_counts, "advertiser_id", "left").fillna(
        0, "attributed_purchases"
    )

    rate_ratio = col("with_ads") / col("without_ads")
    # Uses the Greenland-Robins standard error of the log rate ratio.
    error_factor = exp(
        _Z_SCORE_95 * sqrt(col("spread") / (col("with_ads") * col("without_ads")))
    )

    def estimate_incremental_purchases(inverse_ratio: Column) -> Column:
        return col("attributed_purchases") * (1 - inverse_ratio)

    return pooled.select(
        "advertiser_id",
        "attributed_purchases",
        exposed_purchases,
        control_purchases,
        rate_ratio.alias("rate_ratio"),
        estimate_incremental_purchases(1 / rate_ratio).alias("incremental_purchases"),
        estimate_incremental_purchases(error_factor / rate_ratio).alias(
            "incremental_low"
        ),
        estimate_incremental_purchases(1 / (error_factor * rate_ratio)).alias(
            "incremental_high"
        ),
        (
            rate_ratio.isNotNull()
            & (least(exposed_purchases, control_purchases) >= _MIN_RELIABLE_PURCHASES)
        ).alias("reliable"),
    )


def _aggregate_strata(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Aggregate exposed and control person-time and purchases by advertiser, activity level and week."""
    start, end = observed_period(events, impressions)
    timestamp = col("timestamp")
    exposed_at = col("exposed_at")
    other_impression_count = F.sum("count").over(Window.partitionBy("user_id")) - col(
        "count"
    )
    first_exposures = materialize(
        complete_rows(impressions)
        .filter(timestamp < end)
        .groupBy(*USER_ADVERTISER_KEY)
        .agg(F.min(timestamp).alias("exposed_at"), count("*").alias("count"))
        .select(
            *USER_ADVERTISER_KEY,
            exposed_at,
            floor(log2(other_impression_count + 1)).alias("activity")
        )
    )

    week_start = start + col("week") * WEEK
    week_end = least(week_start + WEEK, lit(end))
    exposure_start = least(greatest(exposed_at, week_start), week_end)
    person_time = (
        first_exposures.withColumn(
            "week",
            explode(
                sequence(lit(0).cast("long"), lit(max(end - start - 1, 0) // WEEK))
            ),
        )
        .groupBy(*_STRATUM_KEY)
        .agg(
            F.sum(week_end - exposure_start).alias("exposed_seconds"),
            F.sum(exposure_start - week_start).alias("control_seconds"),
        )
    )
    purchases = select_purchases(events).filter(
        (timestamp >= start) & (timestamp < end)
    )
    purchase_counts = (
        find_hot_keys(USER_ADVERTISER_KEY, purchases)
        .join(purchases.distinct(), first_exposures)
        .withColumn("week", period_index(timestamp - start, WEEK))
        .groupBy(*_STRATUM_KEY)
        .agg(
            count_if(timestamp > exposed_at).alias("exposed_purchases"),
            count_if(timestamp <= exposed_at).alias("control_purchases"),
        )
    )
    return person_time.join(purchase_counts, list(_STRATUM_KEY), "left").fillna(0)
