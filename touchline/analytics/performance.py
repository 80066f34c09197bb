"""Ad performance metrics by week, creative and campaign, and attribution lag statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
    when,
)

from touchline.functions.times import DAY, WEEK, week_start, utc_date
from touchline.operators.attribution import (
    REPORT_KEY,
    attribute_to_creatives,
    count_impressions_and_attributions,
    lag_seconds,
    latest_row_sort_key,
)
from touchline.operators.logs import (
    CLICK,
    CREATIVE_KEY,
    USER_ADVERTISER_KEY,
    PURCHASE,
    VISIT,
    select_clicks,
    complete_rows,
    filter_event_type,
    select_purchases,
)
from touchline.operators.skew import HotKeys, find_hot_keys
from touchline.operators.timeline import (
    at_or_before,
    before,
    ever,
    lookup_measures,
    running_measures,
)
from touchline.session import materialize, stores_only_its_result


def rollup(attributions: DataFrame) -> DataFrame:
    """Count events and exact distinct users by advertiser, event type and week, with all subtotals (null keys)."""
    return (
        attributions.groupBy(
            *REPORT_KEY,
            "user_id",
            week_start(utc_date("event_timestamp")).alias("week_start"),
        )
        .count()
        .cube(*REPORT_KEY, "week_start")
        .agg(F.sum("count").alias("events"), count_distinct("user_id").alias("users"))
    )


def _aggregate_by_creative(
    events: DataFrame, impressions: DataFrame, event_types: Sequence[str]
) -> DataFrame:
    """Compute distinct ``impressions`` and each ``<type>_count`` per advertiser and creative, including null creatives."""
    distinct_impressions = complete_rows(impressions, "creative_id").distinct()
    return count_impressions_and_attributions(
        distinct_impressions,
        attribute_to_creatives(events, impressions),
        CREATIVE_KEY,
        event_types,
    )


def creative_performance(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Count each creative's attributed clicks, visits and purchases, and rank it within its advertiser."""
    rank_window = Window.partitionBy("advertiser_id").orderBy(
        desc("purchase_count"), desc("click_count"), asc_nulls_last("creative_id")
    )
    return _aggregate_by_creative(
        events, impressions, [CLICK, VISIT, PURCHASE]
    ).withColumns(
        {
            "click_rate": col("click_count") / col("impressions"),
            "creative_rank": row_number().over(rank_window),
        }
    )


def campaign_cost_per_purchase(
    events: DataFrame,
    impressions: DataFrame,
    creatives: DataFrame,
    advertisers: DataFrame,
) -> DataFrame:
    """Compute each campaign's media spend and cost per attributed purchase.

    The logs are pre-aggregated to one row per creative to keep the dimension table joins small.
    """
    spend_millicents = col("impressions") * coalesce("cpm_cents", lit(0))
    return (
        _aggregate_by_creative(
            filter_event_type(events, PURCHASE), impressions, [PURCHASE]
        )
        .join(
            creatives.select("creative_id", "campaign_id", "cpm_cents"),
            "creative_id",
            "left",
        )
        .join(
            advertisers.select("advertiser_id", "advertiser_name"),
            "advertiser_id",
            "left",
        )
        .groupBy("advertiser_id", "campaign_id", "advertiser_name")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("purchase_count").alias("purchases"),
            (F.sum(spend_millicents) / 1000).alias("spend_cents"),
        )
        .withColumn("cents_per_purchase", try_divide("spend_cents", "purchases"))
    )


@stores_only_its_result
def lag_percentiles(
    attributions: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the impression-to-event lag, per advertiser and event type.

    Percentiles come from a cumulative histogram, so no task has to hold all of a group's lags in memory.
    """
    histogram = materialize(
        attributions.groupBy(*REPORT_KEY, lag_seconds().alias("timestamp")).count()
    )
    cumulative_counts = running_measures(
        histogram,
        REPORT_KEY,
        so_far=at_or_before(F.sum, "count"),
        total=ever(F.sum, "count"),
    )
    lag = col("timestamp")

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, lag)).alias(
            f"p{percent}_lag"
        )

    return cumulative_counts.groupBy(*REPORT_KEY).agg(
        F.sum("count").alias("events"),
        (F.sum(lag.cast("double") * col("count")) / F.sum("count")).alias("mean_lag"),
        *map(percentile, percents),
        F.max(lag).alias("max_lag"),
    )


def click_or_view_through(
    events: DataFrame, impressions: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Classify each purchase as ``click``, ``view`` or ``organic`` using its advertiser's attribution windows.

    A click within its window takes precedence over any impression. A null window means no limit.
    """
    touches = (
        select_clicks(events)
        .withColumn("click", col("timestamp"))
        .unionByName(
            complete_rows(impressions).withColumn("view", col("timestamp")),
            allowMissingColumns=True,
        )
    )
    last_touches = lookup_measures(
        select_purchases(events),
        touches,
        USER_ADVERTISER_KEY,
        click=before(F.max, "click"),
        view=before(F.max, "view"),
    )

    def timestamp_within_window(touch_type: str) -> Column:
        window_seconds = col(f"{touch_type}_window_days").cast("long") * DAY
        return when(
            window_seconds.isNull()
            | (col("timestamp") - col(touch_type) <= window_seconds),
            col(touch_type),
        )

    click_ts = timestamp_within_window("click")
    view_ts = timestamp_within_window("view")
    return last_touches.join(advertisers, "advertiser_id", "left").select(
        "advertiser_id",
        "user_id",
        col("timestamp").alias("purchase_timestamp"),
        when(click_ts.isNotNull(), "click")
        .when(view_ts.isNotNull(), "view")
        .otherwise("organic")
        .alias("credit"),
        coalesce(click_ts, view_ts).alias("touch_timestamp"),
    )


def cross_advertiser_last_touch(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Count purchases by the advertiser of the buyer's last impression, to measure cross-advertiser spillover.

    Timestamp ties resolve to the purchase's own advertiser first, then to the smallest advertiser id.
    """
    is_view = col("is_view")
    logs = select_purchases(events).unionByName(
        complete_rows(impressions).withColumn("is_view", lit(True)),
        allowMissingColumns=True,
    )

    def add_last_impressions(hot_keys: HotKeys, df: DataFrame) -> DataFrame:
        last_impression = before(
            F.max, when(is_view, latest_row_sort_key("advertiser_id"))
        )
        last_same_advertiser_ts = before(F.max, when(is_view, col("timestamp")))
        return running_measures(
            running_measures(df, ["user_id"], hot_keys, seen=last_impression),
            USER_ADVERTISER_KEY,
            hot_keys,
            own=last_same_advertiser_ts,
        )

    last_touches = (
        find_hot_keys(["user_id"], logs)
        .per_route(add_last_impressions, logs)
        .filter(is_view.isNull())
    )
    last_touch_advertiser = when(
        col("own") == col("seen.timestamp"), col("advertiser_id")
    ).otherwise(col("seen.advertiser_id"))
    return last_touches.groupBy(
        "advertiser_id", last_touch_advertiser.alias("shown_advertiser_id")
    ).agg(count("*").alias("purchases"), count_distinct("user_id").alias("users"))


def post_purchase_impressions(
    events: DataFrame, impressions: DataFrame, within_seconds: int = WEEK
) -> DataFrame:
    """Count each creative's impressions served within ``within_seconds`` after the user purchased from the advertiser."""

    def count_impressions_per_user(
        hot_keys: HotKeys, valid_impressions: DataFrame, purchases: DataFrame
    ) -> DataFrame:
        is_post_purchase = col("timestamp") - col("bought") <= within_seconds
        return (
            lookup_measures(
                valid_impressions,
                purchases,
                USER_ADVERTISER_KEY,
                hot_keys,
                bought=before(F.max, "timestamp"),
            )
            .groupBy(*USER_ADVERTISER_KEY, "creative_id")
            .agg(
                count("*").alias("impressions"),
                count_if(is_post_purchase).alias("wasted"),
            )
        )

    logs = complete_rows(impressions, "creative_id"), select_purchases(events)
    return (
        find_hot_keys(USER_ADVERTISER_KEY, *logs)
        .per_route(count_impressions_per_user, *logs)
        .groupBy(*CREATIVE_KEY)
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("wasted").alias("wasted"),
            count_if(col("wasted") > 0).alias("wasted_users"),
        )
        .withColumn("wasted_share", col("wasted") / col("impressions"))
    )
