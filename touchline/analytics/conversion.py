"""Conversion analytics: funnels, time to purchase, frequency response and cohorts."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    least,
    lit,
    product,
    when,
)

from touchline.functions.times import DAY, WEEK, week_start, period_index, utc_date
from touchline.operators.logs import (
    CLICK,
    USER_ADVERTISER_KEY,
    PURCHASE,
    VISIT,
    complete_rows,
    first_impressions,
    observed_period,
    filter_event_type,
    select_purchases,
)
from touchline.operators.skew import HotKeys, find_hot_keys
from touchline.operators.timeline import after, ever, lookup_measures
from touchline.session import materialize, stores_only_its_result


def _reverse_cumulative_sum(count: Column, order_col: str) -> Column:
    """Sum ``count`` over the advertiser's histogram rows whose ``order_col`` is at least the current row's."""
    return F.sum(count).over(
        Window.partitionBy("advertiser_id").orderBy(desc(order_col))
    )


@stores_only_its_result
def funnel(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Count users per advertiser at each ordered funnel stage: exposed, clicked, visited and purchased.

    The click must come strictly after the first impression; later stages may share a timestamp.
    """
    hot_keys = find_hot_keys(USER_ADVERTISER_KEY, complete_rows(events))

    def get_next_stage(previous_stage: DataFrame, event_type: str) -> DataFrame:
        return (
            hot_keys.join(
                complete_rows(filter_event_type(events, event_type)), previous_stage
            )
            .filter("timestamp >= reached")
            .groupBy(*USER_ADVERTISER_KEY, "exposed_at")
            .agg(F.min("timestamp").alias("reached"))
        )

    exposed = materialize(first_impressions(impressions)).select(
        *USER_ADVERTISER_KEY,
        col("timestamp").alias("exposed_at"),
        (col("timestamp") + 1).alias("reached"),
    )
    clicked = materialize(get_next_stage(exposed, CLICK))
    visited = materialize(get_next_stage(clicked, VISIT))
    stages = {
        "exposed": exposed,
        "clicked": clicked,
        "visited": visited,
        "purchased": get_next_stage(visited, PURCHASE),
    }

    stage = col("stage")
    user_stages = reduce(
        DataFrame.unionByName,
        (df.withColumn("stage", lit(name)) for name, df in stages.items()),
    )
    return user_stages.groupBy("advertiser_id").agg(
        *(count_if(stage == name).alias(name) for name in stages),
        avg(when(stage == "purchased", col("reached") - col("exposed_at"))).alias(
            "mean_seconds"
        ),
    )


def time_to_first_purchase(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Compute each advertiser's Kaplan-Meier curve of days from first impression to first purchase.

    Users with no purchase by the end of the last delivery day are right-censored at that time.
    """
    _, period_end = observed_period(events, impressions)
    is_observed = col("timestamp") < period_end
    purchases = select_purchases(events.filter(is_observed))
    exposed_users = lookup_measures(
        first_impressions(impressions.filter(is_observed)),
        purchases,
        USER_ADVERTISER_KEY,
        find_hot_keys(USER_ADVERTISER_KEY, purchases),
        bought_at=after(F.min, "timestamp"),
    )
    duration_days = period_index(
        coalesce("bought_at", lit(period_end)) - col("timestamp"), DAY
    )
    cumulative_window = Window.partitionBy("advertiser_id").orderBy("day_no")
    return (
        exposed_users.groupBy("advertiser_id", duration_days.alias("day_no"))
        .agg(F.count("*").alias("ended"), F.count("bought_at").alias("bought"))
        .select(
            "advertiser_id",
            "day_no",
            _reverse_cumulative_sum(col("ended"), "day_no").alias("at_risk"),
            "bought",
            (col("ended") - col("bought")).alias("censored"),
        )
        .withColumn(
            "survival",
            product(1 - col("bought") / col("at_risk")).over(cumulative_window),
        )
    )


def frequency_response(
    events: DataFrame, impressions: DataFrame, max_frequency: int = 20
) -> DataFrame:
    """Compute the first-purchase rate by exposure count; the ``max_frequency`` bucket includes higher counts."""

    def compute_user_frequencies(
        hot_keys: HotKeys, valid_impressions: DataFrame, purchases: DataFrame
    ) -> DataFrame:
        return (
            lookup_measures(
                valid_impressions,
                purchases,
                USER_ADVERTISER_KEY,
                hot_keys,
                bought_at=ever(F.min, "timestamp"),
            )
            .filter("bought_at IS NULL OR timestamp < bought_at")
            .groupBy(*USER_ADVERTISER_KEY, "bought_at")
            .agg(least(F.count("*"), lit(max_frequency)).cast("int").alias("frequency"))
        )

    logs = complete_rows(impressions), select_purchases(events)
    return (
        find_hot_keys(USER_ADVERTISER_KEY, *logs)
        .per_route(compute_user_frequencies, *logs)
        .groupBy("advertiser_id", "frequency")
        .agg(F.count("*").alias("users"), F.count("bought_at").alias("buyers"))
        .withColumn("reached", _reverse_cumulative_sum(col("users"), "frequency"))
        .withColumn("purchase_rate", col("buyers") / col("reached"))
    )


@stores_only_its_result
def exposure_cohorts(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Count active users and buyers by first-exposure cohort week and weeks since exposure."""
    cohort_keys = ["advertiser_id", "cohort_week"]
    cohort_members = materialize(first_impressions(impressions)).select(
        *USER_ADVERTISER_KEY,
        col("timestamp").alias("exposed_at"),
        week_start(utc_date("timestamp")).alias("cohort_week"),
    )
    valid_events = complete_rows(events, "event_type")
    weekly_activity = (
        find_hot_keys(USER_ADVERTISER_KEY, valid_events)
        .join(valid_events, cohort_members)
        .filter("timestamp > exposed_at")
        .groupBy(
            *cohort_keys,
            "user_id",
            period_index(col("timestamp") - col("exposed_at"), WEEK).alias("week_no"),
        )
        .agg(bool_or(col("event_type") == PURCHASE).alias("bought"))
        .groupBy(*cohort_keys, "week_no")
        .agg(F.count("*").alias("active_users"), count_if("bought").alias("buyers"))
    )
    return (
        weekly_activity.join(
            cohort_members.groupBy(*cohort_keys).agg(
                F.count("*").alias("cohort_users")
            ),
            cohort_keys,
        )
        .select(*cohort_keys, "week_no", "cohort_users", "active_users", "buyers")
        .withColumn("active_share", col("active_users") / col("cohort_users"))
    )
