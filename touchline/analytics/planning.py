"""Media planning analytics: daypart performance, frequency caps and channel reach."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    hour,
    least,
    lit,
    size,
    weekday,
    when,
)

from touchline.functions.times import DAY, local_timestamp
from touchline.operators.attribution import (
    attribute,
    attribute_with_min_value,
    count_impressions_and_attributions,
)
from touchline.operators.logs import (
    CLICK,
    USER_ADVERTISER_KEY,
    PURCHASE,
    VISIT,
    complete_rows,
    with_time_zone,
)
from touchline.operators.timeline import with_trailing_count
from touchline.session import materialize, stores_only_its_result

FREQUENCY_CAPS = (1, 2, 3, 5, 10, 20)


def daypart_performance(
    events: DataFrame, impressions: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Count distinct impressions and attributed events by the advertiser's local ``weekday`` and ``hour``.

    Attributions are bucketed by impression time, since that is what a media buyer controls.
    Monday is weekday 0.
    """
    local_ts = local_timestamp("timestamp", "zone")

    def add_daypart_columns(df: DataFrame) -> DataFrame:
        return with_time_zone(df, advertisers).withColumns(
            {"weekday": weekday(local_ts), "hour": hour(local_ts)}
        )

    distinct_impressions = complete_rows(impressions, "creative_id").distinct()
    attributions = attribute(events, impressions).withColumnRenamed(
        "impression_timestamp", "timestamp"
    )
    return count_impressions_and_attributions(
        add_daypart_columns(distinct_impressions),
        add_daypart_columns(attributions),
        ["advertiser_id", "weekday", "hour"],
        [CLICK, VISIT, PURCHASE],
    )


@stores_only_its_result
def frequency_cap_sensitivity(
    events: DataFrame, impressions: DataFrame, caps: Sequence[int] = FREQUENCY_CAPS
) -> DataFrame:
    """Count the impressions over each candidate 24-hour frequency cap and the events attributed to them.

    The impression count is an upper bound on the cap's savings; the attributed events are those it puts at risk.
    """
    impression_frequencies = materialize(
        with_trailing_count(
            complete_rows(impressions, "creative_id").distinct(),
            USER_ADVERTISER_KEY,
            DAY,
            "load",
        )
    )
    impression_frequencies = impression_frequencies.withColumn(
        "load", least("load", lit(max(caps) + 1))
    )
    attributions = attribute_with_min_value(events, impression_frequencies, "load")

    def sum_over_cap(count_col: str) -> Column:
        return F.sum(when(col("load") > col("cap"), col(count_col)).otherwise(0))

    return (
        count_impressions_and_attributions(
            impression_frequencies,
            attributions,
            ["advertiser_id", "load"],
            [CLICK, PURCHASE],
        )
        .withColumn("cap", explode(lit(list(caps))))
        .groupBy("advertiser_id", "cap")
        .agg(
            F.sum("impressions").alias("impressions"),
            sum_over_cap("impressions").alias("impressions_over_cap"),
            sum_over_cap("click_count").alias("clicks_at_risk"),
            sum_over_cap("purchase_count").alias("purchases_at_risk"),
        )
    )


def exclusive_channel_reach(impressions: DataFrame, creatives: DataFrame) -> DataFrame:
    """Count ``users`` reached per advertiser and channel, and ``exclusive_users`` reached by that channel only.

    Impressions with no channel in ``creatives`` are grouped under ``unknown``.
    """
    return (
        complete_rows(impressions, "creative_id")
        .drop("timestamp")
        .distinct()
        .join(creatives.select("creative_id", "channel"), "creative_id", "left")
        .groupBy(*USER_ADVERTISER_KEY)
        .agg(collect_set(coalesce("channel", lit("unknown"))).alias("channels"))
        .withColumn("channel", explode("channels"))
        .groupBy("advertiser_id", "channel")
        .agg(
            count("*").alias("users"),
            count_if(size("channels") == 1).alias("exclusive_users"),
        )
    )
