"""Data quality checks for feed issues that would distort the reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lit,
    map_from_entries,
    signum,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from touchline.functions.times import MINUTE, utc_date
from touchline.operators.logs import (
    USER_ADVERTISER_KEY,
    select_clicks,
    complete_rows,
    is_complete,
    with_long_timestamp,
)
from touchline.operators.skew import find_hot_keys
from touchline.operators.timeline import (
    at_or_before,
    lookup_measures,
    with_trailing_count,
)
from touchline.session import materialize, stores_only_its_result
from touchline.sources.schemas import EVENT, IMPRESSION

# A click within this many seconds of the impression is too fast to be human.
INSTANT_CLICK_SECONDS = 2

BASELINE_DAYS = 7


def feed_profile(
    events: DataFrame,
    impressions: DataFrame,
    advertisers: DataFrame,
    creatives: DataFrame,
) -> DataFrame:
    """Count incomplete, duplicate, late, future-dated and unknown-id rows per feed and delivery day."""
    known_advertisers = advertisers.select(
        "advertiser_id", lit(True).alias("advertiser_listed")
    )
    known_creatives = creatives.select(
        "creative_id", lit(True).alias("creative_listed")
    )
    issue_conditions = {
        "late": col("lateness") > 0,
        "future": col("lateness") < 0,
        "unknown_advertiser": col("advertiser_id").isNotNull()
        & col("advertiser_listed").isNull(),
        "unknown_creative": col("creative_id").isNotNull()
        & col("creative_listed").isNull(),
    }

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    return (
        _count_feed_rows(events, EVENT, ["advertiser_id"])
        .unionByName(
            _count_feed_rows(impressions, IMPRESSION, ["advertiser_id", "creative_id"]),
            allowMissingColumns=True,
        )
        .join(known_advertisers, "advertiser_id", "left")
        .join(known_creatives, "creative_id", "left")
        .groupBy("feed", "delivery_day")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(~col("complete")).alias("incomplete"),
            (F.sum("rows") - coalesce(F.sum("originals"), lit(0))).alias("repeated"),
            *(
                count_rows_where(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
    )


def _count_feed_rows(log: DataFrame, feed: str, id_columns: list[str]) -> DataFrame:
    """Count each delivery day's ``rows`` by ids, completeness and lateness, and its first-seen rows (``originals``)."""
    lateness = signum(datediff("delivery_day", utc_date("timestamp"))).alias("lateness")
    row_counts = log.groupBy(
        "delivery_day", *id_columns, is_complete(log).alias("complete"), lateness
    ).agg(count("*").alias("rows"))
    first_seen_counts = (
        log.groupBy(*(name for name in log.columns if name != "delivery_day"))
        .agg(F.min("delivery_day").alias("delivery_day"))
        .groupBy("delivery_day")
        .agg(count("*").alias("originals"))
    )
    return row_counts.unionByName(
        first_seen_counts, allowMissingColumns=True
    ).withColumn("feed", lit(feed))


def event_id_conflicts(events: DataFrame) -> DataFrame:
    """Classify duplicate event ids as ``resent`` unchanged, ``retried`` later or ``reused`` for other events."""
    kind = (
        when(col("variants") > 1, "reused")
        .when(col("span_seconds") > 0, "retried")
        .otherwise("resent")
    )
    return (
        with_long_timestamp(events.filter("event_id IS NOT NULL"))
        .groupBy("event_id", *USER_ADVERTISER_KEY, "event_type")
        .agg(
            count("*").alias("rows"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
        .groupBy("event_id")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("variants"),
            (F.max("last") - F.min("first")).alias("span_seconds"),
        )
        .filter("row_count > 1")
        .withColumn("kind", kind)
    )


@stores_only_its_result
def suspicious_clickers(
    events: DataFrame,
    impressions: DataFrame,
    min_clicks: int = 20,
    max_click_rate: float = 0.5,
) -> DataFrame:
    """Return frequent clickers whose click-through rate exceeds ``max_click_rate``, with additional bot signals."""
    clicks = select_clicks(events)
    exposures = complete_rows(impressions)
    hot_keys = find_hot_keys(["user_id"], clicks, exposures)
    frequent_clickers = materialize(
        clicks.distinct()
        .groupBy("user_id")
        .agg(count("*").alias("click_count"))
        .filter(col("click_count") >= min_clicks)
    )
    clicks = hot_keys.join(clicks, frequent_clickers, "semi")
    exposures = materialize(
        hot_keys.join(exposures, frequent_clickers, "semi").distinct()
    )
    enriched_clicks = lookup_measures(
        clicks,
        exposures,
        USER_ADVERTISER_KEY,
        hot_keys,
        shown_at=at_or_before(F.max, "timestamp"),
    )
    is_click = col("in_minute").isNotNull()
    return (
        with_trailing_count(enriched_clicks, ["user_id"], MINUTE, "in_minute")
        .unionByName(exposures.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            count_if(is_click).alias("click_count"),
            count_if(~is_click).alias("impressions"),
            count_if(col("timestamp") - col("shown_at") <= INSTANT_CLICK_SECONDS).alias(
                "instant_clicks"
            ),
            count_if(is_click & col("shown_at").isNull()).alias("unexposed_clicks"),
            F.max("in_minute").alias("peak_minute"),
        )
        .filter(col("click_count") > col("impressions") * max_click_rate)
    )


def volume_anomalies(
    events: DataFrame, min_baseline: int = 10, factor: int = 2
) -> DataFrame:
    """Compare each advertiser's daily event count with the median of the previous seven delivery days.

    The status is ``quiet`` if the baseline is below ``min_baseline``, otherwise ``drop``, ``spike`` or
    ``normal``. A day without rows counts as zero so that outages are detected.
    """
    delivery_days = events.agg(collect_set("delivery_day")).scalar()
    baseline_window = (
        Window.partitionBy("advertiser_id")
        .orderBy("day")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    event_count = col("events")
    baseline = col("baseline")
    status = (
        when(baseline < min_baseline, "quiet")
        .when(event_count * factor < baseline, "drop")
        .when(event_count > baseline * factor, "spike")
        .otherwise("normal")
    )
    return (
        events.dropna(subset=["advertiser_id", "timestamp"])
        .groupBy("advertiser_id", utc_date("timestamp").alias("day"))
        .count()
        .filter(array_contains(delivery_days, col("day")))
        .groupBy("advertiser_id")
        .agg(map_from_entries(collect_list(struct("day", "count"))).alias("counts"))
        .withColumn("calendar", delivery_days)
        .withColumn("day", explode("calendar"))
        .withColumn("events", coalesce(try_element_at("counts", "day"), lit(0)))
        .withColumn(
            "previous", sort_array(collect_list(event_count).over(baseline_window))
        )
        .filter(size("previous") == BASELINE_DAYS)
        .select(
            "advertiser_id",
            "day",
            event_count,
            col("previous")[BASELINE_DAYS // 2].alias("baseline"),
        )
        .withColumn("status", status)
    )
