"""Multi-touch attribution models that allocate purchase credit across preceding touches."""

from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from touchline.functions.times import DAY, WEEK, period_index
from touchline.operators.journeys import (
    JOURNEY_KEY,
    last_touch,
    ends_in_purchase,
    journey_creatives,
    first_touch,
)
from touchline.operators.logs import (
    USER_ADVERTISER_KEY,
    select_purchases,
    select_touches,
)
from touchline.operators.skew import HotKeys, find_hot_keys
from touchline.operators.timeline import (
    after,
    at_or_after,
    at_or_before,
    before,
    lookup_measures,
    running_measures,
)
from touchline.session import materialize, stores_only_its_result

# Channels used as players in the Shapley model. Unlisted channels map to the last entry.
CHANNELS = ("display", "video", "social", "native", "audio", "in_app", "other")

# Share of credit given to each of the first and last touches in the position-based model.
END_TOUCH_SHARE = 0.4


def purchase_journeys(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Return each purchase with its per-user sequence number, journey size, and first and last touches."""

    def summarize_journeys(
        hot_keys: HotKeys, events: DataFrame, impressions: DataFrame
    ) -> DataFrame:
        numbered_purchases = running_measures(
            select_purchases(events).distinct(),
            USER_ADVERTISER_KEY,
            hot_keys,
            purchase_no=at_or_before(F.sum, lit(1)),
        )
        journeys = (
            journey_creatives(events, impressions, hot_keys)
            .groupBy(*JOURNEY_KEY)
            .agg(
                F.sum("touches").alias("touches"),
                count("*").alias("creative_count"),
                first_touch()["first_timestamp"].alias("first_timestamp"),
                first_touch()["creative_id"].alias("first_creative_id"),
                last_touch()["last_timestamp"].alias("last_timestamp"),
                last_touch()["creative_id"].alias("last_creative_id"),
            )
        )
        join_keys = ["advertiser_id", "user_id", "purchase_timestamp"]
        return numbered_purchases.withColumnRenamed(
            "timestamp", "purchase_timestamp"
        ).join(journeys, join_keys, "left")

    all_hot_keys = find_hot_keys(
        USER_ADVERTISER_KEY, select_purchases(events), select_touches(impressions)
    )
    return all_hot_keys.per_route(summarize_journeys, events, impressions).fillna(
        0, ["touches", "creative_count"]
    )


def multi_touch_credit(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Compute each creative's first-touch, last-touch, linear and position-based credit."""
    journey_window = Window.partitionBy(*JOURNEY_KEY)
    creative_id = col("creative_id")
    creative_touches = col("touches")
    journey_size = col("size")
    end_touches = col("opens") + col("closes")
    position_credit = end_touches * END_TOUCH_SHARE + (
        creative_touches - end_touches
    ) * (1 - 2 * END_TOUCH_SHARE) / (journey_size - 2)
    return (
        journey_creatives(events, impressions)
        .filter(ends_in_purchase())
        .withColumns(
            {
                "size": F.sum(creative_touches).over(journey_window),
                "opens": (
                    first_touch().over(journey_window)["creative_id"] == creative_id
                ).cast("long"),
                "closes": (
                    last_touch().over(journey_window)["creative_id"] == creative_id
                ).cast("long"),
            }
        )
        .groupBy("advertiser_id", "creative_id")
        .agg(
            F.sum("opens").alias("first_touch"),
            F.sum("closes").alias("last_touch"),
            F.sum(creative_touches / journey_size).alias("linear"),
            F.sum(
                when(journey_size > 2, position_credit).otherwise(
                    creative_touches / journey_size
                )
            ).alias("position_based"),
        )
    )


@stores_only_its_result
def time_decay_credit(
    events: DataFrame,
    impressions: DataFrame,
    lookback_seconds: int = 30 * DAY,
    half_life_seconds: int = WEEK,
) -> DataFrame:
    """Allocate each purchase's credit across the touches in its lookback window, with exponential decay.

    A touch may contribute to many purchases, but touch-purchase pairs are never built. Each weight
    is the touch's decay factor divided by the purchase's, so both sides reduce to running sums.
    Time is split into buckets (``era``) one lookback long, so a lookback window covers the tail of
    one bucket and the head of the next. This avoids subtracting running sums, and factors stay
    small because they are measured from the start of the bucket.
    """
    if lookback_seconds > 500 * half_life_seconds:
        raise ValueError("the lookback must not exceed 500 half-lives")
    hot_keys = find_hot_keys(
        USER_ADVERTISER_KEY, select_purchases(events), select_touches(impressions)
    )
    bucket_keys = [*USER_ADVERTISER_KEY, "era"]
    timestamp = col("timestamp")
    time_bucket = period_index("timestamp", lookback_seconds)

    def decay_factor(timestamp_col: str) -> Column:
        return F.pow(
            2.0,
            (col(timestamp_col) - col("era") * lookback_seconds) / half_life_seconds,
        )

    def window_boundary(is_head: bool, boundary_ts: Column) -> Column:
        return struct(lit(is_head).alias("is_head"), boundary_ts.alias("timestamp"))

    buyers = select_purchases(events).select(*USER_ADVERTISER_KEY).distinct()
    buyer_touches = materialize(
        hot_keys.join(select_touches(impressions), buyers, "semi").distinct()
    ).withColumn("era", time_bucket)
    boundary_expr = inline(
        array(
            window_boundary(True, timestamp),
            window_boundary(False, timestamp - lookback_seconds),
        )
    )
    boundaries = (
        select_purchases(events)
        .select(
            *USER_ADVERTISER_KEY, timestamp.alias("purchase_timestamp"), boundary_expr
        )
        .withColumn("era", time_bucket)
    )

    is_head = col("is_head")
    boundary_sums = lookup_measures(
        boundaries,
        buyer_touches,
        bucket_keys,
        hot_keys,
        head=before(F.sum, decay_factor("timestamp")),
        tail=at_or_after(F.sum, decay_factor("timestamp")),
    )
    weight = when(is_head, col("head")).otherwise(col("tail")) / decay_factor(
        "purchase_timestamp"
    )
    normalizer = 1 / (
        F.sum(weight).over(Window.partitionBy(*JOURNEY_KEY))
        * decay_factor("purchase_timestamp")
    )
    boundary_normalizers = materialize(
        boundary_sums.select(
            *bucket_keys, "timestamp", "is_head", normalizer.alias("price")
        )
    )

    touch_normalizers = lookup_measures(
        buyer_touches,
        boundary_normalizers,
        bucket_keys,
        hot_keys,
        head=after(F.sum, when(is_head, col("price"))),
        tail=at_or_before(F.sum, when(~is_head, col("price"))),
    )
    return (
        touch_normalizers.dropna(how="all", subset=["head", "tail"])
        .fillna(0.0, ["head", "tail"])
        .groupBy("advertiser_id", "creative_id")
        .agg(
            count("*").alias("touches"),
            F.sum(decay_factor("timestamp") * (col("head") + col("tail"))).alias(
                "credit"
            ),
        )
    )


def top_channel_paths(
    events: DataFrame, impressions: DataFrame, creatives: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each advertiser's most common conversion paths, with channels ordered by first appearance."""
    step = struct(
        "first_timestamp",
        "creative_id",
        coalesce("channel", lit("unknown")).alias("channel"),
    )
    path = array_join(array_distinct(sort_array(collect_list(step))["channel"]), ">")
    advertiser_window = Window.partitionBy("advertiser_id")
    return (
        journey_creatives(events, impressions)
        .filter(ends_in_purchase())
        .join(creatives.select("creative_id", "channel"), "creative_id", "left")
        .groupBy(*JOURNEY_KEY)
        .agg(path.alias("path"))
        .groupBy("advertiser_id", "path")
        .agg(count("*").alias("journeys"))
        .select(
            "advertiser_id",
            row_number()
            .over(advertiser_window.orderBy(desc("journeys"), "path"))
            .alias("path_rank"),
            "path",
            "journeys",
            (col("journeys") / F.sum("journeys").over(advertiser_window)).alias(
                "share"
            ),
        )
        .filter(col("path_rank") <= top_n)
    )


def shapley_channel_credit(
    events: DataFrame, impressions: DataFrame, creatives: DataFrame
) -> DataFrame:
    """Split each advertiser's purchase rate among its channels by their Shapley values.

    A coalition's value is the purchase rate of the journeys that use only its channels. Channel sets
    are encoded as bitmasks, so an advertiser's journeys aggregate to at most 127 rows. A channel the
    advertiser never uses is a null player and affects no coalition or Shapley value, so the same
    set of players works for every advertiser.
    """
    num_channels = len(CHANNELS)
    channel_bits = create_map(
        *(
            lit(item)
            for index, name in enumerate(CHANNELS)
            for item in (name, 1 << index)
        )
    )
    used_mask = col("used")
    coalition = col("coalition")
    coalition_values = (
        journey_creatives(events, impressions)
        .join(
            creatives.select("creative_id", channel_bits[col("channel")].alias("bit")),
            "creative_id",
            "left",
        )
        .groupBy(*JOURNEY_KEY)
        .agg(bit_or(coalesce("bit", channel_bits[CHANNELS[-1]])).alias("used"))
        .groupBy("advertiser_id", "used")
        .agg(count("*").alias("journeys"), count_if(ends_in_purchase()).alias("bought"))
        .withColumn("coalition", explode(sequence(lit(1), lit(2**num_channels - 1))))
        .filter(used_mask.bitwiseAND(coalition) == used_mask)
        .groupBy("advertiser_id", "coalition")
        .agg(
            (F.sum("bought") / F.sum("journeys")).alias("worth"),
            F.sum(when(used_mask == coalition, col("journeys"))).alias("journeys"),
        )
    )
    # In the sum of marginal contributions, a coalition's value is added for members and subtracted for non-members.
    shapley_weights = lit(
        [
            1 / (num_channels * comb(num_channels - 1, size))
            for size in range(num_channels)
        ]
    )
    is_member = coalition.bitwiseAND(col("bit")) != 0
    size = bit_count(coalition)
    signed_weight = when(is_member, shapley_weights[size - 1]).otherwise(
        -shapley_weights[size]
    )
    return (
        coalition_values.select("*", explode(channel_bits).alias("channel", "bit"))
        .groupBy("advertiser_id", "channel")
        .agg(
            F.sum(when(is_member, col("journeys"))).alias("journeys"),
            F.sum(signed_weight * col("worth")).alias("shapley"),
        )
        .filter("journeys > 0")
    )
