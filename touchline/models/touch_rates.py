"""Purchase rates of touches, fitted by expectation-maximization.

Both models alternate two steps: allocate each purchase across its journey in proportion to the current
rates, then set each rate to the credit earned per unit of exposure. The journeys are materialized once.
Each iteration scans them, and shuffles only a table the size of the creative catalog.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
)

from touchline.functions.arrays import array_literal
from touchline.functions.times import DAY, HOUR, WEEK
from touchline.models.convergence import find_fixed_point
from touchline.operators.journeys import (
    JOURNEY_KEY,
    ends_in_purchase,
    journey_creatives,
    journey_touches,
)
from touchline.operators.logs import (
    CREATIVE_KEY,
    USER_ADVERTISER_KEY,
    observed_period,
    select_purchases,
    select_touches,
)
from touchline.operators.sizing import in_bounded_tasks
from touchline.operators.skew import HotKeys, broadcast_if_small, find_hot_keys
from touchline.operators.timeline import before, ever, running_measures
from touchline.session import materialize, scratch_folder, stores_only_its_result

# Upper bounds, in seconds, of the touch age buckets that are fitted separately. Older touches form a final bucket.
AGE_BUCKET_BOUNDS = (HOUR, DAY, 3 * DAY, WEEK)

# Journey positions are capped at this value, so all later positions share its bucket.
MAX_POSITION = 4

_NUM_TIMING_BUCKETS = MAX_POSITION * (len(AGE_BUCKET_BOUNDS) + 1)

# Weight, in purchases, of the prior that shrinks each learned factor towards its group's factor.
_PRIOR_PURCHASES = 5.0


def _distinct_journeys(df: DataFrame, *feature_cols: str) -> DataFrame:
    """Collect each journey into an array of ``touches`` per ``feature_cols`` value and count identical journeys."""
    return (
        df.groupBy(*JOURNEY_KEY)
        .agg(
            sort_array(collect_list(struct(*feature_cols, "touches"))).alias("journey")
        )
        .groupBy("advertiser_id", "journey")
        .agg(count("*").alias("purchases"))
    )


def _allocate_purchase_credit(
    journeys: DataFrame, rate_fn: Callable[[Column], Column]
) -> DataFrame:
    """Allocate ``credit`` to each journey ``entry`` in proportion to its touches times ``rate_fn(entry)``."""
    total_weight = aggregate("pulls", lit(0.0), lambda acc, x: acc + x)
    return (
        journeys.withColumn(
            "pulls",
            transform("journey", lambda entry: entry["touches"] * rate_fn(entry)),
        )
        .withColumn("unit", col("purchases") / total_weight)
        .select(
            "advertiser_id",
            "unit",
            inline(arrays_zip("journey", "pulls")).alias("entry", "pull"),
        )
        .select("advertiser_id", "entry", (col("unit") * col("pull")).alias("credit"))
    )


def fit_creative_rates(
    events: DataFrame, impressions: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return each creative's ``touches``, ``credit`` in purchases and fitted ``rate`` of purchases per touch."""
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    with scratch_folder(events.sparkSession, "creative-rates") as scratch_dir:
        journey_creatives_df = materialize(
            journey_creatives(events, impressions), scratch_dir
        )
        journeys = materialize(
            _distinct_journeys(
                journey_creatives_df.filter(ends_in_purchase()), "creative_id"
            ),
            scratch_dir,
        )
        touch_totals = materialize(
            journey_creatives_df.groupBy(*CREATIVE_KEY).agg(
                F.sum("touches").alias("touches")
            ),
            scratch_dir,
        )
        num_creatives = touch_totals.count()
        rates = touch_totals.withColumn("rate", lit(1.0))
        for remaining_iterations in reversed(range(iterations)):
            rate_map = map_from_entries(
                collect_list(struct("creative_id", "rate"))
            ).alias("rates")
            advertiser_rates = broadcast_if_small(
                rates.groupBy("advertiser_id").agg(rate_map), num_creatives
            )
            journeys_with_rates = journeys.join(advertiser_rates, "advertiser_id")
            allocations = _allocate_purchase_credit(
                journeys_with_rates, lambda entry: col("rates")[entry["creative_id"]]
            )
            rates = materialize(
                allocations.select(
                    "advertiser_id",
                    "entry.creative_id",
                    "credit",
                    lit(0).alias("touches"),
                )
                .unionByName(touch_totals.withColumn("credit", lit(0.0)))
                .groupBy(*CREATIVE_KEY)
                .agg(F.sum("touches").alias("touches"), F.sum("credit").alias("credit"))
                .withColumn("rate", col("credit") / col("touches")),
                scratch_dir if remaining_iterations else None,
            )
    return rates


@in_bounded_tasks
@stores_only_its_result
def learned_touch_credit(
    events: DataFrame,
    impressions: DataFrame,
    creatives: DataFrame,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return each touch of each purchase journey with its ``credit``; a purchase's credits sum to 1.

    Uses an additive hazard model (Zhang, Wei and Ren, 2014). From its impression time onwards, each touch
    adds to the user's purchase hazard: its creative's strength times a timing factor for its position
    in the journey and its age. Non-converting journeys contribute exposure but earn no
    credit. A touch's credit is its share of the total hazard at the time of the purchase.

    The fit converges when another iteration would change no strength or factor by more than the relative
    ``tolerance``. Raises ``RuntimeError`` if it does not converge.
    """
    start, end = observed_period(events, impressions)
    channels = creatives.select("creative_id", "channel")
    hot = find_hot_keys(
        USER_ADVERTISER_KEY, select_purchases(events), select_touches(impressions)
    )
    ranked_touches = materialize(hot.per_route(_rank_touches, events, impressions))
    age = col("purchase_timestamp") - col("timestamp")
    converting_touches = ranked_touches.filter(ends_in_purchase()).withColumn(
        "timing",
        _timing_index(sum((age > bound).cast("int") for bound in AGE_BUCKET_BOUNDS)),
    )

    training_touches = converting_touches.filter(
        col("purchase_timestamp").between(start + 1, end)
    )
    days_by_timing = map_from_entries(collect_list(struct("timing", "days"))).alias(
        "days"
    )
    exposure = (
        _days_at_risk(ranked_touches, start, end)
        .groupBy(*CREATIVE_KEY)
        .agg(days_by_timing)
        .join(channels, "creative_id", "left")
    )
    strengths, factors = _fit_hazard(training_touches, exposure, tolerance)

    weighted_touches = (
        converting_touches.join(strengths, list(CREATIVE_KEY), "left")
        .join(channels, "creative_id", "left")
        .withColumn("weight", coalesce("rate", lit(1.0)) * factors[col("timing")])
    )
    return running_measures(
        weighted_touches, JOURNEY_KEY, hot, total=ever(F.sum, "weight")
    ).select(
        "advertiser_id",
        "user_id",
        "purchase_timestamp",
        col("timestamp").alias("impression_timestamp"),
        "creative_id",
        "channel",
        "position",
        (col("weight") / col("total")).alias("credit"),
    )


def _rank_touches(
    route: HotKeys, events: DataFrame, impressions: DataFrame
) -> DataFrame:
    """Rank each journey's touches by time, starting at 1; touches in the same second share a ``position``."""
    with_prior_counts = running_measures(
        journey_touches(events, impressions, route),
        JOURNEY_KEY,
        route,
        position=before(F.sum, lit(1)),
    )
    return with_prior_counts.withColumn("position", coalesce("position", lit(0)) + 1)


def _timing_index(age_bucket: Column) -> Column:
    """Combine the capped position and the age bucket into a single timing bucket index."""
    return (
        (least("position", lit(MAX_POSITION)) - 1) * (len(AGE_BUCKET_BOUNDS) + 1)
        + age_bucket
    ).cast("int")


def _days_at_risk(ranked_touches: DataFrame, start: int, end: int) -> DataFrame:
    """Sum the observed days from each touch to its purchase or ``end``, per creative and timing bucket."""
    entry_age = lit(start) - col("timestamp")
    exit_age = least("purchase_timestamp", lit(end)) - col("timestamp")
    seconds_per_bucket = [
        least(exit_age, lit(upper)) - greatest(entry_age, lit(lower))
        for lower, upper in zip((0, *AGE_BUCKET_BOUNDS), (*AGE_BUCKET_BOUNDS, None))
    ]
    return (
        ranked_touches.select(
            *CREATIVE_KEY,
            "position",
            posexplode(array(*seconds_per_bucket)).alias("age_no", "seconds"),
        )
        .filter("seconds > 0")
        .groupBy(*CREATIVE_KEY, _timing_index(col("age_no")).alias("timing"))
        .agg(F.sum(col("seconds") / DAY).alias("days"))
    )


def _fit_hazard(
    training_touches: DataFrame, exposure: DataFrame, tolerance: float
) -> tuple[DataFrame, Column]:
    """Fit each creative's strength as ``rate`` and the array of timing factors, both relative to the average.

    Each iteration allocates credit in Spark. Only the parameters, a few per creative, are collected to the driver.
    """
    catalog = sorted(
        exposure.select(*CREATIVE_KEY, "channel", "days").collect(),
        key=lambda row: row[:2],
    )
    channel_indices = np.unique(
        [repr(row.channel) for row in catalog], return_inverse=True
    )[1]
    exposure_days = np.array(
        [
            [row.days.get(timing, 0.0) for timing in range(_NUM_TIMING_BUCKETS)]
            for row in catalog
        ]
    )

    def build_creative_lookup(name: str, data_type: str, values: list) -> DataFrame:
        rows = [
            dict(zip((*CREATIVE_KEY, name), (*row[:2], value)))
            for row, value in zip(catalog, values)
        ]
        schema = (
            f"struct<advertiser_id: bigint, creative_id: bigint, {name}: {data_type}>"
        )
        return broadcast_if_small(
            exposure.sparkSession.range(1).select(inline(array_literal(rows, schema))),
            len(rows),
        )

    indexed_touches = training_touches.join(
        build_creative_lookup("number", "int", list(range(len(catalog)))),
        list(CREATIVE_KEY),
    )
    touch_counts = indexed_touches.groupBy(*JOURNEY_KEY, "number", "timing").agg(
        count("*").alias("touches")
    )
    journeys = materialize(_distinct_journeys(touch_counts, "number", "timing"))
    total_purchases = journeys.agg(F.sum("purchases")).first()[0] or 0
    expected = (
        exposure_days.reshape(-1, _NUM_TIMING_BUCKETS)
        * total_purchases
        / (exposure_days.sum() or 1)
    )

    def run_em_step(log_params: np.ndarray) -> np.ndarray:
        factor_array, strength_array = (
            array_literal(part.tolist(), "double")
            for part in np.split(np.exp(log_params), [_NUM_TIMING_BUCKETS])
        )
        allocations = _allocate_purchase_credit(
            journeys,
            lambda entry: strength_array[entry["number"]]
            * factor_array[entry["timing"]],
        )
        param_index = explode(
            array("entry.timing", col("entry.number") + _NUM_TIMING_BUCKETS)
        ).alias("parameter")
        credit = np.zeros(len(log_params))
        for index, total_credit in (
            allocations.select(param_index, "credit")
            .groupBy("parameter")
            .sum("credit")
            .collect()
        ):
            credit[index] = total_credit
        return find_fixed_point(
            lambda estimate: _update_hazard_params(
                estimate, credit, expected, channel_indices
            ),
            log_params,
            tolerance / 1000,
        )

    fitted_log_params = find_fixed_point(
        run_em_step, np.zeros(_NUM_TIMING_BUCKETS + len(catalog)), tolerance
    )
    factors, strengths = np.split(np.exp(fitted_log_params), [_NUM_TIMING_BUCKETS])
    return build_creative_lookup("rate", "double", strengths.tolist()), array_literal(
        factors.tolist(), "double"
    )


def _update_hazard_params(
    log_params: np.ndarray,
    credit: np.ndarray,
    expected: np.ndarray,
    channel_indices: np.ndarray,
) -> np.ndarray:
    """Fit the strengths to ``credit`` given the current timing factors, then refit the factors. Return both as logs."""
    timing_credit, creative_credit = np.split(credit, [_NUM_TIMING_BUCKETS])
    predicted = expected @ np.exp(log_params[:_NUM_TIMING_BUCKETS])
    channel_priors = _smoothed_ratio(
        np.bincount(channel_indices, creative_credit),
        np.bincount(channel_indices, predicted),
        1.0,
    )
    strengths = _smoothed_ratio(
        creative_credit, predicted, channel_priors[channel_indices]
    )
    factors = _smoothed_ratio(timing_credit, strengths @ expected, 1.0)
    # Only the product of strength and factor is identifiable. Normalize the factors to mean 1 to prevent scale drift.
    mean_factor = (expected.sum(axis=0) @ factors + 1) / (expected.sum() + 1)
    return np.log(np.append(factors / mean_factor, strengths))


def _smoothed_ratio(
    credit: np.ndarray, predicted: np.ndarray, prior: np.ndarray | float
) -> np.ndarray:
    """Return the ratio of credited to predicted purchases, shrunk towards ``prior`` when counts are low."""
    return (credit + _PRIOR_PURCHASES) / (predicted + _PRIOR_PURCHASES / prior)
