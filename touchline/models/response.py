"""Click and purchase models that train on data before a cutoff and return predictions with actual outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    log1p,
    pmod,
    when,
    xxhash64,
)

from touchline.functions.times import DAY, MINUTE, WEEK
from touchline.models.logistic import fit_probability
from touchline.operators.logs import (
    CLICK,
    USER_ADVERTISER_KEY,
    PURCHASE,
    VISIT,
    select_clicks,
    complete_rows,
    select_touches,
    with_long_timestamp,
)
from touchline.operators.sizing import in_bounded_tasks
from touchline.operators.skew import HotKeys, find_hot_keys
from touchline.operators.timeline import after, before, running_measures
from touchline.session import materialize, stores_only_its_result

# Smooth each user's click rate with a prior of one click in this many impressions.
_IMPRESSIONS_PER_PRIOR_CLICK = 10

# Prior weight, in impressions, for smoothing a creative's click rate towards the global rate.
_CREATIVE_PRIOR_IMPRESSIONS = 50

_FOLDS = 5

_RECENCY_HALF_LIFE = 3 * DAY


@in_bounded_tasks
@stores_only_its_result
def predict_clicks(
    events: DataFrame,
    impressions: DataFrame,
    cutoff: int,
    click_window_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Return each impression at or after ``cutoff`` with its ``clicked`` label and predicted ``probability``.

    Features are the user's historical click rate, their previous clicks with this advertiser and the
    creative's click rate. To avoid leakage, they use only data from strictly before the impression's timestamp.
    """
    timestamp = col("timestamp")
    examples = (
        materialize(_impressions_with_history(events, impressions))
        .withColumn(
            "clicked",
            coalesce(col("next_click") - timestamp <= click_window_seconds, lit(False)),
        )
        .withColumn(
            "fold",
            when(timestamp < cutoff, pmod(xxhash64("user_id"), _FOLDS)).otherwise(
                _FOLDS
            ),
        )
    )
    clicked_before_cutoff = col("clicked") & (col("next_click") < cutoff)
    creative_encodings = materialize(
        _target_encode_creatives(examples, timestamp < cutoff, clicked_before_cutoff)
    )
    examples = examples.join(creative_encodings, ["creative_id", "fold"])

    features = {
        "user_rate": log(
            (col("user_clicks") + 1)
            / (col("user_views") + _IMPRESSIONS_PER_PRIOR_CLICK)
        ),
        "loyalty": log1p("pair_clicks"),
        "just_clicked": coalesce(
            exp((col("last_click") - timestamp) / click_window_seconds), lit(0.0)
        ),
        "creative_rate": col("appeal"),
    }
    probability = fit_probability(
        examples.filter(timestamp < cutoff), clicked_before_cutoff, features, step=0.125
    )
    return examples.filter(timestamp >= cutoff).select(
        "timestamp",
        "advertiser_id",
        "creative_id",
        "user_id",
        "clicked",
        probability.alias("probability"),
    )


def _impressions_with_history(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Return distinct impressions with previous and next click times and the user's prior view and click counts."""
    is_click = col("creative_id").isNull()
    click_time = when(is_click, col("timestamp"))
    click_indicator = is_click.cast("long")

    def add_history(hot_keys: HotKeys, df: DataFrame) -> DataFrame:
        with_user_history = running_measures(
            df,
            ["user_id"],
            hot_keys,
            user_views=before(F.sum, 1 - click_indicator),
            user_clicks=before(F.sum, click_indicator),
        )
        return running_measures(
            with_user_history,
            USER_ADVERTISER_KEY,
            hot_keys,
            last_click=before(F.max, click_time),
            pair_clicks=before(F.sum, click_indicator),
            next_click=after(F.min, click_time),
        )

    logs = select_touches(impressions).unionByName(
        select_clicks(events), allowMissingColumns=True
    )
    return (
        find_hot_keys(["user_id"], logs)
        .per_route(add_history, logs)
        .filter(~is_click)
        .fillna(0, ["pair_clicks", "user_views", "user_clicks"])
    )


def _target_encode_creatives(
    examples: DataFrame, is_training: Column, label: Column
) -> DataFrame:
    """Compute the log ratio of each creative's training click rate to the global rate, for each fold of users.

    Encodings are computed out of fold to prevent target leakage.
    """

    def sum_out_of_fold(count_column: str) -> Column:
        return F.sum(count_column).over(Window.partitionBy("creative_id")) - col(
            count_column
        )

    global_rate = (
        examples.filter(is_training)
        .agg((count_if(label) + 1) / (count("*") + 2))
        .scalar()
    )
    prior_weight = _CREATIVE_PRIOR_IMPRESSIONS
    return (
        examples.groupBy("creative_id", "fold")
        .agg(count_if(is_training).alias("rows"), count_if(label).alias("hits"))
        .withColumns({"rows": sum_out_of_fold("rows"), "hits": sum_out_of_fold("hits")})
        .withColumn(
            "appeal",
            log(
                (col("hits") / global_rate + prior_weight)
                / (col("rows") + prior_weight)
            ),
        )
        .drop("rows", "hits")
    )


@in_bounded_tasks
@stores_only_its_result
def purchase_propensity(
    events: DataFrame, impressions: DataFrame, cutoff: int, horizon_seconds: int = WEEK
) -> DataFrame:
    """Predict the purchase ``probability`` within the horizon for each user-advertiser pair seen before ``cutoff``.

    The model trains on a feature snapshot taken one horizon before the cutoff, labelled with purchases up to
    the cutoff, and then scores the snapshot at the cutoff. ``purchased`` is the actual outcome.
    """
    timestamp = col("timestamp")
    as_of = col("as_of")
    signals = {
        "view": col("is_view"),
        **{name: col("event_type") == name for name in (CLICK, VISIT, PURCHASE)},
    }
    past_signals = {
        name: signal & (timestamp < as_of) for name, signal in signals.items()
    }
    recency_weight = F.pow(0.5, (as_of - timestamp) / _RECENCY_HALF_LIFE)

    def build_snapshots(hot_keys: HotKeys, df: DataFrame) -> DataFrame:
        # Map-side aggregation only helps for hot keys. For other users it would hold a wide aggregation buffer per row.
        return (
            (df if hot_keys else df.repartition("user_id"))
            .withColumn("as_of", explode(lit([cutoff - horizon_seconds, cutoff])))
            .filter(
                (timestamp < as_of)
                | (signals[PURCHASE] & (timestamp - as_of < horizon_seconds))
            )
            .groupBy(*USER_ADVERTISER_KEY, "as_of")
            .agg(
                bool_or(timestamp < as_of).alias("known"),
                bool_or(timestamp >= as_of).alias("purchased"),
                *(
                    count_if(signal).alias(f"all_{name}")
                    for name, signal in past_signals.items()
                ),
                *(
                    F.sum(when(signal, recency_weight).otherwise(0)).alias(
                        f"recent_{name}"
                    )
                    for name, signal in past_signals.items()
                ),
            )
            .filter("known")
            .withColumns(
                {
                    f"user_{name}": F.sum(f"all_{name}").over(
                        Window.partitionBy("user_id", "as_of")
                    )
                    for name in signals
                }
            )
        )

    valid_events = with_long_timestamp(
        events.select(*USER_ADVERTISER_KEY, "timestamp", "event_type").dropna(
            subset=[*USER_ADVERTISER_KEY, "timestamp"]
        )
    )
    logs = valid_events.unionByName(
        complete_rows(impressions).withColumn("is_view", lit(True)),
        allowMissingColumns=True,
    )
    snapshots = materialize(
        find_hot_keys(["user_id"], logs).per_route(build_snapshots, logs)
    )
    count_columns = [
        f"{scope}_{name}" for scope in ("all", "recent", "user") for name in signals
    ]
    features = {column: log1p(column) for column in count_columns}
    probability = fit_probability(
        snapshots.filter(as_of < cutoff), col("purchased"), features
    )
    return snapshots.filter(as_of == cutoff).select(
        "advertiser_id", "user_id", "purchased", probability.alias("probability")
    )
