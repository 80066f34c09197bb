"""A user's full impression history before an event, for auditing last-touch attribution.

Attribution does not depend on these operators. Their results are standalone outputs.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from touchline.functions.arrays import filter_before
from touchline.functions.times import period_index, utc_date
from touchline.operators.dedupe import clean_events
from touchline.operators.logs import (
    LONG_TIMESTAMP_EXPR,
    USER_ADVERTISER_KEY,
    complete_events,
    complete_rows,
)
from touchline.operators.skew import (
    HotKeys,
    add_round_robin_salt,
    find_hot_keys,
    repartition_and_join,
    shuffle_partitions,
    explode_copies,
)
from touchline.operators.timeline import SLICE_SECONDS, with_measures, before, ever

# Sentinel for null timestamps; sorts before every real timestamp.
_MIN_TIMESTAMP = -(2**48)

# Pairing a key's rows takes quadratic time, so the hot key threshold is a tenth of the usual one.
_PAIRING_COST = 10

# A hot key's grid cells are hash partitioned, which only balances the load if each partition gets many cells.
_GRID_CELLS_PER_PARTITION = 16

_EVENT_COLUMNS = (
    "event_timestamp",
    "event_id",
    "advertiser_id",
    "user_id",
    "event_type",
)


def exposure_history(impressions: DataFrame) -> DataFrame:
    """Collect all impression timestamps per advertiser and user in ascending order, including duplicates.

    A hot key's timestamps are run-length encoded and sorted per hour in parallel, and only expanded in the
    last step. The resulting array is still a single value, which Spark limits to 2 GB; use
    :func:`daily_exposure_history` if a user can exceed that.
    """

    def collect_histories(route: HotKeys, df: DataFrame) -> DataFrame:
        if not route:
            return df.groupBy(*USER_ADVERTISER_KEY).agg(
                sort_array(collect_list("timestamp")).alias("times")
            )
        run = when(col("timestamp").isNotNull(), struct("timestamp", "count"))
        expanded_runs = transform(
            flatten("hours"),
            lambda run: array_repeat(run["timestamp"], run["count"].cast("int")),
        )
        return (
            df.groupBy(*USER_ADVERTISER_KEY, "timestamp")
            .count()
            .groupBy(*USER_ADVERTISER_KEY, period_index("timestamp", SLICE_SECONDS))
            .agg(sort_array(collect_list(run)).alias("runs"))
            .groupBy(*USER_ADVERTISER_KEY)
            .agg(sort_array(collect_list("runs")).alias("hours"))
            .select(*USER_ADVERTISER_KEY, flatten(expanded_runs).alias("times"))
        )

    df = impressions.selectExpr(*USER_ADVERTISER_KEY, LONG_TIMESTAMP_EXPR)
    return (
        find_hot_keys(USER_ADVERTISER_KEY, df)
        .per_route(collect_histories, df)
        .select(
            "advertiser_id", "user_id", col("times").alias("impression_timestamp_list")
        )
    )


def daily_exposure_history(impressions: DataFrame) -> DataFrame:
    """Return the exposure history in rows of bounded size: one per advertiser, user and UTC day.

    ``impression_seconds`` lists the day's distinct timestamps, ``impression_counts`` the row count for each and
    ``impressions`` their sum. Null ids form groups, and null timestamps produce a null day with empty arrays,
    so :func:`exposure_history` can be rebuilt from the result.
    """
    run = when(col("timestamp").isNotNull(), struct("timestamp", "count"))
    return (
        impressions.selectExpr(*USER_ADVERTISER_KEY, LONG_TIMESTAMP_EXPR)
        .groupBy(*USER_ADVERTISER_KEY, "timestamp")
        .count()
        .groupBy(*USER_ADVERTISER_KEY, utc_date("timestamp").alias("day"))
        .agg(
            F.sum(run["count"]).alias("impressions"),
            sort_array(collect_list(run)).alias("runs"),
        )
        .selectExpr(
            "advertiser_id",
            "user_id",
            "day",
            "coalesce(impressions, 0) AS impressions",
            "runs.timestamp AS impression_seconds",
            "runs.count AS impression_counts",
        )
    )


def count_exposure(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Return each cleaned event of an exposed user with counts of ``impressions`` and ``earlier_impressions``."""
    filled_timestamp = coalesce(col("timestamp").cast("long"), lit(_MIN_TIMESTAMP))

    def add_impression_counts(
        route: HotKeys, events: DataFrame, route_impressions: DataFrame
    ) -> DataFrame:
        return with_measures(
            clean_events(events, hot=route).withColumns(
                {"event_timestamp": col("timestamp"), "timestamp": filled_timestamp}
            ),
            route_impressions.withColumns(
                {
                    "timed": col("timestamp").isNotNull().cast("long"),
                    "timestamp": filled_timestamp,
                }
            ),
            USER_ADVERTISER_KEY,
            route,
            impressions=ever(F.sum, "timed"),
            earlier_impressions=before(F.sum, "timed"),
        )

    logs = events.dropna(subset=USER_ADVERTISER_KEY), impressions.dropna(
        subset=USER_ADVERTISER_KEY
    )
    return (
        find_hot_keys(USER_ADVERTISER_KEY, *logs)
        .per_route(add_impression_counts, *logs)
        .filter("impressions IS NOT NULL")
        .selectExpr(
            *_EVENT_COLUMNS,
            "impressions",
            "coalesce(earlier_impressions, 0) AS earlier_impressions"
        )
    )


def potential_attributions(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Join each cleaned event to every strictly earlier impression of its user and advertiser.

    A hot key's join is spread evenly across all partitions, regardless of how its rows are distributed over time.
    """

    def join_earlier_impressions(
        route: HotKeys, events: DataFrame, route_impressions: DataFrame
    ) -> DataFrame:
        cleaned_events = clean_events(events, hot=route).withColumnRenamed(
            "timestamp", "event_timestamp"
        )
        route_impressions = route_impressions.withColumnRenamed(
            "timestamp", "impression_timestamp"
        )
        if route:
            pairs = _salted_grid_join(cleaned_events, route_impressions)
        else:
            pairs = cleaned_events.join(
                route_impressions.hint("merge"), list(USER_ADVERTISER_KEY)
            ).filter("impression_timestamp < event_timestamp")
        return pairs.select(*_EVENT_COLUMNS, "impression_timestamp")

    logs = complete_events(events), complete_rows(impressions)
    return find_hot_keys(USER_ADVERTISER_KEY, *logs, row_cost=_PAIRING_COST).per_route(
        join_earlier_impressions, *logs
    )


def _salted_grid_join(cleaned_events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Salt a key's events across the rows of a grid and its impressions across the columns, then join per cell.

    A column's impressions are shuffled as per-second counts, in time slices of a few thousand seconds. An event
    skips every slice that starts after it, so the work is proportional to the output size.
    """
    grid_size = math.isqrt(
        _GRID_CELLS_PER_PARTITION * shuffle_partitions(cleaned_events.sparkSession)
    )
    join_keys = [*USER_ADVERTISER_KEY, "row", "column"]
    all_salts = explode(sequence(lit(0).cast("long"), lit(grid_size - 1)))
    salted_events = (
        add_round_robin_salt(cleaned_events, grid_size)
        .withColumnRenamed("_share", "row")
        .withColumn("column", all_salts)
    )
    impression_slices = (
        add_round_robin_salt(impressions, grid_size)
        .groupBy(
            *USER_ADVERTISER_KEY,
            col("_share").alias("column"),
            period_index("impression_timestamp", grid_size * SLICE_SECONDS)
        )
        .agg(
            sort_array(collect_list(struct("impression_timestamp", "_copies"))).alias(
                "runs"
            )
        )
        .select(
            *USER_ADVERTISER_KEY,
            "column",
            "runs",
            col("runs")[0]["impression_timestamp"].alias("first"),
            all_salts.alias("row")
        )
    )
    joined = repartition_and_join(salted_events, impression_slices, join_keys)
    event_cutoff = struct(
        col("event_timestamp").alias("impression_timestamp"), lit(0).alias("_copies")
    )
    earlier_runs = inline(filter_before(col("runs"), event_cutoff))
    return explode_copies(
        explode_copies(joined.filter("first < event_timestamp")).select(
            *cleaned_events.columns, earlier_runs
        )
    )
