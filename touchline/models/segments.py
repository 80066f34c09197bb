"""K-means segmentation of users by impression, click, visit and purchase counts."""

import itertools
import math
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    min_by,
    posexplode,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from touchline.functions.arrays import array_literal
from touchline.operators.logs import CLICK, PURCHASE, VISIT
from touchline.session import materialize, scratch_folder

COUNT_COLUMNS = ("impressions", "click_count", "visit_count", "purchase_count")

# Number of independent k-means runs, of which the best is kept. All runs share the same passes over the data.
_NUM_INITIALIZATIONS = 8

# A run has converged when an iteration reduces its sum of squared distances by less than this fraction.
TOLERANCE = 1e-3

_Centers = list[list[float]]


def activity_counts(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Count the impression, click, visit and purchase rows for each user."""
    views = impressions.select("user_id", lit(True).alias("is_view"))
    return (
        views.unionByName(
            events.select("user_id", "event_type"), allowMissingColumns=True
        )
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            count("is_view").alias("impressions"),
            *(
                count_if(col("event_type") == name).alias(f"{name}_count")
                for name in (CLICK, VISIT, PURCHASE)
            ),
        )
    )


def segment_users(
    events: DataFrame, impressions: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each user's activity counts and ``segment``, clustering on the log1p-transformed counts.

    Users with identical counts form one weighted point, so initialization and Lloyd's iterations read all points from
    a small table. MLlib's k-means ignores weights during initialization and would waste initial centers on crawlers.
    Segments are numbered from least to most active, and none is empty if there are enough distinct points.
    """
    user_counts = materialize(activity_counts(events, impressions))
    point = array(*map(log1p, COUNT_COLUMNS))
    with scratch_folder(events.sparkSession, "segments") as scratch_dir:
        points = materialize(
            user_counts.groupBy(*COUNT_COLUMNS)
            .count()
            .select(point.alias("point"), "count"),
            scratch_dir,
        )
        initial_centers = _init_centers(points, num_segments, seed)
        if not initial_centers[0]:
            return user_counts.withColumn("segment", lit(0))
        centers = fit_kmeans(points, initial_centers)
    return user_counts.withColumn(
        "segment",
        _nearest_center(
            point, array_literal(sorted(centers, key=sum), "array<double>")
        )["segment"],
    )


def _nearest_center(point: Column, centers: Column) -> Column:
    """Return a struct of the squared ``distance`` to the nearest center and that center's ``segment``."""

    def build_candidate(center: Column, segment: Column) -> Column:
        distance = sum(
            (point[axis] - center[axis]) ** 2 for axis in range(len(COUNT_COLUMNS))
        )
        return struct(distance.alias("distance"), segment.alias("segment"))

    return array_min(transform(centers, build_candidate))


def _assign_clusters(points: DataFrame, centers_by_run: list[_Centers]) -> DataFrame:
    """Return one row per point and run (``start``), with the ``segment`` and ``distance`` of its nearest center."""
    nearest = transform(
        array_literal(centers_by_run, "array<array<double>>"),
        lambda centers: _nearest_center(col("point"), centers),
    )
    return points.select("*", posexplode(nearest).alias("start", "nearest")).select(
        "*", "nearest.*"
    )


def _init_centers(points: DataFrame, num_segments: int, seed: int) -> list[_Centers]:
    """Initialize centers with weighted k-means++, sampling from all points in proportion to count times squared distance."""
    centers_by_run = [[] for _ in range(_NUM_INITIALIZATIONS)]
    for center_index in range(num_segments):
        uniform_draw = (
            shiftrightunsigned(
                xxhash64(lit(seed), lit(center_index), "start", "point"), 12
            )
            + 0.5
        ) / 2**52
        weight = col("count") * coalesce("distance", lit(1.0))
        # Taking the minimum of exponential variates with these rates samples each point in proportion to its weight.
        new_centers = (
            _assign_clusters(points, centers_by_run)
            .filter(weight > 0)
            .groupBy("start")
            .agg(min_by("point", -log(uniform_draw) / weight))
        )
        for run_index, center in new_centers.collect():
            centers_by_run[run_index].append(center)
    return centers_by_run


def fit_kmeans(points: DataFrame, initial_centers: list[_Centers]) -> _Centers:
    """Iterate Lloyd's algorithm until every run converges with no empty clusters, and return the lowest-cost centers."""
    weight = col("count")
    cost = col("count") * col("distance")
    mean = array(
        *(
            F.sum(weight * col("point")[axis]) / F.sum(weight)
            for axis in range(len(COUNT_COLUMNS))
        )
    )
    active_runs, converged_runs = [
        (math.inf, centers) for centers in initial_centers
    ], []
    while active_runs:
        clusters = _assign_clusters(
            points, [centers for _, centers in active_runs]
        ).groupBy("start", "segment")
        clusters = clusters.agg(
            F.sum(cost).alias("cost"), mean.alias("mean"), F.max(struct(cost, "point"))
        )
        next_runs = []
        for run_index, group in itertools.groupby(
            sorted(clusters.collect()), attrgetter("start")
        ):
            (previous_cost, centers), (_, _, costs, means, max_cost_points) = (
                active_runs[run_index],
                zip(*group),
            )
            if len(means) < len(centers):
                # Reinitialize empty clusters at the highest-cost point.
                next_runs.append(
                    (
                        math.inf,
                        [
                            *means,
                            *[max(max_cost_points)["point"]]
                            * (len(centers) - len(means)),
                        ],
                    )
                )
            elif sum(costs) < previous_cost * (1 - TOLERANCE):
                next_runs.append((sum(costs), list(means)))
            else:
                converged_runs.append((sum(costs), centers))
        active_runs = next_runs
    return min(converged_runs)[1]
