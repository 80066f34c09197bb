"""Per-key as-of joins and running totals that avoid many-to-many joins.

:func:`lookup_measures` unions the rows to enrich (probes) with the rows to aggregate (facts) and
applies a time-ordered window, so a non-hot key costs one shuffle and one sort.

A hot key is never processed in a single task. Its rows are pre-aggregated per second before the shuffle
and split into one-hour slices. Each slice gets two boundary rows that summarize all earlier and all
later slices, so the window gives the same results on a slice as on the full timeline.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    sequence,
    sort_array,
    struct,
)

from touchline.functions.times import HOUR, period_index
from touchline.operators.logs import LONG_TIMESTAMP_EXPR, with_long_timestamp
from touchline.operators.skew import (
    HotKeys,
    add_round_robin_salt,
    find_hot_keys,
    repartition_and_join,
    shuffle_partitions,
    explode_copies,
    spread,
)

SLICE_SECONDS = HOUR

# Salt buckets are hash-partitioned, so each partition needs many of them for an even distribution.
_SALT_BUCKETS_PER_PARTITION = 16

Aggregate = Callable[[Column | str], Column]


class Measure(NamedTuple):
    """``F.min``, ``F.max`` or ``F.sum`` of a fact column over a time range relative to the probe."""

    aggregate: Aggregate
    value: Column | str
    frame_end: int
    latest_first: bool = False


def before(aggregate: Aggregate, value: Column | str) -> Measure:
    """Define a measure over facts strictly before the probe's timestamp."""
    return Measure(aggregate, value, -1)


def at_or_before(aggregate: Aggregate, value: Column | str) -> Measure:
    """Define a measure over facts at or before the probe's timestamp."""
    return Measure(aggregate, value, 0)


def after(aggregate: Aggregate, value: Column | str) -> Measure:
    """Define a measure over facts strictly after the probe's timestamp."""
    return Measure(aggregate, value, -1, latest_first=True)


def at_or_after(aggregate: Aggregate, value: Column | str) -> Measure:
    """Define a measure over facts at or after the probe's timestamp."""
    return Measure(aggregate, value, 0, latest_first=True)


def ever(aggregate: Aggregate, value: Column | str) -> Measure:
    """Define a measure over all facts with the probe's key."""
    return Measure(aggregate, value, Window.unboundedFollowing)


def lookup_measures(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None = None,
    **measures: Measure,
) -> DataFrame:
    """Return the distinct rows of ``probes`` with one new column per measure, null where no facts match.

    Both inputs need ``keys``, which are compared null-safely, and a non-null ``timestamp`` in whole
    seconds. ``hot`` may cover any subset of ``keys``; by default it is detected from the inputs.

    >>> lookup_measures(events, impressions, ["user_id"], last_seen=before(F.max, "timestamp"))
    """
    if hot is None:
        hot = find_hot_keys(keys, probes, facts)
    return _compute_distinct_measures(
        _union_probes_and_facts(probes, facts, keys, measures), keys, hot, measures
    )


def running_measures(
    rows: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None = None,
    **measures: Measure,
) -> DataFrame:
    """Like :func:`lookup_measures` with ``rows`` as both probes and facts, but shuffle each row only once.

    >>> running_measures(purchases, ["user_id"], number=at_or_before(F.sum, F.lit(1)))
    """
    if hot is None:
        hot = find_hot_keys(keys, rows)
    return _compute_distinct_measures(
        _as_facts(_as_probes(with_long_timestamp(rows)), measures), keys, hot, measures
    )


def with_measures(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    **measures: Measure,
) -> DataFrame:
    """Like :func:`lookup_measures`, but keep every row, including duplicates. ``keys`` must not be null.

    Hot-key rows cannot be collapsed here, so measures are computed once per key and second, then joined back.
    That join is salted across all partitions because a faulty clock can give most of a key's rows one timestamp.
    """
    join_keys = [*keys, "timestamp"]
    salted_keys = [*join_keys, "_share"]

    def compute_route(route: HotKeys, rows: DataFrame, facts: DataFrame) -> DataFrame:
        if not route:
            return _compute_window_measures(
                _union_probes_and_facts(rows, facts, keys, measures),
                keys,
                measures,
                sliced=False,
            )
        salted = add_round_robin_salt(
            rows, _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
        )
        probes = salted.groupBy(*join_keys).agg(
            sort_array(collect_set("_share")).alias("_share")
        )
        lookup = lookup_measures(probes, facts, keys, route, **measures).withColumn(
            "_share", explode("_share")
        )
        return explode_copies(repartition_and_join(salted, lookup, salted_keys)).drop(
            "_share"
        )

    return hot.per_route(compute_route, rows, facts)


def _as_probes(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "true AS _is_probe")


def _as_facts(rows: DataFrame, measures: dict[str, Measure]) -> DataFrame:
    return rows.withColumns(
        {f"_{name}": measure.value for name, measure in measures.items()}
    )


def _union_probes_and_facts(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    measures: dict[str, Measure],
) -> DataFrame:
    facts = _as_facts(facts, measures).selectExpr(
        *keys, LONG_TIMESTAMP_EXPR, *(f"_{name}" for name in measures)
    )
    return _as_probes(probes).unionByName(facts, allowMissingColumns=True)


def _compute_distinct_measures(
    rows: DataFrame, keys: Sequence[str], hot: HotKeys, measures: dict[str, Measure]
) -> DataFrame:
    def compute_route(route: HotKeys, rows: DataFrame) -> DataFrame:
        return (
            _compute_window_measures(rows, keys, measures, sliced=bool(route))
            .distinct()
            .drop("_slice")
        )

    return hot.per_route(compute_route, rows)


def _compute_window_measures(
    rows: DataFrame, keys: Sequence[str], measures: dict[str, Measure], sliced: bool
) -> DataFrame:
    """Return the probe rows with their computed measures, plus a ``_slice`` column if ``sliced`` is true."""
    if any(
        measure.aggregate not in (F.min, F.max, F.sum) for measure in measures.values()
    ):
        raise ValueError("a measure must aggregate with F.min, F.max or F.sum")
    value_cols = {f"_{name}": measure for name, measure in measures.items()}
    if sliced:
        rows = _split_into_time_slices(rows, keys, value_cols)
    window = (
        Window.partitionBy(*keys, "_slice") if sliced else Window.partitionBy(*keys)
    )

    def build_measure_column(name: str, measure: Measure) -> Column:
        # Spark rescans an unbounded-following frame for every row but evaluates an unbounded-preceding
        # frame in a single pass, so forward-looking measures sort in descending order.
        order = desc("timestamp") if measure.latest_first else asc("timestamp")
        frame = window.orderBy(order).rangeBetween(
            Window.unboundedPreceding, measure.frame_end
        )
        return measure.aggregate(f"_{name}").over(frame)

    enriched = rows.withColumns(
        {
            name: build_measure_column(name, measure)
            for name, measure in measures.items()
        }
    )
    return enriched.filter("_is_probe").drop("_is_probe", *value_cols)


def _split_into_time_slices(
    rows: DataFrame, keys: Sequence[str], value_cols: dict[str, Measure]
) -> DataFrame:
    """Pre-aggregate rows per second, assign each a ``_slice``, and add two boundary rows per slice."""
    agg_exprs = [
        measure.aggregate(name).alias(name) for name, measure in value_cols.items()
    ]
    aggregated = (
        rows.groupBy(*(name for name in rows.columns if name not in value_cols))
        .agg(*agg_exprs)
        .withColumn("_slice", period_index("timestamp", SLICE_SECONDS))
    )

    def build_boundary(offset: int, order: Column) -> Column:
        frame = (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return struct(
            (col("_slice") * SLICE_SECONDS + offset).alias("timestamp"),
            *(
                measure.aggregate(name).over(frame).alias(name)
                for name, measure in value_cols.items()
            ),
        )

    boundaries = array(
        build_boundary(-1, asc("_slice")), build_boundary(SLICE_SECONDS, desc("_slice"))
    )
    boundary_rows = (
        aggregated.groupBy(*keys, "_slice")
        .agg(*agg_exprs)
        .select(*keys, "_slice", boundaries.alias("stand_ins"))
        .select(*keys, "_slice", inline("stand_ins"))
    )
    return spread(
        aggregated.unionByName(boundary_rows, allowMissingColumns=True), *keys, "_slice"
    )


def with_trailing_count(
    rows: DataFrame, keys: Sequence[str], window_seconds: int, output_col: str
) -> DataFrame:
    """Add a rolling count of rows with the same key from 0 to ``window_seconds - 1`` seconds before each row.

    Every key is split into time slices that overlap the end of the previous slice, so no task
    processes a whole key. The count is the difference of two running counts because Spark would
    recompute a sliding frame for every row.
    """
    slice_width = max(SLICE_SECONDS, 2 * window_seconds)
    timestamp = col("timestamp").cast("long")
    row_slice = period_index(timestamp, slice_width)
    window = Window.partitionBy(*keys, "_slice").orderBy(timestamp)

    def count_until(offset: int) -> Column:
        return count("*").over(window.rangeBetween(Window.unboundedPreceding, offset))

    return (
        rows.withColumn(
            "_slice",
            explode(
                sequence(
                    row_slice, period_index(timestamp + window_seconds - 1, slice_width)
                )
            ),
        )
        .withColumn(output_col, count_until(0) - count_until(-window_seconds))
        .filter(col("_slice") == row_slice)
        .drop("_slice")
    )
