"""Round sampling rates to integer copy counts while preserving each cell's token total.

Every document gets the floor of its rate. Documents are then ranked for one extra copy, so that each has an
inclusion probability close to its rate's fractional part (Pareto order sampling), and selected until the cell's
token target is reached. The cutoff is found by iterative histogram refinement, so no cell is ever sorted or held
in a single task. Only the few documents near the cutoff are processed individually.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    floor,
    lead,
    lit,
    reverse,
    sort_array,
    struct,
    when,
)

from touchline.operators.skew import broadcast_if_small
from touchline.session import materialize

# Maximum number of queue positions per cell that are processed individually.
CUT_PLACES = 512

_BINS = 256
_PLACES = _BINS**6


def plan_rounding(doc_rates: DataFrame, cells: DataFrame, folder: str) -> DataFrame:
    """Add the cutoff used by ``round_to_copies`` to each row of ``cells``, which must be small enough to broadcast.

    ``doc_rates`` has each document's ``cell``, ``size``, ``rate`` and uniform ``draw``. Intermediate tables are
    written to ``folder``.
    """
    rate = col("rate")
    candidates = doc_rates.withColumn(
        "place", _queue_position(rate, col("draw"))
    ).filter("place IS NOT NULL")
    candidates = materialize(
        candidates.select(
            "cell", "size", "place", (col("size") * (rate % 1)).alias("due")
        ),
        folder,
    )

    def filter_candidates(ranges: DataFrame) -> DataFrame:
        return candidates.join(broadcast(ranges), "cell").filter(
            "place >= low AND place < low + width"
        )

    totals = candidates.groupBy("cell").agg(
        F.round(F.sum("due")).cast("long").alias("wanted"), count("*").alias("n")
    )
    ranges = materialize(
        totals.selectExpr("*", "0L AS low", f"{_PLACES}L AS width"), folder
    )
    needs_narrowing = (col("n") > CUT_PLACES) & (col("width") > 1)
    while not ranges.filter(needs_narrowing).isEmpty():
        narrowed = _narrow_cutoff_range(
            filter_candidates(ranges.filter(needs_narrowing))
        )
        ranges = materialize(
            ranges.filter(~needs_narrowing).unionByName(narrowed), folder
        )

    position_sizes = (
        filter_candidates(ranges)
        .groupBy("cell", "wanted", "place")
        .agg(F.sum("size").alias("size"))
    )
    cutoff_candidates = position_sizes.groupBy("cell", "wanted").agg(
        sort_array(collect_list(struct("place", "size"))).alias("queue"),
        F.sum("size").alias("offered"),
    )
    plan = materialize(cells.join(_compute_cutoff(cutoff_candidates), "cell", "left"))
    return broadcast_if_small(plan, plan.select(explode_outer("exceptions")).count())


def round_to_copies(rate: Column, draw: Column, cell_plan: Column) -> Column:
    """Round a document's rate down or up, given its cell's row of the rounding plan as the struct ``cell_plan``."""
    position = _queue_position(rate, draw)
    round_up = coalesce(
        (position < cell_plan["end"])
        != array_contains(cell_plan["exceptions"], position),
        lit(False),
    )
    return floor(rate).cast("int") + round_up.cast("int")


def _queue_position(rate: Column, draw: Column) -> Column:
    """Compute a document's Pareto sampling position, in the lower half if ``draw`` is below the rate's fractional part."""
    fraction = rate % 1
    reject_weight = draw * (1 - fraction)
    accept_weight = fraction * (1 - draw)
    return when(
        fraction > 0,
        floor(reject_weight / (reject_weight + accept_weight) * (_PLACES - 1)),
    )


def _narrow_cutoff_range(candidates: DataFrame) -> DataFrame:
    """Split each cell's position range into bins and keep the bin where the running total reaches the token target."""
    binned = candidates.withColumn("width", expr(f"width DIV {_BINS}")).withColumn(
        "low", expr("place - place % width")
    )
    bins = binned.groupBy("cell", "wanted", "low", "width").agg(
        F.sum("size").alias("size"), count("*").alias("n")
    )
    cell_window = Window.partitionBy("cell").orderBy("low")
    return (
        bins.withColumn(
            "wanted", col("wanted") - F.sum("size").over(cell_window) + col("size")
        )
        .withColumn("is_last", lead("low").over(cell_window).isNull())
        .filter("wanted >= 0 AND (wanted < size OR is_last)")
        .drop("size", "is_last")
    )


def _compute_cutoff(cells: DataFrame) -> DataFrame:
    """Compute the cutoff ``end`` of each ``queue``, and the few positions on either side that are ``exceptions`` to it.

    First-fit selection from the front undershoots the token target ``wanted``, and first-fit rejection from the back
    overshoots it. The closer result is used, so the error is at most half the largest size.
    """
    selected = col("served")
    rejected = col("refused")
    positions = col("queue.place")
    first_fit_columns = {
        "served": _first_fit(col("queue"), col("wanted")),
        "refused": _first_fit(reverse("queue"), col("offered") - col("wanted")),
    }
    undershoot_is_closer = selected["room"] <= F.abs(rejected["room"])
    cutoff_columns = {
        "chosen": when(undershoot_is_closer, selected["places"]).otherwise(
            array_except(positions, rejected["places"])
        ),
        "end": coalesce(
            array_min(array_except(positions, selected["places"])),
            array_max(positions) + 1,
        ),
    }
    exceptions = F.filter(
        positions,
        lambda position: (position < col("end")) != array_contains("chosen", position),
    )
    return (
        cells.withColumns(first_fit_columns)
        .withColumns(cutoff_columns)
        .select("cell", "end", exceptions.alias("exceptions"))
    )


def _first_fit(queue: Column, capacity: Column) -> Column:
    def add_if_fits(acc: Column, entry: Column) -> Column:
        remaining = acc["room"] - entry["size"]
        updated = struct(
            remaining.alias("room"),
            array_append(acc["places"], entry["place"]).alias("places"),
        )
        return when(remaining >= 0, updated).otherwise(acc)

    initial = struct(
        capacity.alias("room"), array().cast("array<long>").alias("places")
    )
    return aggregate(queue, initial, add_if_fits)
