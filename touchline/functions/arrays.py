"""Column expressions for arrays, mostly arrays of epoch seconds."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    coalesce,
    concat,
    element_at,
    floor,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    when,
)

# Appending to an array copies it, so long arrays are folded in blocks of this many elements.
_FOLD_BLOCK_SIZE = 256


def array_literal(values: list, element_type: str) -> Column:
    """Build an array as a single literal in the query plan, regardless of the number of ``values``."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def filter_before(timestamps: Column, cutoff: Column | int) -> Column:
    """Return the timestamps strictly before ``cutoff``, preserving their order."""
    return F.filter(timestamps, lambda ts: ts < cutoff)


def first_after(timestamps: Column, cutoff: Column) -> Column:
    """Find the first timestamp greater than ``cutoff`` in an ascending array using binary search."""

    def advance_offset(offset: Column, exponent: Column) -> Column:
        next_offset = offset + call_function("shiftleft", lit(1), exponent)
        return when(get(timestamps, next_offset - 1) <= cutoff, next_offset).otherwise(
            offset
        )

    exponents = sequence(log2(size(timestamps) + 1).cast("int"), lit(0))
    return get(timestamps, aggregate(exponents, lit(0), advance_offset))


def deduplicate_within_gap(timestamps: Column, gap: Column | int) -> Column:
    """Deduplicate ascending timestamps, keeping the first and each one more than ``gap`` after the last retained."""

    def append_if_outside_gap(acc: Column, ts: Column) -> Column:
        return when(ts > element_at(acc, -1) + gap, concat(acc, array(ts))).otherwise(
            acc
        )

    def append_block(acc: Column, start: Column) -> Column:
        deduped = aggregate(
            F.slice(timestamps, start, _FOLD_BLOCK_SIZE),
            F.slice(acc, -1, 1),
            append_if_outside_gap,
        )
        return concat(acc, F.slice(deduped, 2, _FOLD_BLOCK_SIZE))

    initial = F.slice(timestamps, 1, 1)
    block_starts = sequence(lit(2), size(timestamps), lit(_FOLD_BLOCK_SIZE))
    return when(
        size(timestamps) > 1, aggregate(block_starts, initial, append_block)
    ).otherwise(timestamps)


def last_retained_from(
    timestamps: Column, start_ts: Column, gap: Column | int
) -> Column:
    """Return the last timestamp :func:`deduplicate_within_gap` retains when starting at the element ``start_ts``."""
    max_steps = floor((element_at(timestamps, -1) - start_ts) / (gap + 1)).cast("int")
    return aggregate(
        array_repeat(lit(0), max_steps),
        start_ts,
        lambda acc, _: coalesce(first_after(timestamps, acc + gap), acc),
    )
