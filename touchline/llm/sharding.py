"""Sort rows into shards of roughly equal byte size with a histogram sort, using only DataFrame operations.

Spark's range partitioning balances row counts based on a sample. This module instead probes candidate boundaries
against a narrow table of keys and sizes: each pass computes the exact bytes below every probe, and new probes
are sampled only from buckets that still contain an unresolved target. The full rows are shuffled once, at the end.
"""

import itertools
from bisect import bisect_right
from collections.abc import Sequence
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count,
    from_json,
    get,
    greatest,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from touchline.functions.arrays import array_literal
from touchline.llm.columns import unique_column_name
from touchline.operators.skew import shuffle_partitions
from touchline.session import materialize, scratch_folder

# Boundaries are serialized as JSON, and the default timestamp formats would drop a key's microseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Probes per target in each pass. The total per pass is clamped to a range that keeps the histogram small.
_PROBES_PER_GOAL = 64
_PROBES_PER_PASS = (4096, 200_000)


class _Boundary(NamedTuple):
    """A JSON-encoded position in the sort order, with the exact row and byte counts below it."""

    rows: int
    size: int
    position: str | None


def histogram_sort(
    rows: DataFrame,
    keys: Sequence[Column],
    size: Column,
    shards: int,
    id_column: str = "doc_id",
    tolerance: float = 0.005,
) -> DataFrame:
    """Sort ``rows`` by ``keys`` and then by id, nulls first, and split them into ``shards`` ranges.

    Keeps every row and adds a 0-based ``shard`` and ``slot`` (the row's index within its shard), replacing any
    columns with those names. Duplicate rows get consecutive slots, and a null or negative size counts as 0.
    If the input is empty or has fewer rows than shards, some shards stay empty.

    Each split point is within ``tolerance`` times the shard byte size of its target, or within half the largest
    row if that is greater. Rows with equal keys stay together unless meeting this bound requires splitting them
    by id; rows with the same keys and id are never split. When there are more shuffle partitions than shards,
    each shard is sorted across several partitions, so shard size does not limit parallelism.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive and tolerance must not be negative")
    spark = rows.sparkSession
    position = struct(
        *(key.alias(f"key{i}") for i, key in enumerate(keys)),
        col(id_column).alias("id"),
    )
    key_sizes = rows.select(
        position.alias("position"), greatest(size.cast("long"), lit(0)).alias("size")
    )
    partitions_per_shard = -(-shuffle_partitions(spark) // shards)
    with scratch_folder(spark, "sharding") as folder:
        histogram = _Histogram(materialize(key_sizes, folder))
        splitters = histogram.splitters(shards, partitions_per_shard, tolerance)

    shard_starts = sorted(
        [
            0,
            *(
                splitter.rows
                for splitter in splitters[
                    partitions_per_shard - 1 :: partitions_per_shard
                ]
            ),
        ]
    )
    interior_splits = dict(
        sorted(
            (splitter.rows, splitter.position)
            for splitter in splitters
            if 0 < splitter.rows < histogram.end.rows
        )
    )
    shard_by_partition = [
        bisect_right(shard_starts, start) - 1 for start in (0, *interior_splits)
    ]
    slot_offsets = [
        start - shard_starts[shard]
        for start, shard in zip((0, *interior_splits), shard_by_partition)
    ]

    partition_column = unique_column_name(rows, "part")
    bucketed = rows.withColumn(
        partition_column, histogram.gap_of(position, list(interior_splits.values()))
    )
    index_in_partition = (
        row_number().over(Window.partitionBy(partition_column).orderBy(position)) - 1
    )
    shard_columns = {
        "shard": array_literal(shard_by_partition, "int")[col(partition_column)],
        "slot": array_literal(slot_offsets, "long")[col(partition_column)]
        + index_in_partition,
    }
    return (
        bucketed.repartitionById(len(slot_offsets), col(partition_column))
        .withColumns(shard_columns)
        .drop(partition_column)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``histogram_sort`` as Parquet partitioned by shard, without another shuffle."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


class _Histogram:
    """A cumulative histogram over a table of ``position`` and ``size``, refined by probing new boundaries."""

    def __init__(self, table: DataFrame):
        self._table = table
        total_rows, total_size, self._largest = (
            table.agg(count("*"), F.sum("size"), F.max("size")).fillna(0).first()
        )
        self.end = _Boundary(total_rows, total_size, None)
        self._boundaries = [_Boundary(0, 0, None), self.end]

    def splitters(
        self, shards: int, partitions_per_shard: int, tolerance: float
    ) -> list[_Boundary]:
        """Return the start boundary of each partition after the first. Splits within a shard need not be precise."""
        partition_size = self.end.size / (shards * partitions_per_shard)
        targets = [
            (
                i * partition_size,
                partition_size
                * (
                    0.25
                    if i % partitions_per_shard
                    else tolerance * partitions_per_shard
                ),
            )
            for i in range(1, shards * partitions_per_shard)
        ]
        id_type = self._table.schema["position"].dataType["id"].dataType
        key_boundaries = self._refine(
            targets, col("position").withField("id", lit(None).cast(id_type))
        )
        targets = [
            (target, max(max_error, self._largest / 2)) for target, max_error in targets
        ]
        row_boundaries = self._refine(targets, col("position"))
        return [
            (
                key_boundary
                if abs(key_boundary.size - target) <= max_error
                else row_boundary
            )
            for (target, max_error), key_boundary, row_boundary in zip(
                targets, key_boundaries, row_boundaries
            )
        ]

    def gap_of(self, position: Column, boundaries: list[str]) -> Column:
        """Binary search for the bucket index: the number of sorted ``boundaries`` at or below ``position``."""
        array_type = ArrayType(self._table.schema["position"].dataType)
        boundary_array = from_json(
            lit(f"[{','.join(boundaries)}]"), array_type, _JSON_OPTIONS
        )
        strides = array_literal(
            [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
        )

        def advance(state: Column, stride: Column) -> Column:
            can_advance = (
                get(boundary_array, state["gap"] + stride - 1) <= state["position"]
            )
            return when(
                can_advance, state.withField("gap", state["gap"] + stride)
            ).otherwise(state)

        return aggregate(
            strides, struct(lit(0).alias("gap"), position.alias("position")), advance
        )["gap"]

    def _refine(
        self, targets: list[tuple[float, float]], probe: Column
    ) -> list[_Boundary]:
        """Return the nearest boundary to each (byte offset, max error) target.

        Refines the histogram until each boundary is within its max error or no ``probe`` value is closer.
        """
        probed_ranges = set()
        for seed in itertools.count():
            nearest, buckets_to_split = [], set()
            for target, max_error in targets:
                bucket = self._gap_holding(target)
                low, high = self._boundaries[bucket : bucket + 2]
                nearest.append(low if target - low.size <= high.size - target else high)
                can_split = (
                    high.rows - low.rows > 1
                    and (low.rows, high.rows) not in probed_ranges
                )
                if can_split and abs(nearest[-1].size - target) > max_error:
                    buckets_to_split.add(bucket)
            if not buckets_to_split:
                return nearest
            probed_ranges |= {
                (self._boundaries[bucket].rows, self._boundaries[bucket + 1].rows)
                for bucket in buckets_to_split
            }
            min_probes, max_probes = _PROBES_PER_PASS
            num_probes = min(
                max(min_probes, _PROBES_PER_GOAL * len(targets)), max_probes
            )
            self._count_below(
                self._with_probes(
                    buckets_to_split,
                    probe,
                    -(-num_probes // len(buckets_to_split)),
                    seed,
                )
            )
            bracketing_indices = {
                self._gap_holding(target) + offset
                for target, _ in targets
                for offset in (0, 1)
            }
            self._boundaries = [
                self._boundaries[i]
                for i in sorted({0, len(self._boundaries) - 1} | bracketing_indices)
            ]

    def _gap_holding(self, target: float) -> int:
        return (
            bisect_right(
                self._boundaries,
                target,
                hi=len(self._boundaries) - 1,
                key=attrgetter("size"),
            )
            - 1
        )

    def _with_probes(
        self, buckets: set[int], probe: Column, probes_per_bucket: int, seed: int
    ) -> list[str]:
        """Return the existing boundary positions plus new probes sampled from ``buckets``, in sort order.

        Each bucket's maximum is always included, which guarantees that every splittable bucket is split.
        """
        existing = [boundary.position for boundary in self._boundaries[1:-1]]
        needs_split = array_literal(
            [bucket in buckets for bucket in range(len(existing) + 1)], "boolean"
        )
        bucketed = self._table.select(
            self.gap_of(col("position"), existing).alias("gap"), probe.alias("probe")
        )
        sample_hash = xxhash64(lit(seed), "probe")
        sampled = (
            bucketed.filter(needs_split[col("gap")])
            .groupBy("gap", pmod(sample_hash, probes_per_bucket))
            .agg(
                min_by("probe", sample_hash).alias("probe"),
                F.max("probe").alias("highest"),
            )
            .groupBy("gap")
            .agg(
                sort_array(array_append(collect_list("probe"), F.max("highest"))).alias(
                    "probes"
                )
            )
            .select(
                "gap",
                transform("probes", lambda position: to_json(position, _JSON_OPTIONS)),
            )
        )
        new_probes = dict(sampled.collect())
        return [
            position
            for bucket, start in enumerate([None, *existing])
            for position in [start, *new_probes.get(bucket, [])]
        ][1:]

    def _count_below(self, positions: list[str]) -> None:
        bucket = self.gap_of(col("position"), positions).alias("gap")
        bucket_totals = (
            self._table.select(bucket, "size")
            .groupBy("gap")
            .agg(count("*"), F.sum("size"))
            .collect()
        )
        self._boundaries, cumulative_rows, cumulative_size = [], 0, 0
        for bucket, num_rows, size in sorted(bucket_totals):
            self._boundaries.append(
                _Boundary(
                    cumulative_rows,
                    cumulative_size,
                    positions[bucket - 1] if cumulative_rows else None,
                )
            )
            cumulative_rows = cumulative_rows + num_rows
            cumulative_size = cumulative_size + size
        self._boundaries.append(self.end)
