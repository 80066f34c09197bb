"""Handle data skew by detecting hot keys (too large for one task) and processing them separately.

Ad logs always have hot keys, such as opt-out ids, crawlers and stuck devices. The set of hot keys
only affects how work is distributed, never the rows an operator returns.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from touchline.functions.times import HOUR
from touchline.session import materialize

# Keys with row counts below this range are never hot; those above always are. The setting fixes the threshold instead.
HOT_KEY_ROWS_RANGE = (50_000, 1_000_000)
HOT_KEY_ROWS_SETTING = "spark.touchline.hotKeyRows"

BROADCAST_ROWS_SETTING = "spark.touchline.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# Maximum number of hot keys inlined in the query plan. Larger sets are materialized and matched with a join.
LISTED_HOT_KEYS = 10_000

# Predicate pushdown limits: maximum hot values per column and maximum bytes per value.
_PUSHED_VALUES = 100
_PUSHED_BYTES = 256

# Expected number of sampled rows for the smallest possible hot key.
_SAMPLED_ROWS = 100

_COPIES_PER_ROW = 65_536

_NO_ROW, _EVERY_ROW = "false", "true"


@dataclass(frozen=True)
class HotKeys:
    """A set of ``count`` hot keys over ``columns``. Falsy when empty.

    ``condition`` is the SQL predicate matching their rows, or the join condition against ``table`` if one is set.
    """

    columns: tuple[str, ...]
    condition: str = _NO_ROW
    count: int = 0
    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.condition != _NO_ROW

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into non-hot and hot rows, in that order."""
        if self.table is None:
            return rows.filter(~expr(self.condition)), rows.filter(self.condition)
        table = broadcast_if_small(self.table, self.count)
        return rows.join(table, expr(self.condition), "anti"), rows.join(
            table, expr(self.condition), "semi"
        )

    def per_route(
        self, transform: Callable[..., DataFrame], *inputs: DataFrame
    ) -> DataFrame:
        """Apply ``transform(route, *inputs)`` to non-hot and hot rows separately and union the results.

        ``route`` is the ``HotKeys`` for each branch: falsy when no key is hot and truthy when all are.
        Passing it through chained steps splits the data once rather than at every step, which
        preserves the partitioning of the non-hot rows between steps.
        """
        if self.condition in (_NO_ROW, _EVERY_ROW):
            return transform(self, *inputs)
        non_hot_inputs, hot_inputs = zip(*map(self.split, inputs))
        hot_route = HotKeys(self.columns, _EVERY_ROW, self.count)
        return transform(HotKeys(self.columns), *non_hot_inputs).unionByName(
            transform(hot_route, *hot_inputs)
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner, left, semi or anti join to a lookup table with at most one row per key.

        Lookup rows for hot keys are broadcast to avoid shuffling the hot rows.
        """

        def join_route(route: HotKeys, rows: DataFrame, lookup: DataFrame) -> DataFrame:
            return rows.join(
                broadcast_if_small(lookup, self.count) if route else lookup,
                list(self.columns),
                how,
            )

        return self.per_route(join_route, rows, lookup)


_REMEMBERED_PROFILES = 256
_hot_key_cache: dict[tuple, HotKeys] = {}


def find_hot_keys(keys: Sequence[str], *logs: DataFrame, row_cost: int = 1) -> HotKeys:
    """Estimate which values of ``keys`` are large enough to fill an average shuffle partition in any of ``logs``.

    Runs one sampling job that reads only the key columns, so pass stored tables rather than the
    output of expensive transformations. The result is cached for the same inputs until the end of the hour.
    Operators with a high per-row cost can lower the threshold with ``row_cost``.
    """
    spark = logs[0].sparkSession
    fixed_threshold = spark.conf.get(HOT_KEY_ROWS_SETTING, None)
    limits = (
        (int(fixed_threshold), int(fixed_threshold))
        if fixed_threshold
        else HOT_KEY_ROWS_RANGE
    )
    rows = reduce(
        DataFrame.union,
        (log.select(lit(index).alias("_log"), *keys) for index, log in enumerate(logs)),
    )
    cache_key = (
        rows.semanticHash(),
        *rows.dtypes,
        limits,
        row_cost,
        shuffle_partitions(spark),
        time.time() // HOUR,
    )
    hot = _hot_key_cache.get(cache_key)
    if hot is None:
        hot = _profile_hot_keys(rows, len(logs), *limits, row_cost)
        if len(_hot_key_cache) >= _REMEMBERED_PROFILES:
            _hot_key_cache.clear()
        # Don't cache a materialized key table: its scratch directory may be deleted soon.
        if hot.table is None:
            _hot_key_cache[cache_key] = hot
    return hot


def _profile_hot_keys(
    rows: DataFrame, num_logs: int, min_rows: int, max_rows: int, row_cost: int
) -> HotKeys:
    """Detect hot keys by sampling ``rows``, which has a ``_log`` index column followed by the key columns."""
    spark = rows.sparkSession
    keys = rows.columns[1:]
    key_types = dict(rows.dtypes[1:])
    fraction = min(1.0, _SAMPLED_ROWS * row_cost / min_rows)

    def key_hash(prefix: str = "") -> str:
        # Cast so that a key hashes identically in tables that store it with different type widths.
        return f"xxhash64({', '.join(f'CAST({prefix}`{name}` AS {data_type})' for name, data_type in key_types.items())})"

    # The rollup adds a null-key subtotal row per log, holding that log's estimated row count.
    sizes = (
        rows.sample(fraction, seed=0)
        .select("_log", struct(*keys).alias("key"))
        .rollup("_log", "key")
        .agg(expr(f"count(*) / {fraction}D AS size"))
        .filter(f"_log IS NOT NULL AND size * {row_cost} >= {min_rows}")
    )
    literals = ", ".join(
        _sql_literal_expr(f"key.`{name}`", data_type)
        for name, data_type in key_types.items()
    )
    sizes = sizes.selectExpr(
        "_log",
        "size",
        f"IF(key IS NULL, NULL, {key_hash('key.')}) AS hash",
        f"array({literals})",
    )
    largest = sizes.orderBy(isnotnull("hash"), desc("size"), "hash").take(
        LISTED_HOT_KEYS + num_logs + 1
    )
    thresholds = {
        log: min(size / shuffle_partitions(spark), max_rows)
        for log, size, key, _ in largest
        if key is None
    }

    if len(largest) - len(thresholds) > LISTED_HOT_KEYS:
        is_hot = " OR ".join(
            f"(_log = {log} AND size * {row_cost} >= {threshold}D)"
            for log, threshold in thresholds.items()
        )
        table = materialize(
            sizes.filter(is_hot).selectExpr("hash AS _hot_key").dropna().distinct()
        )
        return HotKeys(tuple(keys), f"{key_hash()} = _hot_key", table.count(), table)
    hot = [
        row
        for row in largest
        if row.hash is not None and row.size * row_cost >= thresholds[row["_log"]]
    ]
    hashes = sorted({f"{row.hash}L" for row in hot})
    conditions = [
        *_pushdown_filters(keys, hot),
        f"{key_hash()} IN ({', '.join(hashes)})",
    ]
    return HotKeys(
        tuple(keys), " AND ".join(conditions) if hot else _NO_ROW, len(hashes)
    )


def _sql_literal_expr(column: str, data_type: str) -> str:
    """Build SQL that renders a column's value as a literal, or null if the value cannot be pushed down."""
    if data_type == "string":
        literal = f"""IF(octet_length({column}) > {_PUSHED_BYTES}, NULL, 'string(X\\'' || hex({column}) || '\\')')"""
    else:
        literal = f"{column} || 'L'" if data_type in ("int", "bigint") else "NULL"
    return f"IF({column} IS NULL, 'NULL', {literal})"


def _pushdown_filters(keys: Sequence[str], hot: list[Row]) -> list[str]:
    """Build null-safe predicates that match all hot rows and, unlike a hash filter, let Parquet skip row groups."""
    filters = []
    for name, values in zip(keys, map(set, zip(*(row[-1] for row in hot)))):
        if None not in values and len(values) <= _PUSHED_VALUES:
            filters.append(
                f"({' OR '.join(f'`{name}` <=> {value}' for value in sorted(values))})"
            )
    return filters


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Run :meth:`HotKeys.join` with hot keys detected from ``rows``, or from a cheaper-to-read ``sampled`` table."""
    return find_hot_keys(keys, rows if sampled is None else sampled).join(
        rows, lookup, how
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` with an explicit shuffle partition count to prevent AQE coalescing.

    AQE coalesces partitions by byte size. That would put a hot key's highly compressible slices
    back into one task, and do the same to small rows that are expensive to process.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *columns)


def repartition_and_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a null-safe inner join across all shuffle partitions, regardless of input size.

    The keys are packed into one struct. Otherwise a constant key would make Spark reshuffle and coalesce partitions.
    """
    join_key = struct(*keys).cast(
        left.select(*keys).union(right.select(*keys)).schema.toNullable()
    )
    left, right = (
        spread(df.withColumn("_keys", join_key), "_keys") for df in (left, right)
    )
    return left.join(right.drop(*keys).hint("merge"), "_keys").drop("_keys")


def add_round_robin_salt(rows: DataFrame, num_buckets: int) -> DataFrame:
    """Add a ``_share`` salt in ``[0, num_buckets)`` that distributes rows evenly, even if they are identical.

    A hash would send all duplicates to one bucket, and a random salt would change on task retry.
    Instead, duplicates are counted first, and each output row represents a bounded number of ``_copies``.
    """
    count = col("_count")
    num_parts = col("_parts")
    part_index = col("_part")
    salt = pmod(pmod(xxhash64(*rows.columns), num_buckets) + part_index, num_buckets)
    copies = expr("_count DIV _parts") + (part_index < count % num_parts).cast("long")
    return (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_count"))
        .withColumn(
            "_parts",
            greatest(least(count, lit(num_buckets)), ceil(count / _COPIES_PER_ROW)),
        )
        .withColumn("_part", explode(sequence(lit(0), num_parts - 1)))
        .select(
            *rows.columns, salt.alias("_share"), copies.cast("int").alias("_copies")
        )
    )


def explode_copies(rows: DataFrame) -> DataFrame:
    """Replicate each row ``_copies`` times."""
    return rows.withColumn(
        "_copies", explode(array_repeat(lit(0), col("_copies")))
    ).drop("_copies")


def fits_broadcast(spark: SparkSession, rows: int) -> bool:
    """Check whether a narrow table with this row count is within ``spark.touchline.broadcastRows``."""
    return rows <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count, ``rows``, is within the broadcast limit."""
    return broadcast(table) if fits_broadcast(table.sparkSession, rows) else table
