"""The two halves of an incremental update: find what new rows can affect, and what then changed."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    broadcast,
    col,
    lit,
    when,
    xxhash64,
)

from touchline.operators.skew import find_hot_keys, fits_broadcast
from touchline.session import materialize

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# A function that narrows a table to some of its keys.
Scope = Callable[[DataFrame], DataFrame]


def _hashed(keys: Sequence[str], rows: DataFrame) -> DataFrame:
    # As text, an id has the same hash whatever the width of its integer type.
    return rows.withColumn(
        "_key", xxhash64(*(col(name).cast("string") for name in keys))
    )


def touches_few_keys(arrivals: DataFrame, keys: Sequence[str]) -> bool:
    """Whether, by an estimate, :func:`touched_by` can narrow a table to these arrivals without shuffling it."""
    estimate = arrivals.agg(approx_count_distinct(xxhash64(*keys))).first()[0]
    return fits_broadcast(arrivals.sparkSession, estimate)


def touched_by(
    arrivals: DataFrame, keys: Sequence[str], history: DataFrame, folder: str
) -> Scope:
    """The scope of the keys in ``arrivals``. It adds ``since``, the time of the key's earliest arrival.

    Keys travel as 64-bit hashes, which are small and also match where a key is null. A collision
    only brings one more key into scope. Up to a counted size the hashes are broadcast, and the
    narrowed tables are not shuffled. Beyond it they are, except for the hot keys of ``history``.
    """
    hashed = partial(_hashed, keys)
    touched = materialize(
        hashed(arrivals).groupBy("_key").agg(F.min("timestamp").alias("since")), folder
    )
    if fits_broadcast(touched.sparkSession, touched.count()):
        return lambda rows: hashed(rows).join(broadcast(touched), "_key").drop("_key")
    hot = find_hot_keys(["_key"], hashed(history))
    return lambda rows: hot.join(hashed(rows), touched).drop("_key")


def matching(wanted: DataFrame, columns: Sequence[str], how: str = "semi") -> Scope:
    """The scope of the rows that agree with one of ``wanted`` in ``columns``, null being a value; or ``"anti"``."""
    others = wanted.select(*(col(name).alias(f"_wanted_{name}") for name in columns))
    return lambda rows: rows.join(
        others, [col(name).eqNullSafe(col(f"_wanted_{name}")) for name in columns], how
    )


def absent_from(
    known: DataFrame, rows: DataFrame, folder: str | None = None
) -> DataFrame:
    """Those of ``rows`` that equal no row of ``known``, null being a value.

    Few rows come twice, so the two sides first meet as hashes, and only rows that share one are shuffled and
    compared. If those hashes are too many to broadcast, all rows are.
    """
    columns = rows.columns
    known = _hashed(columns, known)
    rows = _hashed(columns, rows)
    shared = materialize(
        known.select("_key").join(rows.select("_key"), "_key", "semi").distinct(),
        folder,
    )
    if not fits_broadcast(rows.sparkSession, shared.count()):
        return matching(known, columns, "anti")(rows.drop("_key"))

    def by_hash(side: DataFrame, how: str) -> DataFrame:
        return side.join(broadcast(shared), "_key", how).drop("_key")

    return by_hash(rows, "anti").unionByName(
        matching(by_hash(known, "semi"), columns, "anti")(by_hash(rows, "semi"))
    )


def differences(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """What turns ``old`` into ``new``, each of which holds a key at most once.

    One row per key that differs, null being a value: the ``action``, the other columns' new values
    under their own names and their previous values as ``old_<name>``.
    """
    both = old.withColumn("_is_new", lit(False)).unionByName(
        new.withColumn("_is_new", lit(True))
    )
    return differences_within(both.select(*new.columns, "_is_new"), key, "_is_new")


def differences_within(both: DataFrame, key: Sequence[str], flag: str) -> DataFrame:
    """:func:`differences` within one table, whose ``flag`` marks the new rows. It keeps a partitioning by the key."""
    values = [name for name in both.columns if name not in (*key, flag)]
    is_new = col(flag)
    compared = both.groupBy(*key).agg(
        bool_or(~is_new).alias("_in_old"),
        bool_or(is_new).alias("_in_new"),
        *(F.max(when(~is_new, col(name))).alias(f"old_{name}") for name in values),
        *(F.max(when(is_new, col(name))).alias(name) for name in values),
    )
    action = when(~col("_in_old"), INSERT).when(~col("_in_new"), DELETE)
    for name in values:
        action = action.when(~col(name).eqNullSafe(col(f"old_{name}")), UPDATE)
    return (
        compared.withColumn("action", action)
        .filter("action IS NOT NULL")
        .drop("_in_old", "_in_new")
    )
