"""Small column expressions that the operators share. None of them runs Python on an executor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    forall,
    lit,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than ASCII white space. A null text has none."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def hash_uniform(*columns: Column | str) -> Column:
    """A number strictly between 0 and 1 that looks random and depends on nothing but ``columns``."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def hash128(*columns: Column | str) -> Column:
    """A hash of 128 bits."""
    return concat_ws("-", *(F.hex(xxhash64(lit(seed), *columns)) for seed in range(2)))


def assign_fold(identifier: str, folds: int) -> Column:
    """Which of ``folds`` parts an id belongs to, by a rule that any other tool can repeat."""
    return crc32(col(identifier).cast("string")) % folds


def all_finite(vector: Column) -> Column:
    """Whether a vector of doubles is there and holds no null, NaN or infinite component."""
    return coalesce(
        forall(vector, lambda component: F.abs(component) < float("inf")), lit(False)
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name
