"""Scale the number of tasks with the input size to keep per-task memory constant.

Spark sizes tasks by compressed bytes. A stage that repeatedly sorts and aggregates narrow rows
uses roughly 30 times that size in memory.
"""

import re
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.skew import shuffle_partitions
from touchline.session import overridden

TASK_ROWS_SETTING = "spark.touchline.taskRows"
DEFAULT_TASK_ROWS = 400_000

# Approximate size of a log row in compressed shuffle data.
_BYTES_PER_ROW = 32

_PARTITION_SIZE_SETTINGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def limit_task_size(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily limit tasks to about ``spark.touchline.taskRows`` rows each. Stricter settings are preserved."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    size_limits = {
        name: min(
            _parse_byte_size(spark.conf.get(name)), rows_per_task * _BYTES_PER_ROW
        )
        for name in _PARTITION_SIZE_SETTINGS
    }
    num_partitions = max(shuffle_partitions(spark), -(-row_count // rows_per_task))
    return overridden(
        spark, {**size_limits, "spark.sql.shuffle.partitions": num_partitions}
    )


def in_bounded_tasks(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a function that materializes its result in :func:`limit_task_size`, using its total input row count."""

    @wraps(func)
    def wrapper(*args, **kwargs) -> DataFrame:
        input_dfs = [
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        ]
        with limit_task_size(
            input_dfs[0].sparkSession, sum(df.count() for df in input_dfs)
        ):
            return func(*args, **kwargs)

    return wrapper
