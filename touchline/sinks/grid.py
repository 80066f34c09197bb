"""Partitioning by user and time, so that a small batch only needs to scan a few partitions of a table."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sequence, xxhash64

from touchline.functions.times import WEEK, period_index

# Partition pruning predicate: takes a cell ID and returns whether to read that partition.
CellPredicate = Callable[[int], bool]


@dataclass(frozen=True)
class Grid:
    """Partitioning scheme with one partition (cell) per hash bucket of ``column`` and period of ``time``.

    If ``time`` is None, rows are partitioned by bucket only. A table's grid cannot change after creation.
    The partition count depends on the grid and the time range, not on data volume.
    """

    buckets: int = 8
    period_seconds: int = WEEK
    time: str | None = "timestamp"
    column: str = "user_id"

    @property
    def name(self) -> str:
        """The partition column name. It encodes the grid, so that a table cannot be read with a different one."""
        return (
            f"cell_{self.buckets}_by_{self.period_seconds}s"
            if self.time
            else f"cell_{self.buckets}"
        )

    def on(self, time_col: str | None, bucket_col: str = "user_id") -> "Grid":
        """Return a copy of this grid that uses the given time and bucket columns."""
        return replace(self, time=time_col, column=bucket_col)

    def cell(self) -> Column:
        """Return an expression for each row's cell ID."""
        return self._period(0) * self.buckets + self._bucket()

    def near(self, df: DataFrame, window_seconds: int = 0) -> CellPredicate:
        """Return a predicate for the cells in each row's bucket within ``window_seconds`` of its timestamp."""
        periods = explode(
            sequence(self._period(-window_seconds), self._period(window_seconds))
        )
        period_buckets = df.select(periods, self._bucket()).distinct().collect()
        return {
            period * self.buckets + bucket for period, bucket in period_buckets
        }.__contains__

    def onward(self, df: DataFrame, lookback_seconds: int) -> CellPredicate:
        """Return a predicate for the cells of each bucket in ``df``, starting ``lookback_seconds`` before its earliest row."""
        first_periods = dict(
            df.groupBy(self._bucket())
            .agg(F.min(self._period(-lookback_seconds)))
            .collect()
        )
        return lambda cell_id: cell_id // self.buckets >= first_periods.get(
            cell_id % self.buckets, float("inf")
        )

    def _bucket(self) -> Column:
        # Cast to string so that an ID hashes the same regardless of its integer width.
        return pmod(xxhash64(col(self.column).cast("string")), self.buckets)

    def _period(self, offset_seconds: int) -> Column:
        timestamp = (
            coalesce(col(self.time).cast("long"), lit(0)) + offset_seconds
            if self.time
            else lit(0)
        )
        return period_index(timestamp, self.period_seconds)
