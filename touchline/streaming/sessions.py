"""Sessionize user activity from the combined impression and event feeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from touchline.functions.times import MINUTE, period_index
from touchline.operators.incremental import (
    RowFilter,
    diff_by_flag,
    affected_keys_filter,
    can_broadcast_keys,
)
from touchline.operators.logs import PURCHASE, with_long_timestamp
from touchline.operators.sizing import limit_task_size
from touchline.sinks.grid import Grid
from touchline.sources.schemas import EVENT, IMPRESSION
from touchline.streaming.live import LiveTable, union_feeds

SESSION_GAP_SECONDS = 30 * MINUTE

_KEY = ("user_id", "session_start", "session_end")
_COUNT_COLUMNS = ("impressions", "events", "purchases")


def build_partial_sessions(df: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate rows into one partial session per user and time bucket of ``gap_seconds``.

    A user's rows in one bucket always share a session. This reduces even the most active user to a few dozen rows a day.
    """
    return (
        df.groupBy("user_id", period_index("timestamp", gap_seconds).alias("slot"))
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            count_if(col("feed") == IMPRESSION).alias("impressions"),
            count_if(col("feed") == EVENT).alias("events"),
            count_if(col("event_type") == PURCHASE).alias("purchases"),
        )
        .drop("slot")
    )


def merge_sessions(
    sessions: DataFrame, gap_seconds: int, *extra_aggs: Column
) -> DataFrame:
    """Merge each user's complete or partial sessions that overlap or are less than ``gap_seconds`` apart.

    ``extra_aggs`` are additional aggregates over the input rows of each merged session.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    start = col("session_start")
    return (
        sessions.withColumn(
            "opens",
            when(
                max_previous_end.isNull() | (start - max_previous_end >= gap_seconds),
                start,
            ),
        )
        .withColumn("session_start", F.max("opens").over(user_window))
        .groupBy("user_id", "session_start")
        .agg(
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            *extra_aggs,
        )
    )


def session_changes(
    stored_sessions: DataFrame, partial_sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the changes from merging new ``partial_sessions`` into ``stored_sessions``.

    Each merged session collects the stored sessions it was built from, so the merge and diff share one shuffle.
    """

    def build_state(is_new: bool) -> Column:
        return struct(
            "session_start", "session_end", *_COUNT_COLUMNS, lit(is_new).alias("is_new")
        )

    combined = stored_sessions.withColumn("earlier", build_state(False)).unionByName(
        partial_sessions, allowMissingColumns=True
    )
    sessions = merge_sessions(
        combined, gap_seconds, collect_list("earlier").alias("earlier")
    )
    states = sessions.select(
        "user_id", inline(concat("earlier", array(build_state(True))))
    )
    return diff_by_flag(states, _KEY, "is_new")


class UserSessions(LiveTable):
    """Maintain each user's sessions across advertisers, including open ones. A late row can merge two sessions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = SESSION_GAP_SECONDS,
        grid: Grid = Grid(),
    ):
        super().__init__(spark, folder, grid)
        self.gap_seconds = gap_seconds
        schema = (
            "user_id string, session_start bigint, session_end bigint, "
            "impressions bigint, events bigint, purchases bigint"
        )
        # Partition by session_end so reads can prune sessions that ended too early to merge with a new row.
        self.result = self._table("sessions", schema, grid.on("session_end"), _KEY)

    def prepare(self, events: DataFrame, impressions: DataFrame) -> DataFrame:
        activity = union_feeds(events, impressions).select(
            "feed", "user_id", "timestamp", "event_type"
        )
        return with_long_timestamp(activity.dropna(subset=["timestamp", "user_id"]))

    def apply(self, batch: DataFrame, version: int, scratch_dir: str) -> None:
        partitions = self.grid.on("timestamp").onward(batch, self.gap_seconds)
        stored_sessions = self.result.read(
            self._still_open(batch, scratch_dir) if version else None,
            version,
            partitions,
        )
        changes = session_changes(
            stored_sessions,
            build_partial_sessions(batch, self.gap_seconds),
            self.gap_seconds,
        )
        with limit_task_size(changes.sparkSession, batch.count()):
            self.result.write(changes, version)

    def _still_open(self, batch: DataFrame, scratch_dir: str) -> RowFilter | None:
        """Return a filter for the sessions a batch can affect.

        Return None if the batch's user IDs cannot be broadcast, as filtering would cost as much as merging all sessions.
        """
        if not can_broadcast_keys(batch, ["user_id"]):
            return None
        user_filter = affected_keys_filter(batch, ["user_id"], batch, scratch_dir)
        return (
            lambda sessions: user_filter(sessions)
            .filter(f"session_end > since - {self.gap_seconds}")
            .drop("since")
        )
