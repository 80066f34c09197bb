"""Streaming attributions and reports that are corrected as late data arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit

from touchline.functions.times import utc_date
from touchline.operators.attribution import (
    REPORT_KEY,
    attribute,
    count_events_and_users,
)
from touchline.operators.logs import USER_ADVERTISER_KEY, click_id, split_logs
from touchline.plans.upsert import (
    USER_BUCKETS,
    Revision,
    attribution_table,
    log_history_table,
    recompute_affected_pairs,
)
from touchline.session import materialize_sorted
from touchline.sinks.grid import Grid
from touchline.sources.schemas import IMPRESSION
from touchline.streaming.live import LiveTable, union_feeds

_LATE_ROW_SCHEMA = (
    "feed string, user_id string, advertiser_id bigint, timestamp bigint, "
    "event_id string, event_type string, creative_id bigint, delivery_day date"
)


class LiveAttributions(LiveTable):
    """Maintains row-level attributions of an event stream to an impression stream.

    History is stored in tables rather than in per-key state, where one very active user would become a single
    huge value. Each batch recomputes its user-advertiser pairs from their earliest new row and writes the changes.
    """

    def __init__(self, spark: SparkSession, folder: str, grid: Grid = USER_BUCKETS):
        super().__init__(spark, folder, grid.on(None))
        self.attributions = attribution_table(
            spark, f"{folder}/attributions", self.grid
        )
        self.history = log_history_table(self.attributions)
        self.result = self.attributions

    def prepare(self, events: DataFrame, impressions: DataFrame) -> DataFrame:
        return union_feeds(events, impressions)

    def apply(self, batch: DataFrame, version: int, scratch_dir: str) -> None:
        self.attributions.write(
            self._absorb(batch, version, scratch_dir).changes(), version
        )

    def _absorb(self, batch: DataFrame, version: int, scratch_dir: str) -> Revision:
        """Append a batch to the history and recompute the attributions it can affect."""
        has_type = (col("feed") == IMPRESSION) | col("event_type").isNotNull()
        valid_rows = batch.dropna(subset=[*USER_ADVERTISER_KEY, "timestamp"]).filter(
            has_type
        )
        self.history.write(
            valid_rows.select(
                *USER_ADVERTISER_KEY, "timestamp", click_id(), "event_type"
            ),
            version,
        )
        new_rows = self.history.written_in(version)
        if version == 0:
            empty = self.attributions.read(before=version)
            return Revision(empty, empty, attribute(*split_logs(new_rows)))
        cells = self.grid.near(new_rows)
        history = self.history.read(before=version + 1, cells=cells)
        return recompute_affected_pairs(
            self.attributions, history, new_rows, cells, scratch_dir, version
        )


class LiveReports(LiveAttributions):
    """Maintains attributed event counts and exact distinct user counts per advertiser and event type.

    Rows delivered more than ``max_late_days`` after their UTC date are excluded and stored in ``late_rows``.
    Lateness depends only on the row itself, so the result is independent of arrival order and batching.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_late_days: int = 3,
        grid: Grid = USER_BUCKETS,
    ):
        super().__init__(spark, folder, grid)
        self.max_late_days = max_late_days
        self.late_rows = self._table("late_rows", _LATE_ROW_SCHEMA, Grid(buckets=1))
        report_schema = (
            "advertiser_id bigint, event_type string, events bigint, users bigint"
        )
        self.result = self._table("reports", report_schema, grid=None)

    def apply(self, batch: DataFrame, version: int, scratch_dir: str) -> None:
        days_late = coalesce(datediff("delivery_day", utc_date("timestamp")), lit(0))
        self.late_rows.write(batch.filter(days_late > self.max_late_days), version)
        unchanged, old, new = self._absorb(
            batch.filter(days_late <= self.max_late_days), version, scratch_dir
        )
        new = materialize_sorted(new, USER_ADVERTISER_KEY, scratch_dir)
        self.attributions.write(Revision(unchanged, old, new).changes(), version)

        # These cover all attributions of the affected pairs, so even distinct user counts can be retracted and re-added.
        previous = unchanged.unionByName(old)
        current = unchanged.unionByName(new)
        retractions = count_events_and_users(previous).withColumns(
            {"events": -col("events"), "users": -col("users")}
        )
        reports = (
            self.result.read(before=version)
            .unionByName(retractions)
            .unionByName(count_events_and_users(current))
            .groupBy(*REPORT_KEY)
            .agg(F.sum("events").alias("events"), F.sum("users").alias("users"))
            .filter("events > 0")
        )
        self.result.replace(reports, version)
