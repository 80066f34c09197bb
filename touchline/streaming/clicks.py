"""Streaming click jobs: deduplication, unmatched click detection and burst alerts."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, lit, sequence

from touchline.functions.times import MINUTE, period_index
from touchline.operators.dedupe import (
    CLICK_KEYS,
    DEDUPE_WINDOW_SECONDS,
    dedupe_within_window,
)
from touchline.operators.incremental import (
    RowFilter,
    diff_tables,
    join_filter,
    affected_keys_filter,
)
from touchline.operators.logs import (
    CLICK,
    LONG_TIMESTAMP_EXPR,
    USER_ADVERTISER_KEY,
    select_clicks,
    complete_rows,
    filter_event_type,
)
from touchline.operators.skew import fits_broadcast
from touchline.session import materialize, materialize_sorted
from touchline.sinks.grid import Grid
from touchline.sources.schemas import EVENT, IMPRESSION
from touchline.streaming.live import LiveTable, union_feeds, filter_feed


class DedupedClicks(LiveTable):
    """Maintains deduplicated clicks. A late click can supersede a retained click and restore a dropped one.

    A click cannot affect the deduplication of earlier clicks, so each affected key is recomputed only
    from its earliest new click onward, seeded with the retained click just before it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        range_seconds: int = DEDUPE_WINDOW_SECONDS,
        grid: Grid = Grid(),
    ):
        super().__init__(spark, folder, grid)
        self.range_seconds = range_seconds
        schema = (
            "timestamp bigint, event_id string, advertiser_id bigint, user_id string"
        )
        self.history = self._table("clicks", schema, grid)
        self.result = self._table(
            "kept_clicks", schema, grid, key=(*CLICK_KEYS, "timestamp")
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return (
            filter_event_type(events, CLICK)
            .filter("timestamp IS NOT NULL")
            .selectExpr(LONG_TIMESTAMP_EXPR, *CLICK_KEYS)
        )

    def apply(self, batch: DataFrame, version: int, scratch_dir: str) -> None:
        new_clicks = materialize(batch.distinct(), scratch_dir)
        self.history.write(new_clicks, version)
        if version == 0:
            self.result.write(
                dedupe_within_window(new_clicks, CLICK_KEYS, self.range_seconds),
                version,
            )
            return
        cells = self.grid.onward(new_clicks, self.range_seconds)
        history = self.history.read(before=version, cells=cells).unionByName(new_clicks)
        filter_affected = affected_keys_filter(
            new_clicks, CLICK_KEYS, history, scratch_dir
        )

        def make_affected_filter(condition: str) -> RowFilter:
            return lambda rows: filter_affected(rows).filter(condition).drop("since")

        existing = self.result.read(
            make_affected_filter(f"since - timestamp <= {self.range_seconds}"),
            version,
            cells,
        )
        existing = materialize(existing, scratch_dir)
        seed_clicks = make_affected_filter("timestamp < since")(existing)
        candidates = materialize(
            make_affected_filter("timestamp >= since")(history)
            .distinct()
            .unionByName(seed_clicks),
            scratch_dir,
        )
        deduped = dedupe_within_window(candidates, CLICK_KEYS, self.range_seconds)
        self.result.write(diff_tables(existing, deduped, self.result.key), version)


class UnmatchedClicks(LiveTable):
    """Tracks clicks with no impression for the same user and advertiser 1 to ``window_seconds`` seconds earlier.

    Impressions are stored as one span per pair and window-sized time slot: those in a slot are less than a
    window apart, so they cover one contiguous interval. A matched click stays matched, so only
    unmatched clicks are stored, and they are rechecked when a nearby slot receives new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = 30 * MINUTE,
        grid: Grid = Grid(),
    ):
        super().__init__(spark, folder, grid)
        self.window_seconds = window_seconds
        pair_schema = "advertiser_id bigint, user_id string"
        self.spans = self._table(
            "explained_spans",
            f"{pair_schema}, slot bigint, first bigint, last bigint",
            grid.on("first"),
        )
        self.result = self._table(
            "unmatched_clicks",
            f"{pair_schema}, click_timestamp bigint, click_rows bigint",
            grid.on("click_timestamp"),
            key=(*USER_ADVERTISER_KEY, "click_timestamp"),
        )

    def prepare(self, events: DataFrame, impressions: DataFrame) -> DataFrame:
        return union_feeds(select_clicks(events), complete_rows(impressions))

    def apply(self, batch: DataFrame, version: int, scratch_dir: str) -> None:
        click_key = list(self.result.key)
        slot_key = [*USER_ADVERTISER_KEY, "slot"]

        def explode_slots(clicks: DataFrame) -> DataFrame:
            """Emit each click for its own slot and the previous one, the two that can hold a matching impression."""
            click_slot = period_index("click_timestamp", self.window_seconds)
            return clicks.withColumn("slot", explode(array(click_slot, click_slot - 1)))

        new_spans = self._explained_spans(filter_feed(batch, IMPRESSION))
        self.spans.write(new_spans, version)
        clicks = filter_feed(batch, EVENT).withColumnRenamed(
            "timestamp", "click_timestamp"
        )
        new_counts = clicks.groupBy(*click_key).agg(count("*").alias("click_rows"))

        # A new row can share a slot only with clicks within two windows of it; likewise a new click with spans.
        cells = self.grid.near(batch, 2 * self.window_seconds)
        affected_slots = (
            explode_slots(clicks)
            .select(*slot_key)
            .union(new_spans.select(*slot_key))
            .distinct()
        )

        def filter_affected_slots(rows: DataFrame) -> DataFrame:
            return (
                explode_slots(rows)
                .join(affected_slots, slot_key, "semi")
                .drop("slot")
                .distinct()
            )

        # For a large batch, shuffling its slots costs more than rechecking every unmatched click in its grid cells.
        scope = (
            filter_affected_slots if fits_broadcast(self.spark, batch.count()) else None
        )
        existing = materialize_sorted(
            self.result.read(scope, version, cells), USER_ADVERTISER_KEY, scratch_dir
        )

        candidates = existing.unionByName(new_counts)
        spans = self.spans.read(cells=cells)
        matched = (
            explode_slots(candidates)
            .join(spans, slot_key)
            .filter("click_timestamp BETWEEN first AND last")
        )
        unmatched = (
            candidates.groupBy(*click_key)
            .agg(F.sum("click_rows").alias("click_rows"))
            .join(matched, click_key, "anti")
        )
        self.result.write(diff_tables(existing, unmatched, click_key), version)

    def _explained_spans(self, impressions: DataFrame) -> DataFrame:
        """Compute the ``first`` and ``last`` click timestamp that each slot's impressions can match."""
        window = self.window_seconds
        return impressions.groupBy(
            *USER_ADVERTISER_KEY, period_index("timestamp", window).alias("slot")
        ).agg(
            (F.min("timestamp") + 1).alias("first"),
            (F.max("timestamp") + window).alias("last"),
        )


class ClickBursts(LiveTable):
    """Maintains one alert per user and sliding window with at least ``min_clicks`` click rows.

    Click counts are pre-aggregated per user and window step. Each batch updates only the windows it overlaps.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_clicks: int = 8,
        window_seconds: int = 5 * MINUTE,
        slide_seconds: int = MINUTE,
        grid: Grid = Grid(),
    ):
        super().__init__(spark, folder, grid)
        self.min_clicks = min_clicks
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds
        if not 0 < slide_seconds <= window_seconds:
            raise ValueError(
                "slide_seconds must be positive and at most window_seconds"
            )
        self.counts = self._table(
            "click_counts", "user_id string, timestamp bigint, click_rows bigint", grid
        )
        self.result = self._table(
            "alerts",
            "user_id string, window_start bigint, click_rows bigint",
            grid.on("window_start"),
            key=("user_id", "window_start"),
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        step = math.gcd(self.window_seconds, self.slide_seconds)
        clicks = filter_event_type(events, CLICK).dropna(
            subset=["timestamp", "user_id"]
        )
        return clicks.select(
            "user_id", (period_index("timestamp", step) * step).alias("timestamp")
        )

    def apply(self, batch: DataFrame, version: int, scratch_dir: str) -> None:
        new_counts = materialize(
            batch.groupBy("user_id", "timestamp").agg(count("*").alias("click_rows")),
            scratch_dir,
        )
        self.counts.write(new_counts, version)
        user_filter = join_filter(new_counts.select("user_id").distinct(), ["user_id"])
        existing_counts = self.counts.read(
            user_filter, version, self.grid.near(new_counts, self.window_seconds)
        )

        timestamp = col("timestamp")
        slide = self.slide_seconds
        windows = sequence(
            period_index(timestamp - self.window_seconds, slide) + 1,
            period_index(timestamp, slide),
        )
        totals = (
            existing_counts.unionByName(
                new_counts.withColumn("is_new", lit(True)), allowMissingColumns=True
            )
            .withColumn("window", explode(windows))
            .groupBy("user_id", (col("window") * slide).alias("window_start"))
            .agg(
                F.sum("click_rows").alias("click_rows"),
                bool_or("is_new").alias("is_new"),
            )
        )
        self.result.write(
            totals.filter(col("is_new") & (col("click_rows") >= self.min_clicks)),
            version,
        )
