"""Incrementally update a stored attribution table.

Attribution is independent for each user-advertiser pair, so a new row can only affect its own pair, and only
events at or after its timestamp. Each pair is therefore recomputed from its earliest new row. From the earlier
history, this needs the latest impression, the latest event of each type (to check whether that impression is
already credited) and all clicks, since a chain of duplicate clicks can be arbitrarily long.
"""

import datetime
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from touchline.operators.attribution import ATTRIBUTION_KEY, attribute
from touchline.operators.incremental import (
    diff_tables,
    affected_keys_filter,
    can_broadcast_keys,
)
from touchline.operators.logs import (
    CLICK,
    USER_ADVERTISER_KEY,
    click_id,
    union_logs,
    split_logs,
)
from touchline.operators.skew import fits_broadcast
from touchline.session import materialize, materialize_sorted, scratch_folder
from touchline.sinks.grid import CellPredicate, Grid
from touchline.sinks.table import StoredTable

# Attribution has unbounded lookback, so its tables are partitioned by user only, with more buckets than other tables.
USER_BUCKETS = Grid(buckets=64, time=None)

# New rows mostly belong to active pairs, so a batch of at least this fraction of the history affects much of it.
_FULL_RECOMPUTE_FRACTION = 0.1


def attribution_table(
    spark: SparkSession, path: str, grid: Grid = USER_BUCKETS
) -> StoredTable:
    """Return the row-level attribution table at ``path``."""
    schema = (
        "advertiser_id bigint, user_id string, event_type string, "
        "impression_timestamp bigint, event_timestamp bigint"
    )
    return StoredTable(
        spark,
        path,
        schema,
        (*USER_ADVERTISER_KEY, "event_type", "impression_timestamp"),
        grid.on(None),
    )


def log_history_table(attributions: StoredTable) -> StoredTable:
    """Return the table of unioned source logs, stored under the attribution table with the same partitioning."""
    schema = "user_id string, advertiser_id bigint, timestamp bigint, event_id string, event_type string"
    return replace(
        attributions, path=f"{attributions.path}/history", schema=schema, key=()
    )


class Revision(NamedTuple):
    """Attributions of the recomputed pairs.

    ``settled`` holds those that predate each pair's new rows. ``old`` and ``new`` hold the rest,
    before and after recomputation.
    """

    settled: DataFrame
    old: DataFrame
    new: DataFrame

    def changes(self) -> DataFrame:
        """Return the inserts, updates and deletes to apply to the stored table."""
        return diff_tables(self.old, self.new, ATTRIBUTION_KEY)


def _should_prune_history(history: DataFrame, batch: DataFrame) -> bool:
    """Return False for a large batch that affects much of the history or whose keys cannot be broadcast."""
    row_count = batch.count()
    if fits_broadcast(batch.sparkSession, row_count):
        return True
    return (
        row_count < _FULL_RECOMPUTE_FRACTION * history.count()
        and can_broadcast_keys(batch, USER_ADVERTISER_KEY)
    )


def recompute_affected_pairs(
    table: StoredTable,
    history: DataFrame,
    batch: DataFrame,
    partition_filter: CellPredicate,
    scratch_dir: str,
    version: int | None = None,
) -> Revision:
    """Recompute attributions for the pairs in ``batch``, whose partitions are selected by ``partition_filter``.

    ``history`` and ``batch`` are unioned logs, and the history must include the batch. The history is scanned
    once, and the few required rows are materialized under ``scratch_dir``.

    If pruning would cost more than it saves, all pairs in the selected partitions are recomputed in one shuffle.
    """
    if not _should_prune_history(history, batch):
        existing = table.read(before=version, cells=partition_filter)
        return Revision(existing.limit(0), existing, attribute(*split_logs(history)))

    filter_affected = affected_keys_filter(
        batch, USER_ADVERTISER_KEY, history, scratch_dir
    )
    timestamp = col("timestamp")
    is_click = col("event_type") == CLICK
    timestamp_key = when(is_click | (timestamp >= col("since")), timestamp).alias(
        "second"
    )
    pruned_history = (
        filter_affected(history)
        .groupBy(*USER_ADVERTISER_KEY, "event_type", click_id(), timestamp_key)
        .agg(F.max(timestamp).alias("timestamp"))
    )
    recomputed = attribute(
        *split_logs(
            materialize_sorted(
                pruned_history.drop("second"), USER_ADVERTISER_KEY, scratch_dir
            )
        )
    )

    existing = filter_affected(
        materialize_sorted(
            table.read(filter_affected, version, partition_filter),
            USER_ADVERTISER_KEY,
            scratch_dir,
        )
    )
    in_recompute_range = col("event_timestamp") >= col("since")
    parts = (
        existing.filter(~in_recompute_range),
        existing.filter(in_recompute_range),
        filter_affected(recomputed).filter(in_recompute_range),
    )
    return Revision(*(df.drop("since") for df in parts))


def apply_deliveries(
    table: StoredTable, events: DataFrame, impressions: DataFrame, since: datetime.date
) -> DataFrame:
    """Update ``table`` with the log rows delivered on or after ``since``.

    Returns one row per changed attribution with its ``action`` and its old and new event timestamps.
    The update is idempotent: reapplying the same deliveries writes nothing. A table that has never been
    written gets a full load from the complete logs.

    Only the first run reads the older deliveries, to build a history table bucketed by user. Later runs read
    only the affected buckets, and also catch up on any days between the last applied day and ``since``.
    """
    history = log_history_table(table)
    delivery_day = col("delivery_day")

    def select_deliveries(condition: Column) -> tuple[DataFrame, DataFrame]:
        logs = events.filter(condition), impressions.filter(condition)
        days = (
            logs[0].select(delivery_day).union(logs[1].select(delivery_day)).distinct()
        )
        return union_logs(*logs).withColumn("event_id", click_id()), days

    is_new = delivery_day >= since if table.next_version() else lit(True)
    if history.next_version():
        last_applied_day = (
            history.read_attachment("days", "delivery_day date")
            .agg(F.max(delivery_day))
            .first()[0]
        )
        is_new |= delivery_day > last_applied_day if last_applied_day else lit(True)
    else:
        historical_logs, days = select_deliveries(~is_new)
        history.write(historical_logs, days=days)

    with scratch_folder(table.spark, "upsert") as scratch_dir:
        batch, days = select_deliveries(is_new)
        # Range partitioning co-locates duplicates and clusters rows by user, while still splitting skewed users.
        batch = materialize_sorted(
            batch.repartitionByRange(*batch.columns).distinct(),
            USER_ADVERTISER_KEY,
            scratch_dir,
        )
        partition_filter = table.partition_by.near(batch)
        missing_rows = history.lacking(
            batch, cells=partition_filter, folder=scratch_dir
        )
        if not missing_rows.isEmpty():
            history.write(missing_rows, days=days)
        changes = materialize(
            recompute_affected_pairs(
                table,
                history.read(cells=partition_filter),
                batch,
                partition_filter,
                scratch_dir,
            ).changes()
        )
    if not changes.isEmpty():
        table.write(changes)
    return changes.select(
        *ATTRIBUTION_KEY,
        "action",
        "old_event_timestamp",
        col("event_timestamp").alias("new_event_timestamp"),
    )
