"""Shared base for streaming jobs: checkpointing, exactly-once writes and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from touchline import filesystem
from touchline.session import scratch_folder
from touchline.sinks.grid import Grid
from touchline.sinks.table import StoredTable
from touchline.sources.schemas import EVENT, IMPRESSION


class LiveTable(ABC):
    """A streaming job that maintains a ``result`` table. Its tables and checkpoint are stored under ``folder``.

    Every write uses the micro-batch id as its version, and every read requests the snapshot before
    that version, so a batch replayed after a failure performs exactly the missing writes.

    Job state is stored in tables partitioned by ``grid``, and each batch reads only the cells it can
    affect. Spark's state store is not used: without a watermark it would grow to hold the whole log.
    """

    result: StoredTable

    def __init__(self, spark: SparkSession, folder: str, grid: Grid):
        self.spark = spark
        self.folder = folder
        self.grid = grid

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from its input streams."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int, scratch_dir: str) -> None:
        """Apply one micro-batch from :meth:`prepare` to the tables. ``scratch_dir`` is valid only during this call."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from any checkpoint. Without an ``interval`` it stops once it has caught up."""
        checkpoint_dir = f"{self.folder}/progress"
        if self.result.next_version() and not filesystem.exists(
            self.spark, checkpoint_dir
        ):
            # Batch ids would restart at 0, and every write would be skipped as a replay.
            raise RuntimeError(
                f"{self.folder} holds results but no saved progress; start in a new folder"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_folder(self.spark, "micro-batch") as scratch_dir:
                self.apply(batch, batch_id, scratch_dir)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.prepare(*streams).writeStream.option(
            "checkpointLocation", checkpoint_dir
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(*streams).awaitTermination()

    def _table(
        self, name: str, schema: str, grid: Grid | None, key: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, key, grid)


def union_feeds(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Union both logs into one stream so they share a checkpoint. The ``feed`` column identifies the source."""
    return events.withColumn("feed", lit(EVENT)).unionByName(
        impressions.withColumn("feed", lit(IMPRESSION)), allowMissingColumns=True
    )


def filter_feed(batch: DataFrame, feed: str) -> DataFrame:
    """Filter a batch from :func:`union_feeds` to one feed's rows."""
    return batch.filter(col("feed") == feed)
