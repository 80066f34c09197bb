"""Streaming ingestion of event files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from touchline.operators.incremental import join_filter
from touchline.operators.logs import is_complete
from touchline.session import materialize
from touchline.sinks.grid import Grid
from touchline.sources.schemas import EVENT, feed_schema
from touchline.streaming.live import LiveTable


class EventLoader(LiveTable):
    """Loads and deduplicates complete events. Incomplete rows go to ``quarantine``, with their count in ``copies``."""

    def __init__(self, spark: SparkSession, folder: str, grid: Grid = Grid()):
        super().__init__(spark, folder, grid)
        schema = feed_schema(EVENT)
        self.result = self._table("events", schema.toDDL(), grid)
        self.quarantine = self._table(
            "quarantine", f"{schema.toDDL()}, copies bigint", grid, key=schema.names
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(*feed_schema(EVENT).names)

    def apply(self, batch: DataFrame, version: int, scratch_dir: str) -> None:
        columns = batch.columns
        new_rows = materialize(
            batch.groupBy(*columns).agg(count("*").alias("copies")), scratch_dir
        )
        cells = self.grid.near(new_rows)
        incomplete = new_rows.filter(~is_complete(batch))
        quarantined = self.quarantine.read(
            join_filter(incomplete, columns), version, cells
        ).unionByName(incomplete)
        self.quarantine.write(
            quarantined.groupBy(*columns).agg(F.sum("copies").alias("copies")), version
        )
        complete = new_rows.filter(is_complete(batch)).drop("copies")
        self.result.write(
            self.result.lacking(complete, version, cells, scratch_dir), version
        )
