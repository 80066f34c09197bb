"""Streaming media spend aggregation for budget pacing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from touchline.functions.times import HOUR, period_index
from touchline.operators.incremental import join_filter
from touchline.operators.logs import USER_ADVERTISER_KEY, complete_rows
from touchline.session import materialize, materialize_sorted
from touchline.sinks.grid import Grid
from touchline.streaming.live import LiveTable

_KEY = ("advertiser_id", "campaign_id", "hour_start")


class HourlySpend(LiveTable):
    """Maintain hourly impression counts and spend per campaign, deduplicating redelivered impressions.

    Prices are summed as the integer ``cpm_total`` to avoid floating-point drift across incremental updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        creatives: DataFrame,
        grid: Grid = Grid(),
    ):
        super().__init__(spark, folder, grid)
        impression_schema = (
            "user_id string, advertiser_id bigint, timestamp bigint, creative_id bigint"
        )
        self.counted = self._table("impressions", impression_schema, grid)
        self.prices = creatives.select("creative_id", "campaign_id", "cpm_cents")
        schema = (
            "advertiser_id bigint, campaign_id bigint, hour_start bigint, "
            "impressions bigint, spend_cents double, cpm_total bigint"
        )
        self.result = self._table(
            "hourly_spend", schema, grid.on("hour_start", "advertiser_id"), key=_KEY
        )

    def prepare(self, impressions: DataFrame) -> DataFrame:
        return complete_rows(impressions, "creative_id")

    def apply(self, batch: DataFrame, version: int, scratch_dir: str) -> None:
        # Range partitioning co-locates duplicates and clusters rows by user, while still splitting skewed users.
        deduplicated = materialize_sorted(
            batch.repartitionByRange(*batch.columns).distinct(),
            USER_ADVERTISER_KEY,
            scratch_dir,
        )
        uncounted = self.counted.lacking(
            deduplicated, version, self.grid.near(deduplicated), scratch_dir
        )
        new_impressions = materialize_sorted(
            uncounted, USER_ADVERTISER_KEY, scratch_dir
        )
        self.counted.write(new_impressions, version)
        increments = materialize(
            new_impressions.groupBy(
                "advertiser_id",
                "creative_id",
                (period_index("timestamp", HOUR) * HOUR).alias("hour_start"),
            )
            .agg(count("*").alias("impressions"))
            .join(self.prices, "creative_id", "left")
            .select(
                *_KEY,
                "impressions",
                expr("impressions * coalesce(cpm_cents, 0)").alias("cpm_total")
            ),
            scratch_dir,
        )
        totals = (
            self.result.read(
                join_filter(increments, _KEY),
                version,
                self.result.partition_by.near(increments),
            )
            .drop("spend_cents")
            .unionByName(increments)
            .groupBy(*_KEY)
            .agg(
                F.sum("impressions").alias("impressions"),
                F.sum("cpm_total").alias("cpm_total"),
            )
        )
        self.result.write(
            totals.withColumn("spend_cents", col("cpm_total") / 1000), version
        )
