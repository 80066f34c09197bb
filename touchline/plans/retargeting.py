"""Export the users who responded to an advertiser's ads and have not purchased since."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from touchline import filesystem
from touchline.operators.attribution import attribute
from touchline.operators.logs import CLICK, VISIT, select_purchases

_SCHEMA = "advertiser_id bigint, user_id string, responses bigint, last_response bigint"


def unconverted_responders(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Return users with an attributed click or visit and no purchase at or after the latest one, per advertiser."""
    responses = attribute(
        events.filter(col("event_type").isin(CLICK, VISIT)), impressions
    )
    return (
        responses.unionByName(select_purchases(events), allowMissingColumns=True)
        .groupBy("advertiser_id", "user_id")
        .agg(
            count("event_timestamp").alias("responses"),
            F.max("event_timestamp").alias("last_response"),
            F.max("timestamp").alias("last_purchase"),
        )
        .filter(
            "responses > 0 AND (last_purchase IS NULL OR last_purchase < last_response)"
        )
        .drop("last_purchase")
    )


def export_audience(events: DataFrame, impressions: DataFrame, path: str) -> None:
    """Write the audience to ``path`` as a plain Parquet table partitioned by advertiser.

    The export is staged next to ``path`` and then renamed into place, so no stale files remain and a failed
    write leaves the previous export intact. The previous export is kept under ``<path>.previous`` for rollback.
    Raises ``FileExistsError`` if ``path`` contains anything other than an export.
    """
    spark, path = events.sparkSession, path.rstrip("/")
    if not all(
        name.startswith(("advertiser_id=", "_SUCCESS"))
        for name in filesystem.list_directory(spark, path)
    ):
        raise FileExistsError(f"{path} holds something other than an audience export")
    run_id = uuid.uuid4().hex
    audience = unconverted_responders(events, impressions).hint(
        "rebalance", "advertiser_id"
    )
    audience.write.partitionBy("advertiser_id").parquet(f"{path}.next-{run_id}")
    if filesystem.exists(spark, path):
        filesystem.rename(spark, path, f"{path}.previous/before-{run_id}")
    filesystem.rename(spark, f"{path}.next-{run_id}", path)


def read_audience(spark: SparkSession, path: str) -> DataFrame:
    """Read the export at ``path`` with an explicit schema, so that an empty export keeps its column types."""
    return (
        spark.read.schema(_SCHEMA)
        .parquet(path)
        .select("advertiser_id", "user_id", "responses", "last_response")
    )
