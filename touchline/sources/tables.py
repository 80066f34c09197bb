"""Read and write the tables in a data directory, each stored as ``<name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from touchline import filesystem
from touchline.session import run_concurrently

EVENT_LOG = "ad_events"
IMPRESSION_LOG = "ad_impressions"

# Explicit schemas avoid a schema inference job on each read. Spark widens narrower integer types in the files.
_LINES_SCHEMA = "file_name string, line_no bigint, line string, delivery_day date"
TABLE_SCHEMAS = {
    EVENT_LOG: (
        "timestamp bigint, event_id string, advertiser_id bigint, user_id string, event_type string, delivery_day date"
    ),
    IMPRESSION_LOG: "timestamp bigint, advertiser_id bigint, creative_id bigint, user_id string, delivery_day date",
    "event_lines": _LINES_SCHEMA,
    "impression_lines": _LINES_SCHEMA,
    "user_links": "timestamp bigint, user_id string, linked_user_id string",
    "advertisers": (
        "advertiser_id bigint, advertiser_name string, time_zone string, "
        "click_window_days bigint, view_window_days bigint, frequency_cap bigint"
    ),
    "creatives": "creative_id bigint, advertiser_id bigint, campaign_id bigint, channel string, cpm_cents bigint",
    "ad_orders": "order_id bigint, timestamp bigint, advertiser_id bigint, user_id string, value_cents bigint",
    "erasure_requests": "user_id string, request_day date",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def write_tables(data_dir: str, tables: Mapping[str, DataFrame]) -> None:
    """Write tables to a data directory. Fails if any of them already exists."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        lambda name: tables[name].write.parquet(f"{data_dir}/{name}.parquet"),
        tables,
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log: the event feed's fields plus ``delivery_day``."""
    return read_table(spark, data_dir, EVENT_LOG)


def read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the impression log: the impression feed's fields plus ``delivery_day``."""
    return read_table(spark, data_dir, IMPRESSION_LOG)


def read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the event log and the impression log."""
    return read_events(spark, data_dir), read_impressions(spark, data_dir)


def read_lines(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the archive of a feed's delivered files, with one row per raw line."""
    return read_table(spark, data_dir, f"{feed}_lines")


def read_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the advertiser dimension table: name, time zone, lookback windows and frequency cap."""
    return read_table(spark, data_dir, "advertisers")


def read_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the creative dimension table: advertiser, campaign, channel and CPM."""
    return read_table(spark, data_dir, "creatives")


def is_streamable(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table is a directory that can receive new files, rather than a single file."""
    return filesystem.is_directory(spark, f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream the existing and new files in a table directory, passing ``options`` to the file source."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(f"{data_dir}/{name}.parquet")
    )
