"""Load raw CSV feeds into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.sources.feeds import validate_lines, read_feed
from touchline.sources.schemas import feed_schema


def load_feed(
    spark: SparkSession, feed: str, source_path: str, table_path: str
) -> DataFrame:
    """Load every line of a feed, including malformed ones, into a new Parquet table at ``table_path``."""
    read_feed(spark, feed, source_path).write.parquet(table_path)
    return spark.read.schema(feed_schema(feed)).parquet(table_path)


def load_with_quarantine(lines: DataFrame, feed: str, output_dir: str) -> DataFrame:
    """Write valid lines as typed rows, quarantine invalid lines with a reason, and return the quarantined rows.

    ``lines`` has ``file_name``, ``line_no`` and ``line``. Creates ``accepted/<feed>`` and ``quarantine/<feed>``
    under ``output_dir``. Raises ``RuntimeError`` if their combined row count differs from the input count.
    """
    spark = lines.sparkSession

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}/{feed}")
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}/{feed}")

    validated = validate_lines(lines, feed).withColumn("feed", lit(feed))
    accepted = write_and_reload(
        validated.filter("reason IS NULL").select("fields.*"), "accepted"
    )
    rejected = write_and_reload(
        validated.filter("reason IS NOT NULL").select(
            "feed", "file_name", "line_no", "line", "reason"
        ),
        "quarantine",
    )
    input_count = lines.count()
    output_count = accepted.select().union(rejected.select()).count()
    if output_count != input_count:
        raise RuntimeError(
            f"{input_count} {feed} lines were read but {output_count} were stored"
        )
    return rejected
