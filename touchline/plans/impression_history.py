"""Maintain a deduplicated impression history that handles redelivered and late-arriving data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    when,
)

from touchline.functions.times import week_start, utc_date
from touchline.operators.incremental import INSERT, UPDATE, join_filter
from touchline.operators.logs import is_complete
from touchline.session import materialize, stores_only_its_result
from touchline.sinks.table import StoredTable
from touchline.sources.feeds import parse_lines
from touchline.sources.schemas import IMPRESSION

IMPRESSION_KEY = ("timestamp", "advertiser_id", "creative_id", "user_id")

# Each file's merged lines are tracked in a bitmap, with 64 line numbers per word.
_BITMAP_WORD_KEY = ["file_name", "word"]
_MERGED_LINES_SCHEMA = "file_name string, word bigint, merged bigint"


def history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the history table at ``path``, partitioned by impression week."""
    schema = (
        "timestamp bigint, advertiser_id bigint, creative_id bigint, user_id string, "
        "first_delivery date, last_delivery date, copies bigint, week date"
    )
    return StoredTable(spark, path, schema, key=IMPRESSION_KEY, partition_by="week")


def _as_history_rows(log: DataFrame, copies: Column | int = 1) -> DataFrame:
    return log.filter(is_complete(log)).select(
        *(
            col(name).cast("long")
            for name in ("timestamp", "advertiser_id", "creative_id")
        ),
        "user_id",
        col("delivery_day").alias("first_delivery"),
        col("delivery_day").alias("last_delivery"),
        lit(copies).alias("copies"),
    )


def _merge_history_rows(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return (
        df.groupBy(*IMPRESSION_KEY)
        .agg(
            *extra_aggs,
            F.min("first_delivery").alias("first_delivery"),
            F.max("last_delivery").alias("last_delivery"),
            F.sum("copies").alias("copies"),
        )
        .withColumn("week", week_start(utc_date("timestamp")))
    )


def create_history(history: StoredTable, impressions: DataFrame) -> None:
    """Initialize the history from a loaded impression log. An existing history is left unchanged."""
    history.replace(_merge_history_rows(_as_history_rows(impressions)), version=0)


@stores_only_its_result
def merge_deliveries(history: StoredTable, lines: DataFrame) -> DataFrame:
    """Upsert delivered lines (``file_name``, ``line_no``, ``line``, ``delivery_day``) into the history.

    Returns the merged history row for each impression in ``lines``. Its ``action`` is ``insert`` if only these
    lines delivered it, otherwise ``update``. Each line is marked as merged in the same commit as its row, so partial
    or redelivered files are never double-counted. Reads only the affected week partitions and writes only changes.
    """
    line_mask = expr("shiftleft(1L, CAST(line_no & 63 AS INT))")
    lines = lines.withColumn("word", shiftright(col("line_no").cast("long"), 6))
    bitmap = history.read_attachment("lines", _MERGED_LINES_SCHEMA).join(
        lines.select("file_name").distinct(), "file_name"
    )
    bitmap = bitmap.groupBy(*_BITMAP_WORD_KEY).agg(bit_or("merged").alias("merged"))
    was_merged = coalesce(col("merged").bitwiseAND(line_mask) != 0, lit(False))
    lines = lines.join(bitmap, _BITMAP_WORD_KEY, "left").withColumn(
        "is_new", ~was_merged
    )

    parsed = _as_history_rows(
        parse_lines(lines, IMPRESSION), copies=col("is_new").cast("long")
    )
    incoming = materialize(
        _merge_history_rows(parsed, count("*").alias("lines")).withColumn(
            "changes", col("copies") > 0
        )
    )
    weeks = [week for (week,) in incoming.select("week").distinct().collect()]
    existing = history.read(
        lambda df: join_filter(incoming, IMPRESSION_KEY)(
            df.filter(col("week").isin(weeks))
        )
    )
    action = (
        when(F.sum("copies") > F.sum("lines"), UPDATE).otherwise(INSERT).alias("action")
    )
    combined = incoming.unionByName(existing, allowMissingColumns=True)
    result = materialize(
        _merge_history_rows(combined, action, bool_or("changes").alias("changes"))
    )

    new_lines = materialize(
        lines.filter("is_new")
        .groupBy(*_BITMAP_WORD_KEY)
        .agg(bit_or(line_mask).alias("merged"))
    )
    if not new_lines.isEmpty():
        history.write(result.filter("changes"), lines=new_lines)
    return result.drop("week", "changes")
