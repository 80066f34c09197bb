"""Replay historical data through a streaming job to backfill its tables before it goes live.

The backlog is processed in bounded micro-batches rather than all at once, so the job can stop
after any batch and resume from its checkpoint.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from touchline.session import run_concurrently
from touchline.sources.feeds import restore_files, read_feed_stream
from touchline.sources.tables import is_streamable, read_table, read_table_stream
from touchline.streaming.live import LiveTable

# Maximum number of files (per log) or delivery days in one micro-batch.
FILES_PER_BATCH = 1000
DAYS_PER_BATCH = 14

# A backlog that is within those limits is still divided into this many batches, if it has enough files or days.
MIN_BATCHES = 3


def _batch_size(backlog_size: int, max_size: int) -> int:
    return min(max(-(-backlog_size // MIN_BATCHES), 1), max_size)


def delivery_batch_filters(
    logs: Sequence[DataFrame], days_per_batch: int = DAYS_PER_BATCH
) -> list[Column]:
    """Return filters that split the logs into batches of consecutive delivery days, earliest first."""
    days_df = reduce(
        DataFrame.union, (log.select("delivery_day") for log in logs)
    ).distinct()
    days = sorted(day for (day,) in days_df.collect())
    size = _batch_size(len(days), days_per_batch)
    return [
        col("delivery_day").isin(days[start : start + size])
        for start in range(0, len(days), size)
    ]


def deliver_logs(job: LiveTable, *logs: DataFrame) -> None:
    """Append each log to its stream's input directory and run the job until it has caught up."""

    def stage_stream(index: int) -> DataFrame:
        input_dir = f"{job.folder}/inbox/{index}"
        logs[index].write.mode("append").parquet(input_dir)
        return job.spark.readStream.schema(logs[index].schema).parquet(input_dir)

    job.catch_up(*run_concurrently(job.spark, stage_stream, range(len(logs))))


def replay_tables(job: LiveTable, data_dir: str, *names: str) -> DataFrame:
    """Replay the named tables in ``data_dir`` through a new job and return its result.

    If every table is a directory, they are streamed in place with a file limit per trigger. A single file
    cannot be split across triggers, so otherwise rows are copied to input directories in batches of delivery days.
    """
    spark = job.spark
    logs = [read_table(spark, data_dir, name) for name in names]
    if all(is_streamable(spark, data_dir, name) for name in names):
        sizes = (
            str(_batch_size(len(log.inputFiles()), FILES_PER_BATCH)) for log in logs
        )
        job.catch_up(
            *(
                read_table_stream(spark, data_dir, name, maxFilesPerTrigger=size)
                for name, size in zip(names, sizes)
            )
        )
    else:
        for batch_filter in delivery_batch_filters(logs):
            deliver_logs(job, *(log.filter(batch_filter) for log in logs))
    return job.result.read()


def replay_lines(job: LiveTable, feed: str, lines: DataFrame) -> DataFrame:
    """Replay archived lines through a new job as batches of CSV files and return its result."""
    for batch_filter in delivery_batch_filters([lines]):
        input_dir = restore_files(
            lines.filter(batch_filter), f"{job.folder}/inbox/{feed}"
        )
        job.catch_up(read_feed_stream(job.spark, feed, input_dir))
    return job.result.read()
