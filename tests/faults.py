"""Fault injection helpers for testing job recovery."""

import itertools
from contextlib import AbstractContextManager
from unittest import mock

from pyspark.sql import SparkSession

from touchline import filesystem


def inject_commit_failure(after: int = 0, of_table: str = "") -> AbstractContextManager:
    """Allow ``after`` commits to succeed, then fail each later one when its data is written but not yet visible."""
    create_marker = filesystem.create_marker
    commit_counter = itertools.count()

    def create_marker_or_fail(spark, path, text):
        if (
            path.startswith(of_table and f"{of_table}/commits")
            and next(commit_counter) >= after
        ):
            raise InterruptedError("stopped by the test")
        create_marker(spark, path, text)

    return mock.patch.object(filesystem, "create_marker", create_marker_or_fail)


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Simulate lost shuffle data by unregistering all map outputs of the only executor."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
