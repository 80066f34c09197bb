"""Helpers for building small event and impression logs. All IDs in the tests are synthetic."""

import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.hostile_data import COLUMNS, FIRST_DAY


def date_at_offset(days: int) -> datetime.date:
    return FIRST_DAY + datetime.timedelta(days)


def event(
    time, event_type="click", user="u", advertiser=1, event_id="e", delivered=0
) -> tuple:
    return time, event_id, advertiser, user, event_type, date_at_offset(delivered)


def impression(time, user="u", advertiser=1, creative=1, delivered=0) -> tuple:
    return time, advertiser, creative, user, date_at_offset(delivered)


def create_table_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    columns = COLUMNS[table_name]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
    )


def create_events_df(spark: SparkSession, rows) -> DataFrame:
    return create_table_df(spark, "ad_events", rows)


def create_impressions_df(spark: SparkSession, rows) -> DataFrame:
    return create_table_df(spark, "ad_impressions", rows)


def create_log_dfs(
    spark: SparkSession, events, impressions
) -> tuple[DataFrame, DataFrame]:
    return create_events_df(spark, events), create_impressions_df(spark, impressions)
