"""Erase users from the stored logs and attributions, and regenerate the reports.

A *store* is a data directory with both logs, the attributions and both reports. Parquet files are immutable,
so an erasure writes a new version of the store in which no file contains the erased users' data.
Attribution is independent per user, so the remaining attributions do not need to be recomputed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from touchline.operators.attribution import (
    REPORT_KEY,
    attribute,
    count_events_and_users,
)
from touchline.operators.skew import fits_broadcast, skew_aware_join
from touchline.plans.reporting import REPORTS
from touchline.session import materialize, run_concurrently, stores_only_its_result
from touchline.sinks.reports import write_report
from touchline.sources.tables import EVENT_LOG, IMPRESSION_LOG, read_table, write_tables

ATTRIBUTIONS = "attributions"

_TABLES = {
    "events": EVENT_LOG,
    "impressions": IMPRESSION_LOG,
    "attributions": ATTRIBUTIONS,
}


def create_store(events: DataFrame, impressions: DataFrame, store_dir: str) -> None:
    """Write both logs, their attributions and both reports to the new directory ``store_dir``."""
    write_tables(
        store_dir,
        {
            EVENT_LOG: events,
            IMPRESSION_LOG: impressions,
            ATTRIBUTIONS: attribute(events, impressions),
        },
    )
    _write_store_reports(
        count_events_and_users(
            read_table(events.sparkSession, store_dir, ATTRIBUTIONS)
        ),
        store_dir,
    )


@stores_only_its_result
def erase_users(requests: DataFrame, source_dir: str, target_dir: str) -> DataFrame:
    """Copy the store at ``source_dir`` to the new ``target_dir``, excluding every ``user_id`` in ``requests``.

    Returns row and distinct user counts before and after erasure, per table, advertiser and event type. Null,
    duplicate and unknown requests have no effect. The erasure is complete only once the owner deletes
    ``source_dir``; the library never deletes its inputs.
    """
    spark = requests.sparkSession
    erased_users = materialize(
        requests.select("user_id", lit(True).alias("is_erased")).dropna().distinct()
    )
    can_broadcast = fits_broadcast(spark, erased_users.count())

    def join_erased_users(df: DataFrame, how: str) -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(erased_users), "user_id", how)
        return skew_aware_join(df, erased_users, ["user_id"], how)

    tables = {name: read_table(spark, source_dir, name) for name in _TABLES.values()}
    write_tables(
        target_dir,
        {
            name: join_erased_users(df, "anti").select(*df.columns)
            for name, df in tables.items()
        },
    )

    flagged_dfs = (
        join_erased_users(tables[name], "left").withColumn("store", lit(label))
        for label, name in _TABLES.items()
    )
    audit = materialize(
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flagged_dfs
        )
        .groupBy(
            "store", *REPORT_KEY, "user_id", col("is_erased").isNull().alias("stays")
        )
        .count()
        .groupBy("store", *REPORT_KEY)
        .agg(
            expr("sum(count) AS rows_before"),
            expr("sum(IF(stays, count, 0)) AS rows_after"),
            expr("count(user_id) AS users_before"),
            expr("count(user_id) FILTER (WHERE stays) AS users_after"),
        )
    )
    metrics = audit.filter("store = 'attributions' AND rows_after > 0")
    _write_store_reports(
        metrics.withColumnsRenamed({"rows_after": "events", "users_after": "users"}),
        target_dir,
    )
    return audit


def _write_store_reports(metrics: DataFrame, store_dir: str) -> None:
    def write(name: str) -> None:
        write_report(
            metrics.select(*REPORT_KEY, col(REPORTS[name]).alias("count")),
            f"{store_dir}/{name}",
        )

    run_concurrently(metrics.sparkSession, write, REPORTS)
