"""Command-line interface. All arguments are validated before the Spark session starts."""

import argparse
import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.catalog import QUERIES
from touchline.functions.times import utc_midnight_seconds
from touchline.operators.dedupe import DEDUPE_WINDOW_SECONDS
from touchline.plans.backfill import backfill, daily_report_table
from touchline.plans.erasure import create_store, erase_users
from touchline.plans.impression_history import (
    create_history,
    history_table,
    merge_deliveries,
)
from touchline.plans.loading import load_feed, load_with_quarantine
from touchline.plans.reporting import ReportJob, publish_reports, write_reports
from touchline.plans.retargeting import export_audience, read_audience
from touchline.plans.retention import expire_logs
from touchline.plans.upsert import apply_deliveries, attribution_table
from touchline.sources.feeds import read_feed_stream
from touchline.sources.schemas import EVENT, FEEDS, IMPRESSION
from touchline.sources.tables import (
    EVENT_LOG,
    IMPRESSION_LOG,
    read_advertisers,
    read_creatives,
    read_impressions,
    read_lines,
    read_logs,
    read_table,
    read_table_stream,
)
from touchline.streaming.attribution import LiveAttributions, LiveReports
from touchline.streaming.clicks import ClickBursts, DedupedClicks, UnmatchedClicks
from touchline.streaming.live import LiveTable
from touchline.streaming.loading import EventLoader
from touchline.streaming.replay import FILES_PER_BATCH
from touchline.streaming.sessions import UserSessions
from touchline.streaming.spend import HourlySpend

_BOTH_LOGS = (EVENT_LOG, IMPRESSION_LOG)

# Maps each streaming job name to its class and source log tables.
STREAMS = {
    "attributions": (LiveAttributions, _BOTH_LOGS),
    "reports": (LiveReports, _BOTH_LOGS),
    "unmatched-clicks": (UnmatchedClicks, _BOTH_LOGS),
    "sessions": (UserSessions, _BOTH_LOGS),
    "kept-clicks": (DedupedClicks, (EVENT_LOG,)),
    "click-bursts": (ClickBursts, (EVENT_LOG,)),
    "hourly-spend": (HourlySpend, (IMPRESSION_LOG,)),
}


def _build_report_job(args: argparse.Namespace) -> ReportJob:
    return ReportJob(
        args.events, args.impressions, args.output, args.partitions, args.repeat_range
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write both reports from CSV files into new folders."""
    print(*write_reports(spark, _build_report_job(args)).values(), sep="\n")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build both reports from CSV files and publish them as named files, overwriting previous versions."""
    print(*publish_reports(spark, _build_report_job(args)).values(), sep="\n")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a feed's CSV files into a new typed table."""
    print(load_feed(spark, args.feed, args.input, args.table).count(), "rows loaded")


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a feed's archived lines into a typed table and quarantine invalid lines."""
    rejected_df = load_with_quarantine(
        read_lines(spark, args.data, args.feed), args.feed, args.output
    )
    print(rejected_df.count(), "lines quarantined")


def _merge_impressions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge newly delivered impression lines into the impression history."""
    history = history_table(spark, args.table)
    create_history(history, read_impressions(spark, args.data))
    print(
        merge_deliveries(history, read_lines(spark, args.data, IMPRESSION)).count(),
        "impressions merged",
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert changes from new deliveries into the attribution table."""
    changes_df = apply_deliveries(
        attribution_table(spark, args.table), *read_logs(spark, args.data), args.since
    )
    print(changes_df.count(), "rows changed")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill or recompute a date range of the daily report table."""
    table = daily_report_table(spark, args.table)
    advertisers_df = read_advertisers(spark, args.data)
    days = backfill(
        table,
        *read_logs(spark, args.data),
        advertisers_df,
        args.first_day,
        args.last_day,
        args.resume,
    )
    print(len(days), "days written")


def _export_audience(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the retargeting audience, partitioned by advertiser."""
    export_audience(*read_logs(spark, args.data), args.table)
    print(read_audience(spark, args.table).count(), "rows exported")


def _store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write both logs, their attributions and both reports into a new store."""
    create_store(*read_logs(spark, args.data), args.output)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a new version of a store, excluding users who requested erasure."""
    audit_df = erase_users(
        read_table(spark, args.data, "erasure_requests"), args.store, args.output
    )
    erased_count = audit_df.selectExpr(
        "coalesce(sum(rows_before - rows_after), 0)"
    ).first()[0]
    print(
        erased_count,
        f"rows left out of {args.output}; remove {args.store} to complete the erasure",
    )


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write logs from the retention cutoff onward, plus state summarizing expired rows, to a new folder."""
    print(
        expire_logs(
            spark, args.data, args.output, utc_midnight_seconds(args.before)
        ).count(),
        "rows of state carried over",
    )


def _run_streaming_job(
    job: LiveTable, streams: Sequence[DataFrame], trigger_interval: str | None
) -> None:
    job.start(*streams, interval=trigger_interval).awaitTermination()
    print(job.result.read().count(), "rows in", job.result.path)


def _get_rate_limit_options(args: argparse.Namespace) -> dict[str, str]:
    return {"maxFilesPerTrigger": str(args.files_per_batch)}


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a live table as Parquet files are added to the logs."""
    job_class, source_tables = STREAMS[args.job]
    lookup_dfs = [read_creatives(spark, args.data)] if job_class is HourlySpend else []
    streams = [
        read_table_stream(spark, args.data, name, **_get_rate_limit_options(args))
        for name in source_tables
    ]
    _run_streaming_job(
        job_class(spark, args.folder, *lookup_dfs), streams, args.interval
    )


def _stream_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest event CSV files as they arrive and deduplicate the rows."""
    events_df = read_feed_stream(
        spark, EVENT, args.events, **_get_rate_limit_options(args)
    )
    _run_streaming_job(EventLoader(spark, args.folder), [events_df], args.interval)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a data folder."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


_PATH_ARG_HELP = {
    "events": "file or folder of event CSV files",
    "impressions": "file or folder of impression CSV files",
    "input": "file or folder of CSV files",
    "output": "folder for the results",
    "data": "folder of the loaded tables",
    "store": "folder written by the store or the erase command",
    "table": "folder of the stored table",
    "folder": "folder for the job's tables and progress",
}


def _parse_path(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("must not be empty")
    return text


def _make_min_int_parser(minimum: int) -> Callable[[str], int]:
    def integer(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return integer


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Conversion attribution on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    date_kwargs = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}",
                required=True,
                type=_parse_path,
                help=_PATH_ARG_HELP[path_arg],
            )
        return subparser

    for name, handler in (("report", _report), ("publish", _publish)):
        report_parser = add_command(name, handler, "events", "impressions", "output")
        report_parser.add_argument(
            "--partitions", type=_make_min_int_parser(1), help="shuffle partitions"
        )
        report_parser.add_argument(
            "--repeat-range",
            type=_make_min_int_parser(0),
            default=DEDUPE_WINDOW_SECONDS,
            help="seconds in which clicks repeat",
        )

    add_command("load", _load, "input", "table").add_argument("feed", choices=FEEDS)
    add_command("validate", _validate, "data", "output").add_argument(
        "feed", choices=FEEDS
    )
    add_command("merge-impressions", _merge_impressions, "data", "table")
    add_command("export-audience", _export_audience, "data", "table")
    add_command("store", _store, "data", "output")
    add_command("erase", _erase, "data", "store", "output")
    add_command("expire", _expire, "data", "output").add_argument(
        "--before", required=True, help="first day kept", **date_kwargs
    )

    upsert_parser = add_command("upsert", _upsert, "data", "table")
    upsert_parser.add_argument(
        "--since",
        required=True,
        help="first delivery day that the table lacks",
        **date_kwargs,
    )

    backfill_parser = add_command("backfill", _backfill, "data", "table")
    backfill_parser.add_argument("--first-day", **date_kwargs)
    backfill_parser.add_argument("--last-day", **date_kwargs)
    backfill_parser.add_argument(
        "--resume", action="store_true", help="skip the days that are stored already"
    )

    stream_parser = add_command("stream", _stream, "data", "folder")
    stream_parser.add_argument("job", choices=STREAMS)
    for job_parser in (
        stream_parser,
        add_command("stream-load", _stream_load, "events", "folder"),
    ):
        job_parser.add_argument(
            "--interval",
            help='such as "5 minutes"; without it the job ends when it has caught up',
        )
        job_parser.add_argument(
            "--files-per-batch",
            type=_make_min_int_parser(1),
            default=FILES_PER_BATCH,
            help="most files per log in a micro-batch",
        )

    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it some rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if (
        args.run is _backfill
        and args.first_day
        and args.last_day
        and args.first_day > args.last_day
    ):
        parser.error("--first-day must not be after --last-day")
    builder = SparkSession.builder.appName(f"touchline {args.command}").config(
        "spark.ui.enabled", "false"
    )
    args.run(builder.getOrCreate(), args)
