"""Write, read and publish reports, each as a single sorted CSV file."""

from pyspark.sql import DataFrame, SparkSession

from touchline import filesystem
from touchline.operators.attribution import REPORT_KEY

_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}


def write_report(report: DataFrame, report_dir: str) -> None:
    """Write a report to a new directory as a single CSV file, sorted by advertiser and event type.

    A report has one row per advertiser and event type, so a single partition is enough for the write.
    Spark's default whitespace trimming is disabled because ``"click "`` and ``"click"`` are different event types.
    """
    (
        report.repartition(1)
        .sortWithinPartitions(*REPORT_KEY)
        .write.mode("errorifexists")
        .options(
            **_CSV_OPTIONS,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=0,
        )
        .csv(report_dir)
    )


def read_report(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Read a written or published report, parsing ``advertiser_id`` as ``id_type``."""
    schema = f"advertiser_id {id_type}, event_type string, count bigint"
    # Reports never contain a null event type, so an empty field is always the empty string.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(path)
        .fillna("", "event_type")
    )


def publish_report(spark: SparkSession, report_dir: str, target_path: str) -> None:
    """Move a completed report's part file to ``target_path``, replacing any existing file."""
    file_names = filesystem.list_directory(spark, report_dir)
    part_files = [name for name in file_names if name.startswith("part-")]
    if "_SUCCESS" not in file_names or len(part_files) != 1:
        raise RuntimeError(f"{report_dir} does not hold a finished report")
    filesystem.commit_file(spark, f"{report_dir}/{part_files[0]}", target_path)
