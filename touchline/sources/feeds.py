"""Read and validate the headerless CSV feeds.

Batch files, file streams and archived lines share one parser, so a line parses the same way from any source.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    from_csv,
    get,
    lit,
    ltrim,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import IntegerType

from touchline.functions.evaluation import pushdown_barrier
from touchline.operators.logs import REQUIRED_FIELDS
from touchline.sources.schemas import feed_schema

# Quotes are escaped by doubling, as in RFC 4180. The parser's default limit of 20,480 columns is raised
# so that a line with a very large number of extra fields still yields the declared ones.
CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"', "maxColumns": "1000000"}

# The BOM marks a file's encoding and is not data. Concatenating files can leave it at the start of any line.
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_feed(spark: SparkSession, feed: str, path: str | list[str]) -> DataFrame:
    """Read a feed's files into typed rows. Malformed lines never fail the read.

    Lines that are empty or all spaces are skipped and extra fields are dropped. Missing fields, empty fields and
    numbers that are not 32-bit integers (optional sign, ASCII digits) become null, so a header line yields a row
    with a null timestamp and advertiser. A leading byte order mark is ignored; nothing else is trimmed.
    """
    return parse_lines(spark.read.text(path).select(col("value").alias("line")), feed)


def read_feed_stream(
    spark: SparkSession, feed: str, folder: str, **options: str
) -> DataFrame:
    """Stream the files that arrive in ``folder``, parsing them as :func:`read_feed` does."""
    return parse_lines(
        spark.readStream.options(**options)
        .text(folder)
        .select(col("value").alias("line")),
        feed,
    )


def parse_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Replace the raw ``line`` column with the feed's typed fields, following the rules of :func:`read_feed`."""
    tokenized = lines.filter(~_is_blank()).withColumn("line", _split_line(feed))
    return tokenized.select(*_typed_fields(col("line"), feed), "*").drop("line")


def validate_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Parse each raw ``line`` and add its typed ``fields`` and a rejection ``reason``, which is null if valid.

    The reason is the first that applies of ``blank``, ``field_count``, ``header``, ``bad_number``
    and ``missing_value``.
    """
    schema = feed_schema(feed)
    raw_fields = col("texts")
    fields = _typed_fields(raw_fields, feed)
    unparseable = (
        field.isNull() & (get(raw_fields, index) != "")
        for index, field in enumerate(fields)
    )
    missing = (
        field.isNull()
        for name, field in zip(schema.names, fields)
        if name in REQUIRED_FIELDS
    )
    reason = (
        when(_is_blank(), "blank")
        .when(size(raw_fields) != len(schema), "field_count")
        .when(raw_fields == lit(schema.names), "header")
        .when(array_contains(array(*unparseable), True), "bad_number")
        .when(array_contains(array(*missing), True), "missing_value")
    )
    tokenized = lines.withColumn("texts", _split_line(feed))
    return tokenized.withColumns({"fields": struct(*fields), "reason": reason}).drop(
        "texts"
    )


def restore_files(lines: DataFrame, folder: str) -> str:
    """Append archived ``line`` values unchanged to ``folder`` as text files, and return its path."""
    lines.select("line").write.mode("append").text(folder)
    return folder


def _line_without_bom() -> Column:
    return ltrim("line", lit(_BYTE_ORDER_MARK))


def _is_blank() -> Column:
    return trim(_line_without_bom()) == ""


def _split_line(feed: str) -> Column:
    """Split a line into raw fields. The array's length matches the schema only if the line's field count does."""
    names = feed_schema(feed).names
    line = _line_without_bom()
    # Any text is a valid string, so the corrupt record column ``misfit`` is set only for a wrong field count.
    string_schema = ", ".join(f"`{name}` string" for name in [*names, "misfit"])
    parsed = from_csv(
        line, string_schema, {**CSV_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    )

    def to_field_array(row: Column) -> Column:
        return concat(
            array(*(row[name] for name in names)), array_compact(array(row["misfit"]))
        )

    unquoted = transform(array(parsed), to_field_array)[0]
    return pushdown_barrier(
        when(line.contains('"'), unquoted).otherwise(split(line, ",", len(names) + 1))
    )


def _typed_fields(raw_fields: Column, feed: str) -> list[Column]:
    def parse_field(text: Column, is_integer: bool) -> Column:
        return (
            when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
            if is_integer
            else when(text != "", text)
        )

    return [
        parse_field(get(raw_fields, index), field.dataType == IntegerType()).alias(
            field.name
        )
        for index, field in enumerate(feed_schema(feed))
    ]
