"""Adapter for generic activity logs that store impressions and events in one table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract_all,
    size,
    transform,
    when,
    xxhash64,
)

from touchline.functions.times import epoch_seconds
from touchline.operators.logs import exclude_event_type, filter_event_type
from touchline.session import materialize


def json_remainder(json_column: str, field_name: str, divisor: int) -> Column:
    """Return the signed remainder of a top-level JSON integer field of any length, divided by ``divisor``.

    The result is null for strings, fractions and malformed JSON, including documents with trailing content.
    """
    # Spark stops parsing after the first value. Wrapping it in an array with a trailing sentinel forces a full parse.
    sentinel = xxhash64(json_column)
    wrapped_json = concat(lit("["), json_column, lit(',{"_seal":'), sentinel, lit("}]"))

    def extract_field(data_type: str) -> Column:
        def extract_if_valid(values: Column) -> Column:
            return when(
                (size(values) == 2) & (get(values, 1)["_seal"] == sentinel),
                values[0][field_name],
            )

        schema = f"array<struct<`{field_name}`: {data_type}, _seal: bigint>>"
        return transform(
            array(from_json(wrapped_json, schema, {"allowSingleQuotes": "false"})),
            extract_if_valid,
        )[0]

    def compute_string_remainder(text: Column) -> Column:
        digits = regexp_extract_all(text, lit("[0-9]"), 0).cast("array<bigint>")
        remainder = aggregate(
            digits, lit(0).cast("long"), lambda acc, digit: (acc * 10 + digit) % divisor
        )
        return when(text.rlike("^[0-9]+$"), remainder).when(
            text.rlike("^-[0-9]+$"), -remainder
        )

    may_exceed_64_bits = (
        col(json_column).rlike("[0-9]{19}") & extract_field("double").isNotNull()
    )
    return coalesce(
        extract_field("bigint") % divisor,
        when(may_exceed_64_bits, compute_string_remainder(extract_field("string"))),
    )


def split_activity_log(
    activity: DataFrame,
    advertiser_expr: Column,
    time_column: str = "ts",
    impression_type: str = "view",
) -> tuple[DataFrame, DataFrame]:
    """Split a log with ``event_id``, ``user_id``, ``event_type`` and a time column into events and impressions.

    The normalized rows are materialized so that ``advertiser_expr`` is evaluated once rather than on every read.
    """
    normalized = activity.select(
        epoch_seconds(time_column, activity.schema[time_column].dataType).alias(
            "timestamp"
        ),
        col("event_id").cast("string"),
        advertiser_expr.alias("advertiser_id"),
        col("user_id").cast("string"),
        "event_type",
    )
    rows = materialize(normalized)
    impressions = filter_event_type(rows, impression_type).select(
        "timestamp", "advertiser_id", "user_id"
    )
    return exclude_event_type(rows, impression_type), impressions
