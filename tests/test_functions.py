import datetime

import pytest
from pyspark.sql.functions import col, lit

from touchline.functions.arrays import (
    filter_before,
    first_after,
    last_retained_from,
    deduplicate_within_gap,
)
from touchline.functions.times import (
    epoch_seconds,
    iana_zone_or_null,
    local_date,
    week_start,
    utc_date,
)


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def make_timestamp_array(values):
    return lit(list(values)).cast("array<bigint>")


def test_filter_before_is_exclusive_and_preserves_order(spark):
    timestamps = make_timestamp_array([1450501231, 1450501321, 1450501521, 1450501821])
    assert evaluate_expression(spark, filter_before(timestamps, 1450501555)) == [
        1450501231,
        1450501321,
        1450501521,
    ]
    assert evaluate_expression(
        spark, filter_before(make_timestamp_array([4, 5, 1, 4]), 5)
    ) == [4, 1, 4]


@pytest.mark.parametrize(
    "given, kept",
    [
        (
            [1450501231, 1450501251, 1450501290, 1450501321, 1450501351, 1450501370],
            [1450501231, 1450501321],
        ),
        ([], []),
        ([100, 100], [100]),
        ([100, 130, 130, 300], [100, 300]),
        ([0, 100], [0, 100]),
        ([100, 160], [100]),
        ([100, 161], [100, 161]),
        (range(-500, 500), list(range(-500, 500, 61))),
    ],
)
def test_deduplicate_within_gap_measures_from_last_retained_timestamp(
    spark, given, kept
):
    assert (
        evaluate_expression(
            spark, deduplicate_within_gap(make_timestamp_array(given), 60)
        )
        == kept
    )
    if kept:
        assert (
            evaluate_expression(
                spark,
                last_retained_from(
                    make_timestamp_array(given), make_timestamp_array(given)[0], 60
                ),
            )
            == kept[-1]
        )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 7, 8, 9])
def test_first_after_matches_linear_search(spark, size):
    values = [2 * i for i in range(size)]
    results = (
        spark.range(-1, 2 * size + 1)
        .select("id", first_after(make_timestamp_array(values), col("id")))
        .collect()
    )
    assert all(
        actual == next((value for value in values if value > threshold), None)
        for threshold, actual in results
    )


def test_dates_round_down_before_the_epoch(spark):
    assert evaluate_expression(spark, utc_date(lit(-1))) == datetime.date(1969, 12, 31)
    assert evaluate_expression(spark, week_start(utc_date(lit(0)))) == datetime.date(
        1969, 12, 29
    )


def test_local_date_follows_daylight_saving(spark):
    def get_new_york_date(day: int) -> datetime.date:
        utc_datetime = datetime.datetime(
            2025, 3, day, 4, 30, tzinfo=datetime.timezone.utc
        )
        return evaluate_expression(
            spark,
            local_date(lit(int(utc_datetime.timestamp())), lit("America/New_York")),
        )

    assert get_new_york_date(9) == datetime.date(2025, 3, 8)
    assert get_new_york_date(10) == datetime.date(2025, 3, 10)


def test_only_iana_time_zones_are_accepted(spark):
    names = [
        "Asia/Kolkata",
        "UTC",
        "PST",
        "+02:00",
        "asia/kolkata",
        "Factory",
        "UTC,Zulu",
        "",
        None,
    ]
    zones_df = spark.createDataFrame([(name,) for name in names], "name string").select(
        iana_zone_or_null("name")
    )
    assert [row[0] for row in zones_df.collect() if row[0] is not None] == [
        "Asia/Kolkata",
        "UTC",
    ]


@pytest.mark.parametrize(
    "time",
    [
        "TIMESTAMP_NTZ '1969-12-31 23:59:58.5'",
        "TIMESTAMP '1969-12-31 23:59:58.5Z'",
        "-1.5",
    ],
)
def test_epoch_seconds_round_down(spark, time):
    df = spark.sql(f"SELECT {time} AS time")
    assert df.select(epoch_seconds("time", df.schema["time"].dataType)).first()[0] == -2
