import pytest

from tests.compare import sort_rows, rows_of
from touchline.plans.loading import load_feed, load_with_quarantine
from touchline.sources.activity import json_remainder
from touchline.sources.feeds import parse_lines, read_feed_stream
from touchline.sources.schemas import feed_schema

# Synthetic impression lines, most deliberately malformed, as (raw line, parsed row, rejection reason).
LINES = [
    ("\ufeff5,1,2,ann", (5, 1, 2, "ann"), None),
    ('\ufeff6,1,2,"ann"', (6, 1, 2, "ann"), None),
    ("\t", (None, None, None, None), "field_count"),
    ("١٢,１２,2,ann", (None, None, 2, "ann"), "bad_number"),
    ('7,1,2,"ann",""', (7, 1, 2, "ann"), "field_count"),
    ('8,"1"', (8, 1, None, None), "field_count"),
    ("10,1,2,ann", (10, 1, 2, "ann"), None),
    ('"+11","01",,"ann,b"', (11, 1, None, "ann,b"), None),
    ("12,1,2, ann ", (12, 1, 2, " ann "), None),
    ("", None, "blank"),
    ("  ", None, "blank"),
    (
        "timestamp,advertiser_id,creative_id,user_id",
        (None, None, None, "user_id"),
        "header",
    ),
    ("13,1", (13, 1, None, None), "field_count"),
    ("14,1,2,ann" + ",extra" * 30_000, (14, 1, 2, "ann"), "field_count"),
    ("2147483648, 1,2.0,ann", (None, None, None, "ann"), "bad_number"),
    ('15,1,2,""', (15, 1, 2, None), "missing_value"),
]


@pytest.fixture
def lines(spark):
    rows = [("day.csv", line_no, line) for line_no, (line, _, _) in enumerate(LINES, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_schemas_are_looked_up_by_name():
    assert feed_schema("event").names == [
        "timestamp",
        "event_id",
        "advertiser_id",
        "user_id",
        "event_type",
    ]
    assert feed_schema("impression").names == [
        "timestamp",
        "advertiser_id",
        "creative_id",
        "user_id",
    ]
    assert all(field.nullable for field in feed_schema("event"))
    with pytest.raises(ValueError, match="unknown feed"):
        feed_schema("events")


def test_parsing_is_consistent_across_files_streams_and_dataframes(
    spark, tmp_path, lines
):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/day.csv").write_text(
        "\n".join(line for line, _, _ in LINES), encoding="utf-8"
    )
    expected = sort_rows(row for _, row, _ in LINES if row)
    assert (
        rows_of(load_feed(spark, "impression", f"{tmp_path}/feed", f"{tmp_path}/table"))
        == expected
    )
    assert rows_of(parse_lines(lines.select("line"), "impression")) == expected

    writer = read_feed_stream(
        spark, "impression", f"{tmp_path}/feed"
    ).writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/streamed", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert rows_of(spark.read.parquet(f"{tmp_path}/streamed")) == expected


def test_json_remainder_requires_integer_in_valid_json_object(spark):
    expected = {
        ' {"k": 4} ': 1,
        '{"k": -5}': -2,
        '{"k": 9223372036854775808}': 2,
        f'{{"k": -{10**60}}}': -1,
        f'{{"k": "{10**60}"}}': None,
        f'{{"k": {10**60}.0}}': None,
        '{"k": 4} junk': None,
        '{"k": 4}] junk': None,
        '{"k": 4}, {"k": 4}': None,
        "": None,
    }
    json_df = spark.createDataFrame([(text,) for text in expected], "props string")
    assert (
        dict(json_df.select("props", json_remainder("props", "k", 3)).collect())
        == expected
    )


def test_every_line_is_either_accepted_or_quarantined(spark, tmp_path, lines):
    rejected = load_with_quarantine(lines, "impression", str(tmp_path))
    assert rows_of(rejected.select("line", "reason")) == sort_rows(
        (line, reason) for line, _, reason in LINES if reason
    )
    accepted = spark.read.parquet(f"{tmp_path}/accepted/impression")
    assert accepted.schema == feed_schema("impression")
    assert rows_of(accepted) == [row for _, row, reason in LINES if not reason]
