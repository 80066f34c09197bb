import random

import pytest

from tests.compare import sort_rows, rows_of
from tests.logs import event, create_events_df
from touchline.operators.dedupe import (
    clean_events,
    dedupe_clicks,
    dedupe_clicks_by_user,
    dedupe_within_window,
)

pytestmark = pytest.mark.usefixtures("either_route")


def deduplicate_sequentially(rows, range_seconds):
    last_retained, retained_rows = {}, []
    for key, timestamp in sorted(rows, key=lambda row: row[1]):
        if key not in last_retained or timestamp > last_retained[key] + range_seconds:
            last_retained[key] = timestamp
            retained_rows.append((key, timestamp))
    return sort_rows(retained_rows)


@pytest.mark.parametrize("range_seconds", [0, 1, 60, 3600])
def test_dedupe_across_time_buckets_matches_sequential_reference(spark, range_seconds):
    rng = random.Random(range_seconds)
    base_gap = max(range_seconds, 10)
    rows = []
    for key, max_gap in [
        (None, base_gap // 4),
        (1, base_gap),
        (2, 2 * base_gap),
        (3, 90 * base_gap),
    ]:
        timestamp = -200 * base_gap
        for _ in range(3000):
            timestamp += rng.randint(0, max_gap)
            rows.append((key, timestamp))
    deduped_df = dedupe_within_window(
        spark.createDataFrame(rows, "key int, timestamp long"), ["key"], range_seconds
    )
    assert rows_of(deduped_df) == deduplicate_sequentially(rows, range_seconds)


def test_only_clicks_with_matching_ids_are_deduplicated(spark):
    clicks = [
        event(1450501449),
        event(1450501479),
        event(1450501480, event_id="other"),
        event(1450501499, advertiser=0),
        event(1450501500, user="v"),
        event(None),
    ]
    deduped_df = dedupe_clicks(create_events_df(spark, clicks)).select("timestamp")
    assert rows_of(deduped_df) == [
        (1450501449,),
        (1450501480,),
        (1450501499,),
        (1450501500,),
    ]


def test_timestamps_at_int32_limits_do_not_overflow(spark):
    clicks_df = create_events_df(
        spark, [event(-(2**31)), event(2**31 - 2), event(2**31 - 1)]
    )
    assert rows_of(dedupe_clicks(clicks_df).select("timestamp")) == [
        (-(2**31),),
        (2**31 - 2,),
    ]


def test_clean_events_preserves_non_click_types_and_is_idempotent(spark):
    event_types = ["click", "click", "Click", "Click", "visit", "visit", None]
    cleaned_df = clean_events(
        create_events_df(
            spark,
            [
                *(event(5, event_type) for event_type in event_types),
                event(None, "visit"),
            ],
        )
    )
    expected = [
        (None, "visit"),
        (5, "Click"),
        (5, "Click"),
        (5, "click"),
        (5, "visit"),
        (5, "visit"),
    ]
    assert rows_of(cleaned_df.select("timestamp", "event_type")) == expected
    assert rows_of(clean_events(cleaned_df)) == rows_of(cleaned_df)


def test_retained_click_counts_include_duplicates(spark):
    clicks = [
        event(timestamp, event_id=f"e{i}")
        for i, timestamp in enumerate([3590, 3590, 3630, 3650, 3651])
    ]
    deduped_df = dedupe_clicks_by_user(create_events_df(spark, clicks))
    assert rows_of(deduped_df) == [(1, "u", 3590, 4, 3650), (1, "u", 3651, 1, 3651)]
