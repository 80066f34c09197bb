import pytest

from tests.compare import rows_of
from tests.logs import create_log_dfs, event, impression, create_impressions_df
from touchline.operators.attribution import (
    attribute,
    attribute_to_creatives,
    count_of_events,
    count_of_users,
    events_per_user,
)
from touchline.operators.exposure import (
    daily_exposure_history,
    exposure_history,
    potential_attributions,
)

pytestmark = pytest.mark.usefixtures("either_route")

# Worked example: impression timestamps keyed by (user, advertiser), and events for the same four users.
IMPRESSION_TIMES = {
    ("ann", 1): [1450501222, 1450501300, 1450501315, 1450501500],
    ("bo", 0): [1450501527, 1450501899],
    ("cy", 1): [1450503100, 1450503888],
    ("di", 0): [1450503300],
}
EVENTS = [
    event(1450501449, "click", "ann", 1),
    event(1450501499, "visit", "bo", 0),
    event(1450503185, "click", "cy", 1),
    event(1450503502, "purchase", "di", 0),
    event(1450503602, "purchase", "di", 0, event_id="again"),
]


def collect_attributions(spark, events, impressions):
    attributions_df = attribute(*create_log_dfs(spark, events, impressions))
    return rows_of(
        attributions_df.select("event_type", "impression_timestamp", "event_timestamp")
    )


def test_worked_example(spark):
    log_dfs = create_log_dfs(
        spark,
        EVENTS,
        [
            impression(time, *key)
            for key, times in IMPRESSION_TIMES.items()
            for time in times
        ],
    )
    candidates_df = potential_attributions(*log_dfs)
    assert rows_of(candidates_df.select("event_timestamp", "impression_timestamp")) == [
        (1450501449, 1450501222),
        (1450501449, 1450501300),
        (1450501449, 1450501315),
        (1450503185, 1450503100),
        (1450503502, 1450503300),
        (1450503602, 1450503300),
    ]
    expected = [
        (0, "di", "purchase", 1450503300, 1450503502),
        (1, "ann", "click", 1450501315, 1450501449),
        (1, "cy", "click", 1450503100, 1450503185),
    ]
    assert rows_of(attribute(*log_dfs)) == expected


def test_impression_is_attributed_once_per_event_type_without_fallback(spark):
    events = [
        event(30, "visit"),
        event(30, "visit", event_id="twin"),
        event(40, "visit"),
        event(50, "purchase"),
    ]
    impressions = [impression(10), impression(20), impression(20)]
    assert collect_attributions(spark, events, impressions) == [
        ("purchase", 20, 50),
        ("visit", 20, 30),
    ]


def test_impression_must_strictly_precede_event_with_unbounded_lookback(spark):
    min_ts, max_ts = -(2**31), 2**31 - 1
    assert collect_attributions(
        spark, [event(min_ts), event(max_ts)], [impression(min_ts), impression(max_ts)]
    ) == [("click", min_ts, max_ts)]


def test_repeat_click_is_not_attributed_to_newer_impression(spark):
    assert collect_attributions(
        spark, [event(10), event(70)], [impression(0), impression(60)]
    ) == [("click", 0, 10)]


def test_rows_with_null_required_fields_are_not_attributed(spark):
    events = [
        event(None, "visit"),
        event(9, None),
        event(9, user=None),
        event(9, advertiser=None),
        event(9, user="v"),
    ]
    impressions = [
        impression(1),
        impression(1, user=None),
        impression(1, advertiser=None),
        impression(None, user="v"),
    ]
    assert collect_attributions(spark, events, impressions) == []


def test_reports_count_events_and_users(spark):
    events = [event(2, "visit"), event(4, "visit"), event(2, "visit", user="U")]
    attributions_df = attribute(
        *create_log_dfs(
            spark, events, [impression(1), impression(3), impression(1, user="U")]
        )
    )
    assert rows_of(events_per_user(attributions_df)) == [
        (1, "visit", "U", 1),
        (1, "visit", "u", 2),
    ]
    assert rows_of(count_of_events(attributions_df)) == [(1, "visit", 3)]
    assert rows_of(count_of_users(attributions_df)) == [(1, "visit", 2)]


def test_timestamp_ties_resolve_to_lowest_creative_id_with_nulls_last(spark):
    impressions = [impression(1, creative=creative) for creative in (None, 7, -3)] + [
        impression(3, creative=None)
    ]
    attributions_df = attribute_to_creatives(
        *create_log_dfs(spark, [event(2, "visit"), event(4, "visit")], impressions)
    )
    assert rows_of(attributions_df.select("impression_timestamp", "creative_id")) == [
        (1, -3),
        (3, None),
    ]


def test_exposure_history_is_sorted_and_preserves_duplicates(spark):
    impressions = [
        impression(time) for time in (1450501353, None, 1450501288, 1450501353)
    ] + [impression(None, user=None)]
    assert rows_of(exposure_history(create_impressions_df(spark, impressions))) == [
        (1, None, []),
        (1, "u", [1450501288, 1450501353, 1450501353]),
    ]


def test_daily_history_reconstructs_full_exposure_history(spark):
    impressions = [
        impression(time, user)
        for time in (-1, 0, 0, 86_399, 86_400, None)
        for user in ("u", None)
    ]
    impressions_df = create_impressions_df(
        spark, [*impressions, impression(None, advertiser=None)]
    )
    reconstructed = {}
    for advertiser, user, _, total, seconds, counts in rows_of(
        daily_exposure_history(impressions_df)
    ):
        assert total == sum(counts)
        times = reconstructed.setdefault((advertiser, user), [])
        times += [
            second for second, count in zip(seconds, counts) for _ in range(count)
        ]
    assert [(*key, times) for key, times in reconstructed.items()] == rows_of(
        exposure_history(impressions_df)
    )
    assert reconstructed[1, None] == [-1, 0, 0, 86_399, 86_400]
