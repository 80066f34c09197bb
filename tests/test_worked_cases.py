"""Test each report against hand-computed results on small synthetic inputs covering boundary conditions and ties."""

import datetime
from typing import NamedTuple

import pytest

from tests.background import run_checks_in_background
from tests.compare import assert_same_rows, rows_of
from tests.hostile_data import DAY, HOUR, START, write_tables
from tests.logs import date_at_offset, event, impression
from touchline.catalog import QUERIES

WEEK = 7 * DAY
FIRST_OF_APRIL = START + 29 * DAY
EPOCH = datetime.datetime(1970, 1, 1)


class Case(NamedTuple):
    expected: list[tuple]
    tables: dict[str, list[tuple]]


def make_case(expected, events=(), shown=(), **tables) -> Case:
    return Case(expected, {"ad_events": events, "ad_impressions": shown, **tables})


def visit(time, user="u", **fields) -> tuple:
    return event(time, "visit", user, **fields)


def purchase(time, user="u", **fields) -> tuple:
    return event(time, "purchase", user, **fields)


def make_advertiser(
    advertiser_id, timezone=None, click_days=None, view_days=None, cap=None
) -> tuple:
    return advertiser_id, f"Brand {advertiser_id}", timezone, click_days, view_days, cap


def make_activity(epoch_seconds, event_type, props) -> tuple:
    return 1, EPOCH + datetime.timedelta(seconds=epoch_seconds), 7, event_type, props


CHANNELS = [(1, 1, 10, "display", 2000), (2, 1, 10, "video", None)]

CASES = {
    "event_impression_join": make_case(
        [
            (None, "e", 1, "u", "visit", 3, 0),
            *[(20, "e", 1, "u", "visit", 3, 2)] * 2,
            (5, "e", 1, "v", "click", 0, 0),
        ],
        events=[
            visit(None),
            visit(20),
            visit(20),
            event(5, user="v"),
            event(65, user="v"),
            visit(9, "unexposed"),
        ],
        shown=[
            impression(10),
            impression(10),
            impression(20),
            impression(None),
            impression(None, "v"),
        ],
    ),
    "daily_exposure_history": make_case(
        [
            (1, "u", date_at_offset(0), 3, [START, START + DAY - 1], [2, 1]),
            (1, "u", date_at_offset(1), 1, [START + DAY], [1]),
            (1, None, None, 0, [], []),
        ],
        shown=[
            *(impression(START + offset) for offset in (0, 0, DAY - 1, DAY)),
            impression(None, None),
        ],
    ),
    "activity_log_attribution": Case(
        [(-1, "click", 1, 1), (2, "click", 1, 1)],
        {
            "events": [
                make_activity(-0.5, "view", '{"k": -4}'),
                make_activity(0.1, "click", '{"k": -1}'),
                make_activity(5.1, "view", '{"k": 1}'),
                make_activity(5.9, "click", '{"k": 4}'),
                make_activity(99, "click", '{"k": 4} junk'),
                make_activity(1, "view", '{"k": 2}'),
                make_activity(2, "click", '{"k": 9223372036854775808}'),
            ]
        },
    ),
    "attribution_outcomes": make_case(
        [
            (1, "click", "incomplete", 1),
            (1, "click", "repeated_click", 2),
            (1, "click", "never_exposed", 1),
            (1, "click", "no_earlier_impression", 1),
            (1, "click", "attributed", 1),
            (1, "click", "already_claimed", 1),
        ],
        events=[
            event(None),
            event(10),
            event(10),
            event(70),
            event(71),
            event(132),
            event(5, user="v"),
        ],
        shown=[impression(10), impression(None, "v")],
    ),
    "lookback_sensitivity": make_case(
        [
            (1, "visit", HOUR, 1, 1, 0.25),
            (1, "visit", DAY, 2, 1, 0.5),
            (1, "visit", WEEK, 2, 1, 0.5),
            (1, "visit", 30 * DAY, 3, 2, 0.75),
        ],
        events=[
            visit(HOUR),
            visit(DAY + HOUR + 1),
            visit(30 * DAY, "v"),
            visit(30 * DAY + 1, "w"),
        ],
        shown=[impression(0), impression(DAY), impression(0, "v"), impression(0, "w")],
    ),
    "dedupe_range_sensitivity": make_case(
        [
            (1, 0, 5, 4, 3),
            (1, 10, 5, 3, 3),
            (1, 60, 5, 2, 2),
            (1, 300, 5, 2, 2),
            (1, 3600, 5, 1, 1),
        ],
        events=[event(1), event(1), event(11), event(61), event(302)],
        shown=[impression(0), impression(11), impression(61)],
    ),
    "reports_as_delivered": make_case(
        [(date_at_offset(6), 1, "visit", 1, 1), (date_at_offset(13), 1, "visit", 2, 1)],
        events=[visit(20, delivered=6), visit(40), visit(60, delivered=14)],
        shown=[
            impression(10),
            impression(30, delivered=7),
            impression(50, delivered=13),
        ],
    ),
    "attribution_rollup": make_case(
        [
            (advertiser_id, event_type, week, event_count, 1)
            for advertiser_id in (1, None)
            for event_type in ("visit", None)
            for week, event_count in [
                (date_at_offset(0), 1),
                (date_at_offset(7), 1),
                (None, 2),
            ]
        ],
        events=[visit(START + WEEK - 1), visit(START + WEEK)],
        shown=[impression(START), impression(START + WEEK - 1)],
    ),
    "creative_performance": make_case(
        [
            (1, 7, 1, 0, 0, 1, 0.0, 1),
            (1, 3, 2, 1, 1, 0, 0.5, 2),
            (1, 5, 1, 0, 0, 0, 0.0, 3),
            (1, None, 1, 0, 0, 0, 0.0, 4),
        ],
        events=[event(2), visit(2), purchase(4)],
        shown=[
            impression(time, creative=creative)
            for time, creative in [(1, 3), (1, 3), (1, 5), (1, None), (3, 7), (9, 3)]
        ],
    ),
    "campaign_cost_per_purchase": make_case(
        [(1, 10, "Brand 1", 3, 1, 4.0, 4.0), (1, None, "Brand 1", 1, 0, 0.0, None)],
        events=[purchase(3), purchase(4)],
        shown=[
            impression(1),
            impression(1),
            impression(2),
            impression(2, creative=2),
            impression(4, creative=99),
        ],
        creatives=CHANNELS,
        advertisers=[make_advertiser(1)],
    ),
    "attribution_lag_percentiles": make_case(
        [(1, "visit", 10, 14.5, 5, 9, 100, 100)],
        events=[visit(lag, str(lag)) for lag in (*range(1, 10), 100)],
        shown=[impression(0, str(lag)) for lag in (*range(1, 10), 100)],
    ),
    "click_or_view_through_purchases": make_case(
        [
            (1, "u", 0, "organic", None),
            (1, "u", DAY, "click", 0),
            (1, "u", DAY + 1, "view", 5),
            (1, "u", 2 * DAY + 5, "view", 5),
            (1, "u", 2 * DAY + 6, "organic", None),
        ],
        events=[event(0), *map(purchase, (0, DAY, DAY + 1, 2 * DAY + 5, 2 * DAY + 6))],
        shown=[impression(5)],
        advertisers=[make_advertiser(1, click_days=1, view_days=2)],
    ),
    "cross_advertiser_last_touch": make_case(
        [(3, 3, 2, 1), (3, None, 1, 1), (9, 2, 1, 1)],
        events=[
            *(purchase(time, advertiser=3) for time in (5, 6, 7)),
            purchase(6, advertiser=9),
        ],
        shown=[impression(5, advertiser=2), impression(5, advertiser=3)],
    ),
    "post_purchase_impressions": make_case(
        [(1, 1, 4, 2, 1, 0.5)],
        events=[purchase(0), purchase(0)],
        shown=[impression(time) for time in (0, 1, 1, WEEK, WEEK + 1)],
    ),
    "purchase_journeys": make_case(
        [
            (1, "u", 5, 1, 3, 2, 1, 1, 2, 2),
            (1, "u", 6, 2, 1, 1, 5, 1, 5, 1),
            (1, "u", 7, 3, 0, 0, *[None] * 4),
        ],
        events=[purchase(5), purchase(5), purchase(6), purchase(7)],
        shown=[
            impression(1),
            impression(2, creative=2),
            impression(2),
            impression(5),
            impression(6, creative=None),
        ],
    ),
    "multi_touch_credit": make_case(
        [
            (1, 1, 2, 0, 0.5 + 0.5, 0.5 + 0.5),
            (1, 2, 0, 2, 0.5 + 0.25, 0.5 + 0.4),
            (1, 3, 0, 0, 0.25, 0.1),
        ],
        events=[purchase(3), purchase(9)],
        shown=[
            impression(time, creative=creative)
            for time, creative in [(1, 1), (1, 2), (3, 1), (4, 1), (5, 3), (6, 2)]
        ],
    ),
    "time_decay_credit": make_case(
        [(1, 2, 1, 1 / 3), (1, 3, 1, 2 / 3)],
        events=[purchase(30 * DAY)],
        shown=[
            impression(time, creative=creative)
            for time, creative in [(-1, 1), (0, 2), (WEEK, 3), (30 * DAY, 4)]
        ],
    ),
    "top_channel_paths": make_case(
        [
            (1, 1, "video>display", 2, 0.5),
            (1, 2, "display>video", 1, 0.25),
            (1, 3, "unknown", 1, 0.25),
        ],
        events=list(map(purchase, (10, 20, 30, 40, 41))),
        shown=[
            impression(time, creative=creative)
            for time, creative in [
                (1, 2),
                (2, 1),
                (3, 2),
                (11, 2),
                (12, 1),
                (21, 2),
                (21, 1),
                (31, 99),
            ]
        ],
        creatives=CHANNELS,
    ),
    # Coalition values: 1/2 for display alone, 0 for video alone and 2/4 for both channels.
    "shapley_channel_credit": make_case(
        [(1, "display", 3, 0.5), (1, "video", 2, 0.0)],
        events=[purchase(9, "a"), purchase(9, "c")],
        shown=[
            impression(1, user, creative=creative)
            for user, creative in [("a", 1), ("b", 1), ("c", 1), ("c", 2), ("d", 2)]
        ],
        creatives=CHANNELS,
    ),
    "conversion_funnel": make_case(
        [(1, 3, 2, 1, 1, 5.0)],
        events=[
            event(5),
            visit(5),
            purchase(5),
            event(0, user="v"),
            visit(1, "v"),
            event(5, user="w"),
            visit(4, "w"),
        ],
        shown=[impression(0, user) for user in "uvw"],
    ),
    "time_to_first_purchase": make_case(
        [(1, 0, 4, 1, 1, 0.75), (1, 1, 2, 1, 0, 0.375), (1, 2, 1, 0, 1, 0.375)],
        events=[
            purchase(START + DAY - 1, "a"),
            purchase(START + DAY, "b"),
            purchase(START + 2 * DAY, "c"),
        ],
        shown=[
            *(impression(START, user) for user in "abc"),
            impression(START + DAY + 1, "d", delivered=1),
        ],
    ),
    "frequency_response": make_case(
        [(1, 1, 1, 1, 3, 1 / 3), (1, 20, 2, 1, 2, 0.5)],
        events=[purchase(1, "a"), purchase(20, "b"), purchase(0, "d")],
        shown=[impression(time, user) for time in range(25) for user in "aabcd"],
    ),
    "exposure_cohorts": make_case(
        [
            (1, date_at_offset(0), 0, 2, 1, 0, 0.5),
            (1, date_at_offset(0), 1, 2, 1, 1, 0.5),
        ],
        events=[
            visit(START + WEEK - 1),
            purchase(START + WEEK),
            visit(START + WEEK, "w"),
        ],
        shown=[
            impression(START),
            impression(START + WEEK - 1, "v"),
            impression(START + WEEK, "w"),
        ],
    ),
    "rolling_reach": make_case(
        [
            (1, date_at_offset(0), 1, 1, 1, 1),
            (1, date_at_offset(6), 1, 2, 1, 2),
            (1, date_at_offset(7), 1, 1, 0, 2),
        ],
        shown=[
            impression(START),
            impression(START + WEEK - 1, "v"),
            impression(START + WEEK, "v"),
        ],
    ),
    "audience_overlap": make_case(
        [(1, 2, 2, 2, 1, 1 / 3)],
        shown=[
            impression(None, user, advertiser_id)
            for user, advertiser_id in [
                ("u", 1),
                ("u", 1),
                ("v", 1),
                ("u", 2),
                ("V", 2),
                (None, 2),
                (None, 3),
                ("w", 3),
            ]
        ],
    ),
    "frequency_cap_breaches": make_case(
        [(1, "u", 1, DAY - 1, 2), (1, "w", 2, 0, 2)],
        shown=[
            *(
                impression(time, user)
                for time, user in [
                    (0, "u"),
                    (DAY - 1, "u"),
                    (0, "v"),
                    (0, "v"),
                    (DAY, "v"),
                ]
            ),
            *(impression(0, "w", creative=creative) for creative in (1, None)),
        ],
        advertisers=[make_advertiser(1, cap=1)],
    ),
    "feed_quality_profile": make_case(
        [
            ("event", date_at_offset(0), 3, 1, 0, 0, 1, 1, 0),
            ("event", date_at_offset(1), 1, 0, 1, 1, 0, 0, 0),
            ("impression", date_at_offset(0), 2, 0, 0, 1, 0, 0, 1),
        ],
        events=[
            event(START),
            event(START, delivered=1),
            event(START + DAY),
            event(None, advertiser=2),
        ],
        shown=[
            impression(START - 1, creative=None),
            impression(START + DAY - 1, creative=99),
        ],
        advertisers=[make_advertiser(1)],
        creatives=CHANNELS,
    ),
    "event_id_conflicts": make_case(
        [
            ("a", 2, 1, 0, "resent"),
            ("b", 2, 1, 2**32 - 1, "retried"),
            ("c", 2, 2, None, "reused"),
        ],
        events=[
            *(
                event(time, event_id=event_id)
                for time, event_id in [
                    (1, "a"),
                    (None, "a"),
                    (-(2**31), "b"),
                    (2**31 - 1, "b"),
                ]
            ),
            *(
                event(None, user=user, event_id=event_id)
                for user in ("u", None)
                for event_id in ("c", None)
            ),
        ],
    ),
    "suspicious_clickers": make_case(
        [("u", 20, 1, 2, 1, 19)],
        events=[
            *(event(time) for time in (0, 10, 12, 13, *range(20, 35), 60)),
            *(event(time, user="nineteen") for time in range(19)),
            *(event(time, user="half") for time in range(20)),
        ],
        shown=[impression(10), *(impression(time, "half") for time in range(40))],
    ),
    "event_volume_anomalies": make_case(
        [
            (1, date_at_offset(7), 5, 10, "normal"),
            (1, date_at_offset(8), 4, 10, "drop"),
            (1, date_at_offset(9), 20, 10, "normal"),
            (1, date_at_offset(10), 21, 10, "spike"),
        ],
        events=[
            event(START + day * DAY, delivered=day)
            for day, event_count in enumerate([10] * 7 + [5, 4, 20, 21])
            for _ in range(event_count)
        ],
    ),
    "cross_device_attribution": make_case(
        [(1, "click", 2, 2)],
        events=[
            event(5, user="tablet"),
            event(65, user="laptop"),
            event(5, user="alone"),
        ],
        shown=[impression(1, "phone"), impression(10, "phone"), impression(1, "alone")],
        user_links=[
            (0, "phone", "laptop"),
            (None, "tablet", "laptop"),
            (0, "alone", None),
        ],
    ),
    "reconcile_orders": make_case(
        [
            (1, date_at_offset(0), 4, 3, 2, 2, 2**31 + 99, 100),
            (1, None, 1, 0, 1, 0, 0, 0),
        ],
        events=[
            purchase(START),
            purchase(START),
            purchase(START + 1),
            purchase(START, None),
        ],
        ad_orders=[
            *[(1, START, 1, "u", 2**31 - 1)] * 2,
            (2, START, 1, "u", None),
            (3, START, 1, "U", 300),
            (4, START, 1, None, -200),
            (5, None, 1, "u", None),
        ],
    ),
    "return_on_ad_spend": make_case(
        [(1, 10, 2, 2, 10, 4.0, 2.5), (1, None, 0, 0, 0, 0.0, None)],
        events=[purchase(2), purchase(3), purchase(6)],
        shown=[impression(1), impression(5), impression(5), impression(5, creative=99)],
        ad_orders=[
            (1, 3, 1, "u", 999),
            (2, 6, 1, "u", 15),
            (2, 6, 1, "u", 15),
            (3, 6, 1, "u", -5),
        ],
        creatives=CHANNELS,
    ),
    "expire_old_logs": make_case(
        [
            ("impression", 1, "u", None, None, 10),
            ("claim", 1, "u", "visit", None, 11),
            ("open_click", 1, "v", "click", "b", FIRST_OF_APRIL - 60),
        ],
        events=[
            *map(visit, (10, 11, 12)),
            *(
                event(FIRST_OF_APRIL - age, user="v", event_id=event_id)
                for age, event_id in [(61, "a"), (1, "a"), (60, "b")]
            ),
        ],
        shown=[impression(5), impression(10), impression(FIRST_OF_APRIL)],
    ),
}


@pytest.fixture(scope="module")
def worked_checks(request, spark, tmp_path_factory):
    table_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **CASES[name].tables)
        for name in CASES
    }

    def check_case(session, name):
        assert_same_rows(
            rows_of(QUERIES[name](session, table_dirs[name])), CASES[name].expected
        )

    yield from run_checks_in_background(request, spark, check_case)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(worked_checks, name):
    worked_checks[name].result()
