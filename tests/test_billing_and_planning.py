"""Tests for billing and planning reports on small inputs with hand-computed expected results."""

from tests.compare import rows_of
from tests.hostile_data import DAY, HOUR, START
from tests.logs import (
    create_log_dfs,
    event,
    impression,
    create_impressions_df,
    create_table_df,
)
from touchline.analytics import billing, planning
from touchline.operators.attribution import attribute


def test_report_maturity_counts_attribution_once_event_and_impression_arrive(spark):
    events = [
        event(START + 5),
        event(START + 5, delivered=9),
        event(START + 5, user="v"),
    ]
    impressions = [impression(START), impression(START, user="v", delivered=3)]
    maturity_df = billing.report_maturity(*create_log_dfs(spark, events, impressions))
    assert rows_of(maturity_df) == [("click", 0, 1, 0.5), ("click", 3, 1, 1.0)]


def test_invalid_users_count_toward_gross_but_not_net_totals(spark):
    events = [event(5, user="bot"), event(105, user="bot"), event(5)]
    impressions = [
        impression(1, user="bot"),
        impression(101, user="bot"),
        impression(1),
    ]
    bots_df = spark.createDataFrame([("bot",)], "user_id string")
    assert rows_of(
        billing.net_reports(
            attribute(*create_log_dfs(spark, events, impressions)), bots_df
        )
    ) == [(1, "click", 3, 1, 2, 1)]


def test_buyer_with_purchase_before_first_impression_is_not_counted_as_new(spark):
    purchases = [
        event(time, "purchase", user)
        for time, user in [(20, "new"), (5, "old"), (20, "old"), (20, "unseen")]
    ]
    log_dfs = create_log_dfs(
        spark, purchases, [impression(10, "new"), impression(10, "old")]
    )
    assert rows_of(billing.new_and_repeat_purchases(*log_dfs)) == [(1, 3, 1, 1)]


def test_purchase_is_bucketed_by_local_hour_of_impression(spark):
    log_dfs = create_log_dfs(
        spark, [event(START + DAY, "purchase")], [impression(START + HOUR)]
    )
    advertisers_df = create_table_df(
        spark, "advertisers", [(1, "Shop", "America/New_York")]
    )
    sunday, local_hour = 6, 20
    assert rows_of(planning.daypart_performance(*log_dfs, advertisers_df)) == [
        (1, sunday, local_hour, 1, 0, 0, 1)
    ]


def test_frequency_cap_affects_only_attributions_from_impressions_above_cap(spark):
    impressions = [impression(time) for time in (0, 100, 100, 200, 3 * DAY)]
    log_dfs = create_log_dfs(
        spark, [event(5), event(105), event(205, "purchase")], impressions
    )
    assert rows_of(planning.frequency_cap_sensitivity(*log_dfs, caps=[1, 2])) == [
        (1, 1, 4, 2, 1, 1),
        (1, 2, 4, 1, 0, 1),
    ]


def test_exclusive_reach_excludes_multi_channel_users(spark):
    impressions_df = create_impressions_df(
        spark,
        [
            impression(1),
            impression(2, creative=9),
            impression(1, "v"),
            impression(2, "v"),
        ],
    )
    creatives_df = create_table_df(spark, "creatives", [(1, 1, 1, "video", 0)])
    assert rows_of(planning.exclusive_channel_reach(impressions_df, creatives_df)) == [
        (1, "unknown", 1, 0),
        (1, "video", 2, 1),
    ]
