"""Compare estimates with exact results on edge-case data and on audiences too large for a sketch to count exactly."""

import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import rows_of, fetch_sql_rows
from touchline.analytics import queries, sketches
from touchline.operators.sql import (
    COMPLETE,
    EVENTS_AND_USERS,
    EVENTS_PER_USER,
    STEPS,
    utc_day_sql,
)
from touchline.session import overridden


@pytest.fixture(params=["hostile_tables", "small_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_last_column_close(estimated_rows, exact_rows):
    assert [row[:-1] for row in estimated_rows] == [row[:-1] for row in exact_rows]
    assert all(
        estimate[-1] >= 1 and abs(estimate[-1] - exact[-1]) <= 0.03 * exact[-1] + 1
        for estimate, exact in zip(estimated_rows, exact_rows)
    )


def test_approx_user_count_is_within_tolerance(spark, tables):
    exact_rows = fetch_sql_rows(f"WITH {STEPS} {EVENTS_AND_USERS}", tables)
    assert_last_column_close(
        rows_of(queries.approx_count_of_users(spark, tables)), exact_rows
    )


@pytest.mark.parametrize("tables", ["hostile_tables", "medium_tables"], indirect=True)
def test_approx_reach_is_within_tolerance(spark, tables):
    exact_sql = f"""
        SELECT advertiser_id, date_trunc('week', {utc_day_sql("timestamp")})::DATE AS week_start,
               count(*), count(DISTINCT user_id)
        FROM ad_impressions WHERE {COMPLETE} GROUP BY CUBE (advertiser_id, week_start)"""
    assert_last_column_close(
        rows_of(queries.approx_reach_rollup(spark, tables)),
        fetch_sql_rows(exact_sql, tables),
    )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    statement = "SELECT event_type, list_sort(list(event_timestamp - impression_timestamp)) FROM attributions"
    lags_by_type = dict(fetch_sql_rows(f"WITH {STEPS} {statement} GROUP BY 1", tables))
    result = rows_of(queries.approx_lag_quantiles(spark, tables))
    assert len(result) == 5 * len(lags_by_type)
    for event_type, percentile, event_count, estimate in result:
        ranks = [
            rank
            for rank, lag in enumerate(lags_by_type[event_type], 1)
            if lag == estimate
        ]
        assert event_count == len(lags_by_type[event_type])
        assert any(
            abs(rank - percentile / 100 * event_count) <= 0.002 * event_count + 1
            for rank in ranks
        )


def test_overlap_of_small_audiences_is_exact(spark, tables):
    statement = "SELECT advertiser_id, list(user_id) FROM ad_impressions WHERE user_id IS NOT NULL GROUP BY 1"
    audiences = {
        advertiser_id: set(users)
        for advertiser_id, users in fetch_sql_rows(statement, tables)
        if advertiser_id is not None
    }
    assert rows_of(queries.approx_audience_overlap(spark, tables)) == [
        (a, b, len(audiences[a] & audiences[b]), len(audiences[a] | audiences[b]))
        for a in audiences
        for b in audiences
        if a < b
    ]


def test_overlap_of_large_audiences_is_within_tolerance(spark):
    def create_audience_df(advertiser_id, start, end):
        return spark.range(start, end).select(
            lit(advertiser_id).alias("advertiser_id"), col("id").alias("user_id")
        )

    impressions_df = (
        create_audience_df(1, 0, 400_000)
        .union(create_audience_df(2, 100_000, 500_000))
        .union(create_audience_df(3, 450_000, 460_000))
    )
    exact_sizes = [(300_000, 500_000), (0, 410_000), (10_000, 400_000)]
    for (_, _, intersection, union), (exact_intersection, exact_union) in zip(
        rows_of(sketches.estimate_overlap(impressions_df)), exact_sizes
    ):
        assert abs(intersection - exact_intersection) <= 0.01 * exact_union
        assert abs(union - exact_union) <= 0.02 * exact_union


def test_heavy_hitters_are_found_and_counted_exactly(spark, tables):
    exact_sql = """
        SELECT user_id, count(*) AS own, sum(count(*)) OVER ()::BIGINT AS total
        FROM ad_impressions WHERE user_id IS NOT NULL GROUP BY 1 QUALIFY own * 1000 >= total"""
    assert rows_of(queries.approx_heavy_users(spark, tables)) == fetch_sql_rows(
        exact_sql, tables
    )


def test_heavy_hitter_at_threshold_is_found_among_infrequent_users(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_SUMMARIES_PER_MERGE", 4)
    user_id_col = when(col("id") % 100 == 0, "heavy").otherwise(
        col("id").cast("string")
    )
    impressions_df = spark.range(50_000, numPartitions=10).select(
        user_id_col.alias("user_id")
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert rows_of(sketches.find_heavy_hitters(impressions_df, share=0.01)) == [
            ("heavy", 500, 50_000)
        ]


def test_preview_samples_about_ten_percent_of_users_with_all_their_rows(
    spark, small_tables
):
    exact_rows = fetch_sql_rows(EVENTS_PER_USER, small_tables)
    preview_rows = rows_of(queries.sampled_attribution_preview(spark, small_tables))
    all_users = {row[2] for row in exact_rows}
    sampled_users = {row[2] for row in preview_rows}
    assert preview_rows == [
        (*row, 10 * row[3]) for row in exact_rows if row[2] in sampled_users
    ]
    assert abs(len(sampled_users) - len(all_users) / 10) <= len(all_users) ** 0.5
