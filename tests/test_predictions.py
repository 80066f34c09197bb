"""Evaluate predictive models on a time-based holdout and check that it does not leak into training."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, rows_of, fetch_sql_rows
from tests.hostile_data import DAY
from tests.logs import create_log_dfs, impression
from touchline.analytics.sql import LOGS
from touchline.functions.times import utc_midnight_seconds
from touchline.models import queries
from touchline.models.logistic import fit_probability
from touchline.models.response import predict_clicks, purchase_propensity
from touchline.models.segments import COUNT_COLUMNS, fit_kmeans, segment_users
from touchline.operators.sql import COMPLETE, STEPS
from touchline.sources.tables import read_logs

CUTOFF = utc_midnight_seconds(queries.DEFAULT_CUTOFF)

ENGAGEMENT_SQL = f"""
    SELECT user_id, advertiser_id, min(timestamp) < {CUTOFF}, max(timestamp) >= {CUTOFF}
    FROM ad_events WHERE {COMPLETE} GROUP BY 1, 2"""


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def log_loss(labels: pd.Series, probability) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


@pytest.mark.parametrize("hits", [0, 1, 9])
def test_model_is_fitted_when_both_classes_are_present(spark, hits):
    training_df = spark.range(1000).selectExpr(
        f"id < {hits} AS hit", "IF(id < 15, 2, 0) AS signal"
    )
    probability = fit_probability(
        training_df, training_df.hit, {"signal": training_df.signal}
    )
    (_, without_signal), (_, with_signal) = rows_of(
        training_df.select("signal", probability).distinct()
    )
    assert (
        with_signal > 5 * without_signal if hits else 0 < with_signal == without_signal
    )


def test_click_prediction_beats_constant_baseline(spark, small_tables):
    result = queries.click_prediction(spark, small_tables).toPandas()
    clicked = result["clicked"]
    probability = result["probability"]
    assert roc_auc(clicked, probability) > 0.68
    assert log_loss(clicked, probability) < log_loss(clicked, clicked.mean())


@pytest.mark.usefixtures("busy_keys_split")
def test_click_prediction_labels_every_impression_without_leakage(
    spark, hostile_tables
):
    labels_sql = f"""
        WITH {LOGS} SELECT t, advertiser_id, creative_id, user_id, EXISTS (
            SELECT 1 FROM clicked c
            WHERE c.advertiser_id = s.advertiser_id AND c.user_id = s.user_id AND c.t - s.t BETWEEN 1 AND 300
        ) FROM touches s WHERE t >= {CUTOFF}"""
    logs = read_logs(spark, hostile_tables)
    horizon = CUTOFF + 3 * DAY
    full_rows = rows_of(predict_clicks(*logs, CUTOFF))
    assert [row[:5] for row in full_rows] == fetch_sql_rows(labels_sql, hostile_tables)
    assert (
        all(0 < row[5] < 1 for row in full_rows)
        and len({row[5] for row in full_rows}) > 1
    )

    truncated_rows = rows_of(
        predict_clicks(
            *(log_df.where(log_df.timestamp < horizon) for log_df in logs), CUTOFF
        ).drop("clicked")
    )
    assert_same_rows(
        truncated_rows, [(*row[:4], row[5]) for row in full_rows if row[0] < horizon]
    )


def test_purchase_propensity_ranks_buyers_and_is_calibrated(spark, small_tables):
    result = queries.purchase_propensity(spark, small_tables).toPandas()
    assert roc_auc(result["purchased"], result["probability"]) > 0.75
    assert result["probability"].sum() == pytest.approx(
        result["purchased"].sum(), rel=0.4
    )


def test_purchase_propensity_covers_every_known_pair_without_leakage(
    spark, hostile_tables
):
    labels_sql = f"""
        SELECT advertiser_id, user_id,
               count(*) FILTER (event_type = 'purchase' AND timestamp BETWEEN {CUTOFF} AND {CUTOFF + 7 * DAY - 1}) > 0
        FROM (SELECT * FROM ad_events UNION ALL BY NAME SELECT * FROM ad_impressions)
        WHERE {COMPLETE} GROUP BY 1, 2 HAVING min(timestamp) < {CUTOFF}"""
    logs = read_logs(spark, hostile_tables)
    full_df = purchase_propensity(*logs, CUTOFF)
    assert rows_of(full_df.drop("probability")) == fetch_sql_rows(
        labels_sql, hostile_tables
    )
    truncated_df = purchase_propensity(
        *(log_df.where(log_df.timestamp < CUTOFF) for log_df in logs), CUTOFF
    )
    assert_same_rows(
        rows_of(truncated_df.drop("purchased")), rows_of(full_df.drop("purchased"))
    )


def test_segments_are_compact_and_converged(spark, small_tables):
    users = queries.audience_segments(spark, small_tables).toPandas()
    points = np.log1p(users[list(COUNT_COLUMNS)])
    centroids = points.groupby(users["segment"]).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == users["segment"]).mean() > 0.97
    assert (
        squared_distances[users.index, users["segment"]].sum()
        < 0.25 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_segments_count_every_row_of_every_user(spark, hostile_tables):
    counts_sql = """
        SELECT user_id, count(is_view), count(*) FILTER (event_type = 'click'),
               count(*) FILTER (event_type = 'visit'), count(*) FILTER (event_type = 'purchase')
        FROM (SELECT * FROM ad_events UNION ALL BY NAME SELECT *, true AS is_view FROM ad_impressions)
        WHERE user_id IS NOT NULL GROUP BY 1"""
    users_df = queries.audience_segments(spark, hostile_tables)
    assert rows_of(users_df.drop("segment")) == fetch_sql_rows(
        counts_sql, hostile_tables
    )


@pytest.mark.parametrize("points", [2, 6])
def test_few_distinct_feature_vectors_get_separate_segments(spark, points):
    impressions = [
        impression(0, f"{prefix}{count}")
        for prefix in "ab"
        for count in range(1, points + 1)
        for _ in range(count)
    ]
    segments_df = (
        segment_users(*create_log_dfs(spark, [], impressions))
        .select("impressions", "segment")
        .distinct()
    )
    assert rows_of(segments_df) == [(i + 1, i) for i in range(points)]


def test_empty_cluster_is_reinitialized_at_highest_cost_point(spark):
    x_values = [0.0, 1.0, 10.0, 20.0]
    points_df = spark.createDataFrame(
        [([x, 0.0, 0.0, 0.0], 1) for x in x_values], "point array<double>, count long"
    )
    centroids = fit_kmeans(
        points_df, [[[x, 0.0, 0.0, 0.0] for x in (5.0, 100.0, 200.0)]]
    )
    assert sorted(centroid[0] for centroid in centroids) == [0.5, 10.0, 20.0]


def get_eligible_advertisers(tables_dir: str) -> dict[str, list[int]]:
    """Map each user seen before the cutoff to the advertisers they had not yet engaged with, most popular first."""
    advertisers_by_user = defaultdict(set)
    for user, advertiser, engaged_before_cutoff, _ in fetch_sql_rows(
        ENGAGEMENT_SQL, tables_dir
    ):
        if engaged_before_cutoff:
            advertisers_by_user[user].add(advertiser)
    popularity = Counter(
        advertiser
        for advertisers in advertisers_by_user.values()
        for advertiser in advertisers
    )
    ranking = sorted(
        popularity, key=lambda advertiser: (-popularity[advertiser], advertiser)
    )
    return {
        user: [candidate for candidate in ranking if candidate not in advertisers]
        for user, advertisers in advertisers_by_user.items()
    }


def test_recommendations_are_new_distinct_and_ranked(spark, hostile_tables):
    eligible = get_eligible_advertisers(hostile_tables)
    recommendations = rows_of(queries.advertiser_affinity(spark, hostile_tables))
    assert {row[0] for row in recommendations} <= set(eligible)
    for user, advertisers in eligible.items():
        user_rows = [row for row in recommendations if row[0] == user]
        assert [row[1] for row in user_rows] == list(
            range(1, min(5, len(advertisers)) + 1)
        )
        assert len({row[2] for row in user_rows} & set(advertisers)) == len(user_rows)
        assert [row[3] for row in user_rows] == sorted(
            (row[3] for row in user_rows if 0 < row[3] <= 1), reverse=True
        )


def test_recommendations_beat_popularity_baseline(spark, medium_tables):
    holdout_pairs = {
        (user, advertiser)
        for user, advertiser, _, engaged in fetch_sql_rows(
            ENGAGEMENT_SQL, medium_tables
        )
        if engaged
    }
    baseline_pairs = {
        (user, advertiser)
        for user, ranking in get_eligible_advertisers(medium_tables).items()
        for advertiser in ranking[:5]
    }
    recommended_pairs = set(
        rows_of(
            queries.advertiser_affinity(spark, medium_tables).select(
                "user_id", "advertiser_id"
            )
        )
    )
    assert len(recommended_pairs & holdout_pairs) > 1.2 * len(
        baseline_pairs & holdout_pairs
    )


def count_daily_attributions(tables_dir: str) -> Counter:
    """Count attributions by advertiser, event type and days since the cutoff."""
    statement = f"SELECT advertiser_id, event_type, floor((event_timestamp - {CUTOFF}) / {DAY}) FROM attributions"
    return Counter(fetch_sql_rows(f"WITH {STEPS} {statement}", tables_dir))


def test_forecast_covers_each_recent_series(spark, hostile_tables):
    daily_counts = count_daily_attributions(hostile_tables)
    series_keys = sorted({key[:2] for key in daily_counts if -28 <= key[2] < 0})
    result = rows_of(queries.attribution_forecast(spark, hostile_tables))
    assert [
        (*row[:2], (row[2] - queries.DEFAULT_CUTOFF).days, row[3]) for row in result
    ] == [
        (*key, offset, daily_counts[(*key, offset)])
        for key in series_keys
        for offset in range(7)
    ]
    assert all(row[4] > 0 for row in result)


def test_forecast_beats_seasonal_naive_baseline(spark, small_tables):
    daily_counts = count_daily_attributions(small_tables)
    error = naive_error = 0
    for advertiser, event_type, day, actual, forecast in rows_of(
        queries.attribution_forecast(spark, small_tables)
    ):
        error += abs(actual - forecast)
        naive_error += abs(
            actual
            - daily_counts[
                advertiser, event_type, (day - queries.DEFAULT_CUTOFF).days - 7
            ]
        )
    assert error < 0.95 * naive_error
