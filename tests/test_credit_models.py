"""Test credit models against pure-Python references over full journeys and known effects in synthetic logs."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.compare import assert_same_rows, rows_of, fetch_sql_rows
from tests.hostile_data import DAY, START
from tests.logs import create_log_dfs, event, impression, create_table_df
from touchline.analytics.sql import LOGS
from touchline.models import queries
from touchline.models.convergence import find_fixed_point
from touchline.models.lift import incremental_lift
from touchline.models.touch_rates import learned_touch_credit
from touchline.operators.sql import EVENTS_AND_USERS, STEPS
from touchline.sources.tables import read_creatives, read_logs

END = START + 42 * DAY

# Sentinel rows whose delivery dates set the first and last day of the observation window.
BOUNDARY_IMPRESSIONS = [impression(None, delivered=0), impression(None, delivered=41)]


@pytest.fixture(scope="module")
def journeys(hostile_tables):
    """Return each journey's advertiser ID, whether it ends in a purchase, and its ordered creative IDs."""
    query = f"""
        WITH {LOGS} SELECT advertiser_id, purchase_timestamp IS NOT NULL, list(creative_id ORDER BY t, creative_id)
        FROM touches GROUP BY advertiser_id, user_id, purchase_timestamp"""
    return fetch_sql_rows(query, hostile_tables)


def compute_conversion_probability(
    transition_counts: Counter, removed_state=None
) -> float:
    states = list(
        {state for transition in transition_counts for state in transition} | {"bought"}
    )
    transition_matrix = np.zeros((len(states), len(states)))
    for (source, target), count in {
        **transition_counts,
        ("bought", "bought"): 1,
    }.items():
        transition_matrix[states.index(source), states.index(target)] = count * (
            source != removed_state
        )
    transition_matrix /= np.maximum(transition_matrix.sum(axis=1, keepdims=True), 1)
    return float(
        np.linalg.matrix_power(transition_matrix, 2**16)[
            states.index("start"), states.index("bought")
        ]
    )


@pytest.mark.usefixtures("busy_keys_split")
def test_markov_removal_effects_match_matrix_power_reference(
    spark, hostile_tables, journeys
):
    transitions = defaultdict(Counter)
    for advertiser, converted, creatives in journeys:
        transitions[advertiser].update(
            pairwise(["start", *creatives, "bought" if converted else "lost"])
        )
    expected = []
    for advertiser, creative in {
        (advertiser, creative_id)
        for advertiser, _, creatives in journeys
        for creative_id in creatives
    }:
        base_prob = compute_conversion_probability(transitions[advertiser])
        removal_prob = compute_conversion_probability(transitions[advertiser], creative)
        expected.append(
            (
                advertiser,
                creative,
                base_prob,
                removal_prob,
                1 - removal_prob / base_prob if base_prob else None,
            )
        )
    assert_same_rows(
        rows_of(queries.markov_removal_effects(spark, hostile_tables)), expected
    )


@pytest.mark.usefixtures("busy_keys_split")
def test_fitted_rates_match_per_touch_reference(spark, hostile_tables, journeys):
    touch_counts = Counter(
        (advertiser, creative)
        for advertiser, _, creatives in journeys
        for creative in creatives
    )
    rates = dict.fromkeys(touch_counts, 1.0)
    for _ in range(10):
        credit = dict.fromkeys(touch_counts, 0.0)
        for advertiser, converted, creatives in journeys:
            total_rate = sum(rates[advertiser, creative] for creative in creatives)
            for creative in creatives if converted else []:
                credit[advertiser, creative] += rates[advertiser, creative] / total_rate
        rates = {key: credit[key] / touch_counts[key] for key in touch_counts}
    expected = [
        (*key, touch_counts[key], credit[key], rates[key]) for key in touch_counts
    ]
    assert_same_rows(
        rows_of(queries.fitted_creative_rates(spark, hostile_tables)), expected
    )


@pytest.mark.usefixtures("busy_keys_split")
def test_learned_credit_sums_to_one_per_purchase(spark, hostile_tables, journeys):
    credit_pdf = queries.learned_touch_credit(spark, hostile_tables).toPandas()
    totals = credit_pdf.groupby(["advertiser_id", "user_id", "purchase_timestamp"])[
        "credit"
    ].agg(["sum", "size"])
    assert sorted(totals["size"]) == sorted(
        len(creatives) for _, converted, creatives in journeys if converted
    )
    assert np.allclose(totals["sum"], 1) and (credit_pdf["credit"] > 0).all()


def test_learned_credit_is_stable_under_tighter_tolerance(spark, small_tables):
    inputs = *read_logs(spark, small_tables), read_creatives(spark, small_tables)
    default_rows = rows_of(learned_touch_credit(*inputs))
    precise_rows = rows_of(learned_touch_credit(*inputs, tolerance=1e-6))
    assert (
        max(
            abs(left[-1] - right[-1])
            for left, right in zip(default_rows, precise_rows, strict=True)
        )
        < 0.001
    )


def test_find_fixed_point_raises_on_non_convergence():
    assert find_fixed_point(
        lambda x: 0.999 * x + 0.001, np.zeros(1), 1e-9, most_passes=5
    ) == pytest.approx(1)
    with pytest.raises(RuntimeError, match="did not come within"):
        find_fixed_point(lambda x: x + 1, np.zeros(1), 0.1)


def test_learned_credit_identifies_causal_touch_better_than_linear_and_last_touch(
    spark,
):
    rng = random.Random(0)
    impressions = list(BOUNDARY_IMPRESSIONS)
    purchases = []
    causal_touch_times = {}
    for user in map(str, range(3000)):
        touches = [
            (START + rng.randrange(4 * DAY), rng.choice([1, 2, 2])) for _ in range(6)
        ]
        impressions += [
            impression(time, user, creative=creative) for time, creative in touches
        ]
        conversions = [
            (time + rng.randint(1, DAY), time)
            for time, creative in touches
            if rng.random() < (0.2 if creative == 1 else 0.01)
        ]
        if conversions:
            purchase_time, causal_touch_times[user] = min(conversions)
            purchases.append(event(purchase_time, "purchase", user))

    credit_pdf = learned_touch_credit(
        *create_log_dfs(spark, purchases, impressions),
        create_table_df(spark, "creatives", []),
    ).toPandas()
    is_causal = credit_pdf["impression_timestamp"] == credit_pdf["user_id"].map(
        causal_touch_times
    )
    times_by_user = credit_pdf.groupby("user_id")["impression_timestamp"]
    linear = 1 / times_by_user.transform("size")
    last_touch = credit_pdf["impression_timestamp"] == times_by_user.transform("max")
    assert credit_pdf["credit"][is_causal].mean() > 0.1 + max(
        linear[is_causal].mean(), last_touch[is_causal].mean()
    )


def test_lift_distinguishes_causal_effect_from_targeting_bias(spark):
    rng = random.Random(0)
    impressions = list(BOUNDARY_IMPRESSIONS)
    purchases = []
    for advertiser, rate_ratio in [(1, 1), (2, 3)]:
        for user in (f"{advertiser}-{index}" for index in range(2500)):
            exposed_at = rng.randrange(START, END)
            impressions.append(impression(exposed_at, user, advertiser))
            candidate_times = (rng.randrange(START, END) for _ in range(8))
            times = [
                time
                for time in candidate_times
                if rng.random() < 0.08 * (rate_ratio if time > exposed_at else 1)
            ]
            purchases += [event(time, "purchase", user, advertiser) for time in times]

    no_lift, with_lift = (
        incremental_lift(*create_log_dfs(spark, purchases, impressions))
        .orderBy("advertiser_id")
        .collect()
    )
    assert (
        no_lift.attributed_purchases > 500 and no_lift.reliable and with_lift.reliable
    )
    assert no_lift.incremental_low < 0 < no_lift.incremental_high
    assert with_lift.rate_ratio == pytest.approx(3, rel=0.15)
    assert (
        with_lift.incremental_low
        < with_lift.attributed_purchases * 2 / 3
        < with_lift.incremental_high
    )


@pytest.mark.usefixtures("busy_keys_split")
def test_lift_attributed_purchases_match_report_counts(spark, hostile_tables):
    report_rows = fetch_sql_rows(f"WITH {STEPS} {EVENTS_AND_USERS}", hostile_tables)
    lift_rows = (
        queries.incremental_lift(spark, hostile_tables)
        .where("attributed_purchases > 0")
        .collect()
    )
    assert sorted(row[:2] for row in lift_rows) == [
        (row[0], row[2]) for row in report_rows if row[1] == "purchase"
    ]
    assert all(
        row.incremental_high < row.attributed_purchases
        for row in lift_rows
        if row.rate_ratio
    )
    assert not any(row.reliable for row in lift_rows if row.control_purchases < 5)
