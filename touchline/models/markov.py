"""Markov chain attribution: the drop in purchase probability when a creative is removed from the chain."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    struct,
    try_divide,
)

from touchline.operators.journeys import JOURNEY_KEY, ends_in_purchase, journey_touches
from touchline.operators.logs import (
    USER_ADVERTISER_KEY,
    select_purchases,
    select_touches,
)
from touchline.operators.skew import HotKeys, find_hot_keys, spread
from touchline.operators.timeline import after, running_measures
from touchline.session import register_pickle_by_value

register_pickle_by_value(__name__)


def transition_counts(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Count the transitions (``steps``) from each creative to each ``next_creative_id``, per advertiser.

    A null next creative marks the end of a journey, and ``bought`` counts how many of those end in a purchase.
    """

    def add_next_creative(
        hot_keys: HotKeys, events: DataFrame, impressions: DataFrame
    ) -> DataFrame:
        touches = journey_touches(events, impressions, hot_keys)
        if not hot_keys:
            journey_window = Window.partitionBy(*JOURNEY_KEY).orderBy(
                "timestamp", "creative_id"
            )
            return touches.withColumn(
                "next_creative_id", lead("creative_id").over(journey_window)
            )
        with_next_touch = running_measures(
            touches,
            JOURNEY_KEY,
            hot_keys,
            later=after(F.min, struct("timestamp", "creative_id")),
        )
        next_in_same_second = lead("creative_id").over(
            Window.partitionBy(*USER_ADVERTISER_KEY, "timestamp").orderBy("creative_id")
        )
        return (
            spread(with_next_touch, *USER_ADVERTISER_KEY, "timestamp")
            .withColumn(
                "next_creative_id", coalesce(next_in_same_second, "later.creative_id")
            )
            .drop("later")
        )

    return (
        find_hot_keys(
            USER_ADVERTISER_KEY, select_touches(impressions), select_purchases(events)
        )
        .per_route(add_next_creative, events, impressions)
        .groupBy("advertiser_id", "creative_id", "next_creative_id")
        .agg(
            count("*").alias("steps"),
            count_if(col("next_creative_id").isNull() & ends_in_purchase()).alias(
                "bought"
            ),
        )
    )


def removal_effects(events: DataFrame, impressions: DataFrame) -> DataFrame:
    """Compute each creative's ``removal_effect`` in its advertiser's first-order Markov chain of journeys.

    The logs are aggregated to a table of transition counts, whose size depends on the advertiser's number
    of creatives rather than its traffic. Each advertiser's chain is then solved exactly.
    """
    schema = "advertiser_id bigint, creative_id bigint, base_probability double, removed_probability double"
    return (
        transition_counts(events, impressions)
        .groupBy("advertiser_id")
        .applyInArrow(_solve_chain, schema)
        .withColumn(
            "removal_effect", 1 - try_divide("removed_probability", "base_probability")
        )
    )


def _solve_chain(transitions: pa.Table) -> pa.Table:
    """Solve an absorbing Markov chain with and without each creative, using a single matrix inversion.

    Removing a creative loses exactly the purchases on paths that visit it: the probability of
    reaching it times the probability of a purchase from that state.
    """
    creative_ids, source_indices = np.unique(
        transitions["creative_id"].to_numpy(), return_inverse=True
    )
    counts = transitions["steps"].to_numpy()
    has_next = transitions["next_creative_id"].is_valid().to_numpy()
    target_indices = np.searchsorted(
        creative_ids, transitions["next_creative_id"].drop_null().to_numpy()
    )

    flow_matrix = np.diag(np.bincount(source_indices, counts))
    flow_matrix[source_indices[has_next], target_indices] -= counts[has_next]
    # A touch with no predecessor is the start of a journey.
    start_probs = flow_matrix.sum(axis=0) / flow_matrix.sum()
    flow_inverse = np.linalg.inv(flow_matrix)
    purchase_probs = flow_inverse @ np.bincount(
        source_indices, transitions["bought"].to_numpy()
    )
    hitting_probs = start_probs @ flow_inverse / flow_inverse.diagonal()
    base_prob = min(start_probs @ purchase_probs, 1.0)
    return pa.table(
        {
            "advertiser_id": np.full(
                len(creative_ids), transitions["advertiser_id"][0].as_py(), np.int64
            ),
            "creative_id": creative_ids.astype(np.int64),
            "base_probability": np.full(len(creative_ids), base_prob),
            "removed_probability": np.clip(
                base_prob - hitting_probs * purchase_probs, 0, base_prob
            ),
        }
    )
