"""Recommend new advertisers to users with item-based collaborative filtering."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from touchline.functions.evaluation import pushdown_barrier
from touchline.operators.cooccurrence import count_co_occurrences
from touchline.operators.logs import USER_ADVERTISER_KEY
from touchline.operators.skew import find_hot_keys, spread
from touchline.session import materialize, stores_only_its_result

# Prior weight, in users, for smoothing an advertiser's transition probabilities towards global popularity.
_PRIOR_USERS = 20.0


@stores_only_its_result
def suggest_advertisers(events: DataFrame, cutoff: int, top_k: int = 5) -> DataFrame:
    """For each user with an event before ``cutoff``, recommend the top advertisers they had not interacted with.

    The ``score`` is the probability that a random walk from one of the user's advertisers, through another
    of its users, ends at the recommended advertiser. The model stores one probability vector per advertiser,
    so its size depends only on the number of advertisers, and every eligible advertiser is scored.
    Recommendations are computed once per distinct set of known advertisers and shared by its users.
    """
    user_profiles = materialize(
        events.dropna(subset=USER_ADVERTISER_KEY)
        .filter(col("timestamp") < cutoff)
        .groupBy("user_id")
        .agg(sort_array(collect_set("advertiser_id")).alias("known"))
    )
    popularity = materialize(
        user_profiles.select(explode("known").alias("advertiser_id"))
        .groupBy("advertiser_id")
        .count()
    )
    catalog = popularity.agg(
        sort_array(collect_list(struct("advertiser_id", "count")))
    ).scalar()
    model = materialize(_random_walk_scores(user_profiles, catalog))
    recommendations = materialize(
        _top_recommendations(user_profiles.select("known").distinct(), model, top_k)
    )
    return (
        find_hot_keys(["known"], user_profiles)
        .join(user_profiles, recommendations)
        .select("user_id", posexplode("best").alias("rank", "choice"))
        .select(
            "user_id",
            (col("rank") + 1).alias("choice_no"),
            catalog[col("choice.place")]["advertiser_id"].alias("advertiser_id"),
            (-col("choice.cost")).alias("score"),
        )
    )


def _top_recommendations(
    profiles: DataFrame, model: DataFrame, top_k: int
) -> DataFrame:
    """For each set of ``known`` advertisers, return the top catalog indices and their negated scores in ``best``."""

    def add_vectors(acc: Column, probabilities: Column) -> Column:
        return zip_with(acc, probabilities, lambda a, b: a + b)

    def build_candidate(index: Column) -> Column:
        return struct(
            (-col("sums")[index] / size("chances")).alias("cost"), index.alias("place")
        )

    score_sums = aggregate(
        F.slice("chances", 2, size("chances")), col("chances")[0], add_vectors
    )
    # Scores of known advertisers sum to -inf, so a non-negative threshold excludes them.
    threshold = greatest(get(sort_array("sums", asc=False), top_k - 1), lit(0.0))
    candidate_indices = F.filter(
        sequence(lit(0), size("sums") - 1),
        lambda index: col("sums")[index] >= col("bar"),
    )
    top_candidates = F.slice(
        sort_array(transform(candidate_indices, build_candidate)), 1, top_k
    )
    return (
        spread(profiles, "known")
        .withColumn("advertiser_id", explode("known"))
        .join(model, "advertiser_id")
        .groupBy("known")
        .agg(sort_array(collect_list("chances")).alias("chances"))
        .withColumn("sums", score_sums)
        .withColumn("bar", pushdown_barrier(threshold))
        .select("known", top_candidates.alias("best"))
    )


def _random_walk_scores(user_profiles: DataFrame, catalog: Column) -> DataFrame:
    """Compute each advertiser's transition probabilities (``chances``) to all ``catalog`` entries, with -inf for itself.

    Each user contributes one walk per known advertiser, which limits the influence of bots that interact with all of them.
    """
    edges = materialize(
        count_co_occurrences(
            user_profiles, "known", 1 / greatest(size("known") - 1, lit(1))
        )
    )
    reverse_edges = edges.filter("item_a != item_b").select(
        "item_b", "item_a", "weight"
    )

    def compute_transition_probability(target: Column) -> Column:
        edge_weight = coalesce(
            try_element_at("walks", target["advertiser_id"]), lit(0.0)
        )
        smoothed = (edge_weight + _PRIOR_USERS * target["count"] / col("all_known")) / (
            col("all_walks") + _PRIOR_USERS
        )
        return when(
            target["advertiser_id"] == col("advertiser_id"), -math.inf
        ).otherwise(smoothed)

    return (
        edges.union(reverse_edges)
        .groupBy(col("item_a").alias("advertiser_id"))
        .agg(
            map_from_entries(collect_list(struct("item_b", "weight"))).alias("walks"),
            F.sum(
                when(col("item_a") != col("item_b"), col("weight")).otherwise(0.0)
            ).alias("all_walks"),
        )
        .withColumn("catalog", catalog)
        .withColumn(
            "all_known",
            pushdown_barrier(
                aggregate("catalog.count", lit(0).cast("long"), lambda a, b: a + b)
            ),
        )
        .select(
            "advertiser_id",
            transform("catalog", compute_transition_probability).alias("chances"),
        )
    )
