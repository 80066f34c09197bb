"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

1. Deduplicate documents with identical shingle sets into one node. Prune nodes that provably have too many
   unique shingles to reach the threshold with any other node.
2. Sort the remaining nodes' shingles by frequency. Index their prefixes by single rare tokens and by
   combinations of frequent tokens; see ``prefix_signatures``.
3. Verify each node against one pivot from its posting lists. This connects a group of near-duplicates with
   one comparison per member.
4. Verify candidates that are still in different components block by block. This preserves connectivity
   without ever materializing the full list of candidate pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from touchline.llm.batches import flatten_list_array, map_texts, slice_by_weight
from touchline.llm.clusters import assign_cluster_leaders
from touchline.llm.columns import unique_column_name
from touchline.llm.shingles import SET_TYPE, prefix_signatures, shingle_sets
from touchline.operators.components import label_components
from touchline.operators.skew import broadcast_if_small, skew_aware_join, spread
from touchline.session import materialize, overridden, scratch_folder

# Target tokens per block. Small sets count as ``_LEAST_TOKENS``, which also bounds the rows per block.
BLOCK_TOKENS = 1 << 17
_LEAST_TOKENS = 256

# Posting lists with more blocks than this are salted into several buckets for the join.
BLOCKS_PER_SHARE = 512

_COPIERS = 256
_TOKENS_AT_ONCE = 1 << 18
_COLUMNS_AT_ONCE = 4096

# Every step is materialized, so its shuffle files, which can be as large as the corpus, can be deleted immediately.
_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}


class SimilarityConfig(NamedTuple):
    """Match criteria: texts are linked if their ``shingle_words``-gram sets have Jaccard similarity >= ``threshold``.

    ``class_limits`` are the frequencies above which a token is indexed in pairs, in triples and so on.
    They affect performance only, not the result.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    class_limits: tuple[int, ...] = (16, 1024)


def cluster_by_jaccard(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle
    gets a single shingle of all its words. Null texts and texts without words have no shingles and are never
    linked. The threshold is inclusive. Shingles are compared by 64-bit hashes.

    Every row is treated as a document, even if its id is duplicated or null. ``component_id`` is null only if
    all ids in the component are null. Other columns are ignored, and empty input gives an empty result.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. This disables the
    pivot optimization, so the cost is quadratic in the number of distinct texts in a near-duplicate group.
    """
    clustered = _cluster_documents(
        documents, similarity, id_column, text_column, count_links
    )
    return clustered.select(
        col("row.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("leader.id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id per ``cluster_by_jaccard`` component, preserving all columns."""
    key_column = unique_column_name(documents, "row")
    row_counts = (
        _cluster_documents(documents, similarity, id_column, text_column)
        .groupBy("row", "leader")
        .count()
    )
    duplicates = row_counts.filter("row != leader OR count > 1")
    duplicates = materialize(
        duplicates.select(
            col("row").alias(key_column), expr("row = leader").alias("leads")
        )
    )
    duplicates = broadcast_if_small(duplicates, duplicates.count())
    keyed = documents.withColumn(key_column, _row_key(id_column, text_column))
    deduplicated_leaders = keyed.join(
        duplicates.filter("leads"), key_column, "semi"
    ).dropDuplicates([key_column])
    return (
        keyed.join(duplicates, key_column, "anti")
        .unionByName(deduplicated_leaders)
        .drop(key_column)
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a document key from the id and text hash that sorts by id, nulls last."""
    doc_id = col(id_column)
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(text_column).alias("text"),
    )


def _cluster_documents(
    documents: DataFrame,
    similarity: SimilarityConfig,
    id_column: str,
    text_column: str,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``row`` key, set ``size``, component ``leader`` and observed link count ``n_links``."""
    similarity = similarity._replace(
        threshold=Fraction(similarity.threshold).limit_denominator(10**6)
    )
    if not 0 < similarity.threshold <= 1 or similarity.shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs at least one word"
        )
    spark = documents.sparkSession
    texts = documents.select(
        _row_key(id_column, text_column).alias("row"), col(text_column).alias("text")
    )

    with overridden(spark, _SETTINGS), scratch_folder(spark, "jaccard") as folder:
        # Sampling 1.5x the fraction of tokens a match may lack is enough to prune most documents with no match.
        sampled_sets = _shingle_texts(
            texts, similarity, 1.5 * (1 - similarity.threshold)
        )
        rows = materialize(
            sampled_sets.withColumn("node", monotonically_increasing_id()), folder
        )
        nodes = materialize(_find_candidate_nodes(rows, similarity), folder)
        token_sets = materialize(
            _build_full_token_sets(texts, nodes, similarity), folder
        )
        token_sets = materialize(
            _sort_tokens_by_frequency(token_sets, similarity), folder
        )
        postings = materialize(
            _prune_postings(materialize(_postings(token_sets, similarity), folder)),
            folder,
        )

        members = materialize(
            _choose_pivots(postings).join(nodes.select("node", "copies"), "node"),
            folder,
        )
        if not count_links:
            members = _resolve_pivot_roots(
                _verify_pivots(members, token_sets, similarity), folder
            )
        edges = materialize(
            _verify_blocks(postings, token_sets, members, similarity, folder), folder
        )
        labeled_nodes = members.select("node", "component").join(nodes, "node")
        leaders = assign_cluster_leaders(
            labeled_nodes, edges.filter("a != b"), folder
        ).select("node", "digest", "leader")
        link_counts = edges.groupBy(col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        leaders = (
            leaders.join(link_counts, "node", "left")
            if count_links
            else leaders.withColumn("links", lit(0))
        )
        return materialize(_expand_to_documents(rows, leaders, folder))


def _expand_to_documents(rows: DataFrame, leaders: DataFrame, folder: str) -> DataFrame:
    """Propagate each node's ``leader`` and ``links`` to its documents. Unmatched documents are their own leader."""
    digest_stats = (
        rows.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("smallest"), count("*").alias("copies"))
    )
    grouped = digest_stats.join(leaders, "digest", "left").filter(
        "copies > 1 OR leader IS NOT NULL"
    )
    grouped = grouped.selectExpr(
        "digest",
        "coalesce(leader, smallest) AS leader",
        "copies - 1 + ifnull(links, 0) AS n",
    )
    result = skew_aware_join(
        rows.drop("tokens"), materialize(grouped, folder), ["digest"], "left"
    )
    return result.selectExpr(
        "row", "size", "coalesce(leader, row) AS leader", "ifnull(n, 0) AS n_links"
    )


def _shingle_texts(
    texts: DataFrame, similarity: SimilarityConfig, share: float
) -> DataFrame:
    token_sets = map_texts(
        texts,
        "text",
        partial(shingle_sets, similarity.shingle_words, share),
        "set",
        SET_TYPE,
    )
    return token_sets.select(*texts.drop("text").columns, "set.*")


def _can_reach_threshold(shared_count: Column, similarity: SimilarityConfig) -> Column:
    return (
        shared_count * similarity.threshold.denominator
        >= col("size") * similarity.threshold.numerator
    )


def _is_similar(overlap, size, other_size, threshold: Fraction):
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _find_candidate_nodes(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one node per distinct set, pruning sets whose sample already has too many unique tokens to match.

    All sets are sampled over the same hash range, so a token that is unique in the sample is globally unique.
    """
    by_digest = rows.filter("size > 0").groupBy("digest")
    sampled_sets = by_digest.agg(
        F.min("node").alias("node"), first("tokens").alias("tokens")
    )
    unique_counts = (
        sampled_sets.select("node", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("sets"), F.min("node").alias("node"))
        .filter("sets = 1")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    nodes = by_digest.agg(F.min("node"), F.min("row"), F.min("size"), count("*"))
    nodes = nodes.toDF("digest", "node", "smallest", "size", "copies")
    max_shared = col("size") - coalesce("own", lit(0))
    return (
        nodes.join(unique_counts, "node", "left")
        .filter(_can_reach_threshold(max_shared, similarity))
        .drop("own", "size")
    )


def _build_full_token_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build full token sets for ``nodes``. Rereading their texts is cheaper than storing every document's tokens."""
    node_keys = broadcast_if_small(
        nodes.select("node", col("smallest").alias("row")), nodes.count()
    )
    node_texts = (
        texts.join(node_keys, "row").select("node", "text").dropDuplicates(["node"])
    )
    return _shingle_texts(node_texts, similarity, 1).drop("digest")


def _sort_tokens_by_frequency(
    token_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sort each set's shared tokens rarest first and add ``typicality``, its scaled mean log token frequency."""
    tokens = token_sets.select("node", "size", explode("tokens").alias("token"))
    frequencies = (
        tokens.groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    shared_by_node = (
        skew_aware_join(tokens, frequencies, ["token"])
        .repartition("node")
        .groupBy("node", "size")
    )
    sorted_sets = shared_by_node.agg(
        sort_array(collect_list(struct("frequency", "token"))).alias("shared"),
        F.sum(floor(log("frequency") * 1000)).alias("weight"),
    )
    return sorted_sets.filter(
        _can_reach_threshold(F.size("shared").cast("long"), similarity)
    ).selectExpr(
        "node",
        "size",
        "shared.token AS tokens",
        "shared.frequency AS frequencies",
        "weight / size AS typicality",
    )


def _postings(token_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    build_signatures = partial(
        prefix_signatures, similarity.threshold, tuple(sorted(similarity.class_limits))
    )

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                build_signatures,
                slice_by_weight(batch, batch["size"].to_numpy(), _TOKENS_AT_ONCE),
            )

    return token_sets.mapInArrow(
        generate_postings,
        "node long, size long, typicality double, signature long, reach long",
    )


def _prune_postings(postings: DataFrame) -> DataFrame:
    """Filter postings by their list's size bounds and add the list's highest-typicality member as ``pivot``."""
    signature_stats = postings.groupBy("signature").agg(
        F.max(struct("typicality", "node", "size", "reach")).alias("pivot"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        (F.min("node") < F.max("node")).alias("is_shared"),
    )
    joined = skew_aware_join(
        postings, signature_stats.filter("is_shared"), ["signature"]
    )
    within_bounds = joined.filter("reach >= least_size AND size <= most_reach")
    return within_bounds.select("signature", "node", "size", "reach", "pivot")


def _choose_pivots(postings: DataFrame) -> DataFrame:
    """Start each indexed node in its own ``component`` and pick the ``pivot`` sharing the most signatures, if any."""
    is_candidate = expr(
        "pivot.node != node AND pivot.size <= reach AND size <= pivot.reach"
    )
    pivot_counts = postings.groupBy(
        "node", "size", when(is_candidate, col("pivot.node")).alias("pivot")
    ).count()
    best_pivot = max_by("pivot", struct(col("pivot").isNotNull(), "count", "pivot"))
    return (
        pivot_counts.groupBy("node", "size")
        .agg(best_pivot.alias("pivot"))
        .withColumn("component", col("node"))
    )


def _verify_pivots(
    chosen: DataFrame, token_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Set each node's ``component`` to its pivot if the pair meets the similarity threshold."""
    pairs = chosen.filter("pivot IS NOT NULL").join(
        token_sets.select("node", "tokens"), "node"
    )
    pivots = token_sets.selectExpr(
        "node AS pivot", "size AS pivot_size", "tokens AS pivot_tokens"
    )
    overlap = F.size(array_intersect("tokens", "pivot_tokens")).cast("long")
    is_linked = _is_similar(
        overlap, col("size"), col("pivot_size"), similarity.threshold
    )
    component = when(is_linked, col("pivot")).otherwise(col("node"))
    verified = skew_aware_join(pairs, pivots, ["pivot"], sampled=chosen).withColumn(
        "component", component
    )
    return verified.select(*chosen.columns).unionByName(chosen.filter("pivot IS NULL"))


def _resolve_pivot_roots(members: DataFrame, folder: str) -> DataFrame:
    """Resolve each ``component`` to the root of its pivot chain by pointer jumping, halving the chains each pass.

    A pivot ranks higher by typicality than the nodes pointing to it, so there are no cycles.
    """
    while True:
        members = materialize(members, folder)
        next_hops = members.filter("component != node").selectExpr(
            "node AS component", "component AS next"
        )
        next_hops = next_hops.join(
            members.filter("component != node").select("component").distinct(),
            "component",
        )
        if next_hops.isEmpty():
            return members
        joined = skew_aware_join(members, next_hops, ["component"], "left")
        members = joined.withColumn("component", coalesce("next", "component")).drop(
            "next"
        )


def _verify_blocks(
    postings: DataFrame,
    token_sets: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    folder: str,
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all components with similar sets, and the ``links`` counted for ``a``."""
    node_blocks = materialize(_assign_blocks(members), folder)
    block_postings = postings.join(node_blocks, "node").groupBy(
        "signature", "block", "settled_in"
    )
    block_postings = block_postings.agg(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        count("*").alias("postings"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    pairs = materialize(
        _build_block_pairs(materialize(block_postings, folder), folder), folder
    )

    symmetric_pairs = pairs.selectExpr(
        "stack(2, left, right, right, left) AS (block, partner)"
    )
    paired_nodes = node_blocks.join(symmetric_pairs.select("block").distinct(), "block")
    member = struct("component", "copies", "size", "tokens")
    blocks = (
        token_sets.join(paired_nodes, "node").groupBy("block").agg(collect_list(member))
    )

    # Replicate blocks in two stages so that no single task makes every copy of a block with high fan-out.
    fanout = symmetric_pairs.groupBy(
        "block", pmod("partner", _COPIERS).alias("copier")
    ).agg(collect_set("partner"))
    fanout = spread(
        fanout.join(blocks, "block").toDF("block", "copier", "partners", "sets"),
        "block",
        "copier",
    )
    replicas = fanout.withColumn("partner", explode("partners"))
    replicas = replicas.select(
        sort_array(array("block", "partner")).alias("pair"), "sets"
    )
    paired_blocks = spread(replicas, "pair").sortWithinPartitions("pair")
    edges = paired_blocks.mapInArrow(
        partial(_build_spanning_forests, similarity.threshold),
        "a long, b long, links long",
    )
    return edges.groupBy("a", "b").agg(F.sum("links").alias("links"))


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each node a ``block``, with ``settled_in`` set to the component the whole block belongs to, if any.

    Each component gets its own blocks. Nodes that failed verification against the same pivot share blocks,
    because they tend to have the same candidate matches.
    """
    is_unmatched = (col("component") == col("node")) & col("pivot").isNotNull()
    node_groups = members.select(
        "node",
        "component",
        "copies",
        greatest("size", lit(_LEAST_TOKENS)).alias("load"),
        when(~is_unmatched, col("component")).alias("settled_in"),
        when(is_unmatched, -1 - col("pivot"))
        .otherwise(col("component"))
        .alias("family"),
    )
    block_counts = node_groups.groupBy("family").agg(
        ceil(F.sum("load") / BLOCK_TOKENS).alias("parts")
    )
    block_id = xxhash64("family", pmod(xxhash64("node"), col("parts")))
    return (
        skew_aware_join(node_groups, block_counts, ["family"])
        .withColumn("block", block_id)
        .drop("family", "load", "parts")
    )


def _build_block_pairs(block_postings: DataFrame, folder: str) -> DataFrame:
    """Return the distinct block pairs that may contain candidates from different components.

    Blocks in a posting list's main component are never paired with each other, so the cost of a list scales
    with the blocks outside that component.
    """
    component = col("settled_in")
    signature_stats = block_postings.groupBy("signature").agg(
        F.max(when(component.isNotNull(), struct("postings", "settled_in")))[
            "settled_in"
        ].alias("main"),
        ceil(count("*") / BLOCKS_PER_SHARE).alias("shares"),
        (bool_or(component.isNull()) | (F.min(component) < F.max(component))).alias(
            "is_contested"
        ),
    )
    entries = materialize(
        skew_aware_join(
            block_postings, signature_stats.filter("is_contested"), ["signature"]
        ),
        folder,
    )
    non_main_entries = entries.filter("settled_in IS NULL OR settled_in != main")
    non_main_entries = non_main_entries.withColumn(
        "share", explode(expr("sequence(0L, shares - 1)"))
    )
    salted_entries = entries.withColumn("share", pmod("block", "shares"))
    return (
        non_main_entries.alias("x")
        .join(salted_entries.alias("y"), ["signature", "share"])
        .filter("x.size <= y.reach AND y.size <= x.reach")
        .filter(
            "(x.settled_in = y.settled_in) IS NOT TRUE AND (x.block != y.block OR x.is_mixed)"
        )
        .selectExpr(
            "least(x.block, y.block) AS left", "greatest(x.block, y.block) AS right"
        )
        .distinct()
    )


def _build_spanning_forests(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest connecting the components of similar sets in each ``pair`` (one or two blocks)."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["pair"].to_pylist(), batch["sets"])
    )
    for _, pair_rows in groupby(rows, itemgetter(0)):
        blocks = [token_sets.values for _, token_sets in pair_rows]
        left, right = blocks[0], blocks[-1]
        overlaps = _compute_intersection_sizes(
            left.field("tokens"), right.field("tokens")
        )
        sizes = left.field("size").to_numpy()[:, None], right.field("size").to_numpy()
        is_linked = _is_similar(overlaps, *sizes, threshold)
        a, b = np.nonzero(np.triu(is_linked, 1) if left is right else is_linked)
        if len(a):
            component_ids, codes = np.unique(
                np.append(left.field("component"), right.field("component")),
                return_inverse=True,
            )
            doc_counts = np.append(left.field("copies"), right.field("copies"))
            b = b + len(left)
            link_counts = np.bincount(
                codes[np.append(a, b)], doc_counts[np.append(b, a)], len(component_ids)
            ).astype(np.int64)
            roots = component_ids[
                label_components(codes[a], codes[b], len(component_ids))
            ]
            yield pa.record_batch(
                {"a": component_ids, "b": roots, "links": link_counts}
            ).filter(link_counts > 0)


def _compute_intersection_sizes(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying binary incidence matrices."""
    flattened = [flatten_list_array(left), flatten_list_array(right)]
    shared_tokens = np.intersect1d(flattened[0][0], flattened[1][0])
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_tokens), _COLUMNS_AT_ONCE):
        columns = shared_tokens[start : start + _COLUMNS_AT_ONCE]
        overlaps += (
            _build_incidence_matrix(*flattened[0], columns)
            @ _build_incidence_matrix(*flattened[1], columns).T
        ).astype(np.int64)
    return overlaps


def _build_incidence_matrix(
    tokens: np.ndarray, offsets: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    in_range_indices = np.flatnonzero((tokens >= columns[0]) & (tokens <= columns[-1]))
    column_indices = np.searchsorted(columns, tokens[in_range_indices])
    is_match = columns[column_indices] == tokens[in_range_indices]
    matrix = np.zeros((len(offsets) - 1, len(columns)), np.float32)
    matrix[
        np.searchsorted(offsets, in_range_indices[is_match], "right") - 1,
        column_indices[is_match],
    ] = 1
    return matrix
