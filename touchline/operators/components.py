"""Connected components by iterative graph contraction.

Each iteration repartitions the edges to co-locate an id's neighbours, merges the connected ids within
each block of edges, and links the merged groups that share an id. These links form the next, much
smaller graph. A group's root is its member with the lowest hash, reseeded in every iteration, so
the number of iterations is logarithmic in a component's size regardless of its shape or ids.

Blocks have a fixed size and any division into blocks gives the same components. A hub with a third
of all edges is simply spread over many blocks.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from touchline.operators.skew import HotKeys, find_hot_keys, skew_aware_join
from touchline.session import materialize, scratch_folder, register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_BLOCK = 500_000

# The edges of a hub (a high-degree node) are salted across this many shuffle keys.
_HUB_SALT_BUCKETS = 4096


def connected_components(
    edges: DataFrame,
    source: str,
    target: str,
    edges_per_block: int = EDGES_PER_BLOCK,
    folder: str | None = None,
) -> DataFrame:
    """Label each string or integer node ``id`` with its ``component`` (smallest member id) and component ``size``.

    Edge direction and duplicates do not matter. Edges with a null endpoint are ignored. The result is
    materialized under ``folder``, which defaults to the shared folder.
    """
    edges = edges.select(col(source).alias("a"), col(target).alias("b")).dropna()
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        parent_mappings = []
        for seed in itertools.count():
            members = materialize(
                _contract_edges(edges, seed, edges_per_block), scratch_dir
            )
            parent_mappings.append(
                members.filter("root = parent").select("id", "parent")
            )
            edges = members.filter("root != parent").select(
                col("root").alias("a"), col("parent").alias("b")
            )
            if edges.isEmpty():
                break

        labels = parent_mappings.pop()
        for parent_mapping in reversed(parent_mappings):
            ancestor_mapping = labels.select(
                col("id").alias("parent"), col("parent").alias("ancestor")
            )
            joined = skew_aware_join(
                parent_mapping, ancestor_mapping, ["parent"], "left"
            )
            labels = materialize(
                joined.select("id", coalesce("ancestor", "parent").alias("parent")),
                scratch_dir,
            )

        component_stats = labels.groupBy("parent").agg(
            F.min("id").alias("component"), count("*").alias("size")
        )
        return materialize(
            skew_aware_join(labels, component_stats, ["parent"]).drop("parent"), folder
        )


def _contract_edges(edges: DataFrame, seed: int, edges_per_block: int) -> DataFrame:
    """Return each ``id`` with every block-local ``root`` assigned to it, and the smallest of them as ``parent``."""
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    bidirectional_edges = inline(array(struct("a", "b"), reversed_edge))
    hubs = find_hot_keys(["a"], edges.select(bidirectional_edges))
    id_type = edges.dtypes[0][1]

    def salt_hub_edges(route: HotKeys, edges: DataFrame) -> DataFrame:
        return (
            edges.distinct().withColumn("share", pmod(xxhash64("b"), _HUB_SALT_BUCKETS))
            if route
            else edges
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_find_block_roots, _iter_blocks(batches, edges_per_block))

    return (
        hubs.per_route(
            salt_hub_edges, edges.select(bidirectional_edges, lit(0).alias("share"))
        )
        .repartition("a", "share")
        .sortWithinPartitions("a", "b")
        .select(
            "a",
            "b",
            *(
                xxhash64(lit(seed), endpoint).alias(f"rank_{endpoint}")
                for endpoint in "ab"
            ),
        )
        .mapInArrow(contract_partition, f"id {id_type}, root {id_type}")
        .repartition("id")
        .distinct()
        .withColumn("parent", F.min("root").over(Window.partitionBy("id")))
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) >= block_size:
            yield table.slice(0, block_size)
            table = table.slice(block_size)
        pending = table.to_batches() if len(table) else []
    if pending:
        yield pa.Table.from_batches(pending)


def _find_block_roots(block: pa.Table) -> pa.RecordBatch:
    """Map each id in a block to the lowest-ranked id reachable through the block's edges."""
    endpoints = (
        pa.chunked_array(block["a"].chunks + block["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [block["rank_a"].to_numpy(), block["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[codes], 2)
    ids = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"id": ids, "root": ids.take(label_components(src, dst, len(ranks)))}
    )


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the lowest node connected to it by the ``src``-``dst`` edges."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
