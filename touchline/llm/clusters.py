"""Connected-component clustering shared by the two near-duplicate operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from touchline.operators.components import connected_components
from touchline.operators.skew import skew_aware_join
from touchline.session import materialize


def assign_cluster_leaders(
    nodes: DataFrame, edges: DataFrame, folder: str
) -> DataFrame:
    """Merge ``component`` ids connected by ``edges`` (columns ``a`` and ``b``) and assign each cluster a ``leader``.

    The leader is the minimum ``smallest`` value in the cluster. The result is backed by tables under ``folder``.
    """
    if not edges.isEmpty():
        merged = connected_components(edges, "a", "b", folder=folder).selectExpr(
            "id AS component", "component AS into"
        )
        nodes = skew_aware_join(
            materialize(nodes, folder), merged, ["component"], "left"
        )
        nodes = nodes.withColumn("component", coalesce("into", "component")).drop(
            "into"
        )
    nodes = materialize(nodes, folder)
    return skew_aware_join(
        nodes,
        nodes.groupBy("component").agg(F.min("smallest").alias("leader")),
        ["component"],
    )
