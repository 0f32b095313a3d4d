"""Iterative graph algorithms. State is materialized to shared storage, so it survives executor loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from shoptrail.operators.hot_keys import with_group_aggregate, with_shards
from shoptrail.sources.scratch import materialize

EDGES_PER_SHARD = 1_000_000
_ITERATIONS_PER_PLAN = 5


def propagate_values(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Iterate ``value = base + sum(weight * value of source)`` synchronously over all nodes.

    ``nodes`` has ``node``, its initial ``value`` and its ``base``; ``edges`` has ``source``, ``target`` and
    ``weight``. Returns ``node`` and ``value``. The outgoing edges of a high-degree node are sharded, and
    the node's value is replicated to each shard.
    """
    edges = materialize(
        with_shards(edges, "source", edges_per_shard, spread_by="target"), "edges"
    )
    high_degree_nodes = (
        edges.filter(col("shards") > 1)
        .select(col("source").alias("node"), "shards")
        .distinct()
    )
    nodes = materialize(
        nodes.join(high_degree_nodes, "node", "left").fillna(1, ["shards"]), "nodes"
    )
    base_values = nodes.selectExpr("node", "base AS value", "shards")

    state = nodes
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            state = materialize(state, "values")
        source_values = state.selectExpr(
            "node AS source", "value", "explode(sequence(0, shards - 1)) AS shard"
        )
        contributions = source_values.join(edges, ["source", "shard"]).selectExpr(
            "target", "value * weight", "1"
        )
        state = (
            base_values.union(contributions)
            .groupBy("node")
            .agg(F.sum("value").alias("value"), F.max("shards").alias("shards"))
        )
    return state.select("node", "value")


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to ``root``, the smallest node in its component.

    Roots themselves are omitted. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014) until the graph is a star forest. Path lengths
    shrink geometrically, and the number of edges never grows.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges), "links")
        edges = materialize(_small_star(edges), "links")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, roots)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), count("*").alias("edges")
    )
    return degrees.filter("roots > 0 AND edges > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    return (
        with_group_aggregate(
            symmetric_edges,
            ["centre"],
            "smallest",
            F.min,
            "neighbour",
            salt_by="neighbour",
        )
        .filter("neighbour > centre")
        .selectExpr("neighbour AS node", "least(centre, smallest) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        with_group_aggregate(edges, ["node"], "smallest", F.min, "root", salt_by="root")
        .selectExpr("IF(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )
