"""Triangle counting on the undirected link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.network import (
    Network,
    join_endpoint_values,
    symmetrize_edges,
    degrees,
    orient_edges,
)
from linkloom.runtime.scratch import materialize
from linkloom.runtime.skew import HotKeys, salted_join


def count_triangles(link_pairs: DataFrame) -> DataFrame:
    """Return each node's ``neighbours``, ``triangles`` and local ``clustering`` coefficient."""
    with Network.from_pairs(link_pairs, save_edges=False) as network:
        return network.scratch.keep(count_network_triangles(network).drop("id"))


def count_network_triangles(network: Network) -> DataFrame:
    """Count triangles per node, enumerating each triangle once from its lowest-degree vertex.

    Edges are oriented from lower to higher degree, with ties broken by ID. This bounds every
    adjacency list by ``sqrt(2 * num_edges)`` and gives hubs the shortest lists. Lists are sorted
    in the same order, so each neighbour only needs to be checked against the entries after it.
    """
    undirected_edges = network.couples()
    node_degrees = materialize(degrees(symmetrize_edges(undirected_edges)))
    hot_keys = HotKeys.find(node_degrees, ["id"], size="degree")
    oriented_edges = orient_edges(
        join_endpoint_values(undirected_edges, node_degrees, hot_keys),
        F.expr("src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"),
        F.greatest("src_degree", "dst_degree").alias("degree"),
    )
    sorted_neighbours = F.sort_array(
        F.collect_list(F.struct("degree", "dst"))
    ).getField("dst")
    adjacency = materialize(
        oriented_edges.groupBy("src").agg(sorted_neighbours.alias("above"))
    )
    candidates = (
        adjacency.select("*", F.posexplode("above").alias("place", "dst"))
        .filter("place + 1 < size(above)")
        .selectExpr("src", "dst", "slice(above, place + 2, size(above)) AS later")
    )
    triangle_counts = (
        salted_join(
            candidates,
            adjacency.toDF("dst", "above").hint("merge"),
            "dst",
            hot=hot_keys,
        )
        .select(
            "src", "dst", F.explode(F.array_intersect("later", "above")).alias("apex")
        )
        .select(F.explode(F.array("src", "dst", "apex")).alias("id"))
        .groupBy("id")
        .count()
    )
    nodes = (
        network.titled(node_degrees.join(triangle_counts, "id", "left"), "left")
        .selectExpr("id", "title", "degree AS neighbours", "count AS triangles")
        .fillna(0, ["neighbours", "triangles"])
    )
    max_triangles = F.col("neighbours") * (F.col("neighbours") - 1.0) / 2
    clustering = F.when(
        max_triangles > 0, F.col("triangles") / max_triangles
    ).otherwise(0.0)
    return nodes.withColumn("clustering", clustering)
