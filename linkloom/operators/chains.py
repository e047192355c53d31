"""Chain contraction and pruning by pointer jumping, which avoids one iteration per link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.network import degrees, reverse_edges
from linkloom.runtime.scratch import Scratch
from linkloom.runtime.skew import HotKeys, salted_join


def contract_chains(
    links: DataFrame, start_nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return edges weighted by ``length`` that preserve the distances from ``start_nodes``.

    A link inside a chain is replaced by a shortcut from its head. The edge count never increases.
    """
    chains = _trace_back(links, start_nodes.select("id"), scratch)
    non_chain_links = links.join(
        chains.selectExpr("tail AS src", "dst"), ["src", "dst"], "anti"
    )
    shortcuts = chains.filter("prior IS NULL").select("src", "dst", "length")
    return shortcuts.unionByName(non_chain_links.withColumn("length", F.lit(1)))


def prune_trees(neighbours: DataFrame, scratch: Scratch) -> DataFrame:
    """Iteratively remove degree-1 nodes from a symmetric edge list until none remain.

    Each leaf is removed along with its entire chain, so every iteration halves the leaf count.
    """
    hot_keys = HotKeys.find(neighbours, ["src"])
    remaining = neighbours.select("src", "dst")
    while True:
        leaves = scratch.save(degrees(remaining).filter("degree = 1").select("id"))
        if leaves.isEmpty():
            return remaining
        chains = _trace_back(remaining, leaves, scratch)
        dangling = leaves.union(
            chains.join(leaves.toDF("src"), "src", "semi").select("tail")
        )
        dangling = scratch.save(dangling, replacing=chains)
        pruned = remaining
        for endpoint in ("src", "dst"):
            pruned = salted_join(
                pruned, dangling.toDF(endpoint), endpoint, "anti", hot_keys
            )
        remaining = scratch.save(pruned.select("src", "dst"), replacing=remaining)


def prune_dangling_chains(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Remove directed chains that start at a source or end at a sink, as they lie on no cycle."""
    for _ in ("beginnings", "ends"):
        targets = links.selectExpr("dst AS id").distinct()
        chains = _trace_back(links, targets.limit(0), scratch, most_sources=1)
        dangling = salted_join(chains, targets.toDF("src"), "src", "anti")
        remaining = links.join(
            dangling.selectExpr("tail AS src", "dst"), ["src", "dst"], "anti"
        )
        links = scratch.save(reverse_edges(remaining), replacing=chains)
    return links


def _trace_back(
    links: DataFrame, start_nodes: DataFrame, scratch: Scratch, most_sources: int = 2
) -> DataFrame:
    """Trace each link ``tail, dst`` that has exactly one predecessor, ignoring its reverse edge.

    Each is followed backwards while the predecessor is unique, but not past a start node, ending
    at ``src``, ``length`` hops from ``dst``. The traced length doubles per iteration. ``prior``,
    the node before ``src``, ends up null, except on or downstream of a cycle with no entry edge.
    """
    in_stats = links.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("in_degree"),
        F.array(F.min("src"), F.max("src")).alias("sources"),
    )
    candidates = in_stats.filter(F.col("in_degree") <= most_sources).join(
        start_nodes, "id", "anti"
    )
    chains = scratch.save(
        salted_join(links, candidates.withColumnRenamed("id", "src"), "src")
        .withColumn(
            "ways_in", F.array_remove(F.array_distinct("sources"), F.col("dst"))
        )
        .filter("size(ways_in) = 1")
        .selectExpr(
            "src AS tail", "dst", "src", "1L AS length", "get(ways_in, 0) AS prior"
        )
    )
    prev_num_active = 0
    while (num_active := chains.filter("prior IS NOT NULL").count()) not in (
        0,
        prev_num_active,
    ):
        upstream = chains.toDF("prior", "src", "origin", "lead", "next_prior")
        extended = salted_join(
            chains.filter("prior IS NOT NULL"), upstream, ["prior", "src"], "left"
        )
        extended = extended.selectExpr(
            "tail",
            "dst",
            "coalesce(origin, prior)",
            "length + coalesce(lead, 1)",
            "next_prior",
        )
        chains = scratch.save(
            chains.filter("prior IS NULL").union(extended), replacing=chains
        )
        prev_num_active = num_active
    return chains
