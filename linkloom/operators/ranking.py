"""PageRank in the unnormalised form of Brin and Page (1998).

Each iteration sets a node's rank to ``(1 - d) + d * sum(rank / out_degree)`` over the pages linking
to it. Targets without a page are nodes too, and the rank of dangling nodes is not redistributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.ranks import DAMPING, damped, restart_probability
from linkloom.operators.graph import (
    GRAPH_COLUMNS,
    build_link_graph,
    graph_edges,
    graph_nodes,
    graph_ranks,
    empty_links,
    dedupe_graph_records,
)
from linkloom.operators.matrix import LinkMatrix, MessagePass
from linkloom.operators.network import EdgeLayout, Network
from linkloom.operators.report import quantize_ranks, sort_ranking, top_pages_by
from linkloom.runtime.skew import salted_join

# Minimum node count for array-based updates. Below it, Python task startup outweighs the gain.
MANY_NODES = 100_000


def validate_settings(iterations: int, damping: float = DAMPING) -> None:
    """Raise an error if the iteration count or damping factor is invalid."""
    if not isinstance(iterations, int) or iterations < 1:
        raise ValueError(
            f"iterations must be a whole number of at least 1, got {iterations!r}"
        )
    restart_probability(damping)


def attach_source_rank(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Join edges to ``ranks`` on their source, replacing any existing ``rank`` column."""
    return salted_join(
        edges.drop("rank"), ranks.selectExpr("title AS src", "rank"), "src"
    )


def edge_contributions(edges: DataFrame) -> DataFrame:
    """Split each page's rank evenly over its links."""
    return edges.withColumn("contribution", F.col("rank") / F.col("out_degree"))


def sum_inbound(contributions: DataFrame) -> DataFrame:
    """Sum contributions per target. Map-side aggregation handles skew from high in-degrees."""
    by_target = contributions.groupBy(F.col("dst").alias("title"))
    return by_target.agg(F.sum("contribution").alias("inbound"))


def merge_inbound(graph: DataFrame, inbound: DataFrame) -> DataFrame:
    """Full outer join ``inbound`` to the graph, keeping unlinked pages and missing targets."""
    return _join_links(inbound, graph).withColumn(
        "inbound", F.coalesce("inbound", F.lit(0.0))
    )


def _join_links(values: DataFrame, graph: DataFrame) -> DataFrame:
    merged = graph.select("title", "out_degree", "links").join(values, "title", "full")
    return merged.withColumns(
        {
            "out_degree": F.coalesce("out_degree", F.lit(0)),
            "links": F.coalesce("links", empty_links()),
        }
    )


def apply_damping(inbound: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute the new ``rank`` from ``inbound``, ignoring the node's previous rank."""
    return inbound.withColumn("rank", damped(F.col("inbound"), damping)).drop("inbound")


def pagerank_step(
    graph: DataFrame, damping: float = DAMPING, senders: DataFrame | None = None
) -> DataFrame:
    """Run one PageRank iteration, preserving the links so that steps can be chained.

    All records contribute rank, but the output is deduplicated by title. If ``graph`` is already
    deduplicated, pass the contributing records as ``senders``.
    """
    if senders is None:
        graph, senders = dedupe_graph_records(graph), graph
    merged = merge_inbound(graph, sum_inbound(edge_contributions(graph_edges(senders))))
    return apply_damping(merged, damping).select(*GRAPH_COLUMNS)


class PageRankUpdater:
    """Updates one or more rank vectors over a network, with one shuffle per iteration.

    ``damping`` maps each rank column to its damping factor. ``restart_weights`` holds the
    personalization vectors in those columns, keyed by ``id``; missing nodes have weight 0. Any
    other columns of ``restart_weights`` are keys that identify independent random walks.
    """

    def __init__(
        self,
        transitions: EdgeLayout,
        restart_weights: DataFrame,
        damping: Mapping[str, float],
    ):
        restarts = [
            (restart_probability(d) * F.col(rank)).alias(rank)
            for rank, d in damping.items()
        ]
        self._moves = transitions
        self._key = [
            column for column in restart_weights.columns if column not in damping
        ]
        self._restarts = restart_weights.select(*self._key, *restarts)
        self._followed = [
            d * F.col("share") * F.col(rank) for rank, d in damping.items()
        ]
        self._sums = [F.sum(rank).alias(rank) for rank in damping]

    @classmethod
    def uniform(
        cls, network: Network, damping: float, transitions: EdgeLayout | None = None
    ) -> PageRankUpdater:
        """Create an updater for standard PageRank, with uniform restart weights.

        If ``transitions`` is omitted, the network's edges must already have a ``share`` column.
        """
        transitions = transitions or network.layout(network.edges)
        return cls(transitions, network.constant("rank"), {"rank": damping})

    def update(self, ranks: DataFrame) -> DataFrame:
        contributions = self._moves.send(ranks).select(*self._key, *self._followed)
        return self._restarts.union(contributions).groupBy(*self._key).agg(*self._sums)


def pagerank(
    graph: DataFrame, iterations: int, damping: float = DAMPING, by: Sequence[str] = ()
) -> DataFrame:
    """Apply exactly ``iterations`` updates to the graph's ranks and return one row per node.

    The first iteration is computed while building the node table. Later ones shuffle only ranks
    keyed by node ID, without reshuffling the edges.
    """
    validate_settings(iterations, damping)
    if iterations == 1:
        return graph_ranks(apply_damping(graph_nodes(graph, by), damping), by)
    with Network.from_graph(graph, by) as network:
        return network.scratch.keep(
            graph_ranks(rank_network(network, iterations, damping), by)
        )


def rank_network(
    network: Network, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Run PageRank on a network built from a graph and return its nodes with their ``rank``."""
    validate_settings(iterations, damping)
    first_ranks = apply_damping(network.nodes, damping).select("id", "rank")
    if iterations > 1 and network.nodes.count() >= MANY_NODES:
        ranks = _update_in_blocks(network, first_ranks, iterations - 1, damping)
    else:
        updater = PageRankUpdater.uniform(network, damping)
        ranks = network.scratch.iterate(first_ranks, updater.update, iterations - 1)
    return network.nodes.drop("rank", "inbound").join(ranks, "id")


def _update_in_blocks(
    network: Network, ranks: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run standard PageRank on a block matrix; a node's state is its per-link share and rank."""
    restart = restart_probability(damping)
    update = MessagePass(
        lambda _, state: state[:1] * state[1:],
        lambda shares, inbound: np.vstack([shares, restart + damping * inbound]),
        kept_lanes=1,
    )
    matrix = LinkMatrix(network.nodes, network.edges, network.scratch)
    shares = network.edges.select("src", F.lit(0).alias("lane"), "share").distinct()
    entries = shares.union(ranks.select("id", F.lit(1), "rank")).toDF(
        "id", "lane", "value"
    )
    filled_entries = entries.withColumn("value", F.coalesce("value", F.lit(0.0)))
    state = matrix.run(matrix.state(filled_entries, lanes=2), [update] * iterations)
    return matrix.rows(state).selectExpr("id", "lanes[1] AS rank")


def advance_graph(
    graph: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Run ``pagerank`` and join the links back, so that the result has the graph schema."""
    if iterations == 1:
        return pagerank_step(graph, damping)
    ranks = pagerank(graph, iterations, damping)
    return _join_links(ranks, dedupe_graph_records(graph)).select(*GRAPH_COLUMNS)


def rank_pages(
    lines: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Run PageRank on a dump and return the sorted ranking."""
    return sort_ranking(
        quantize_ranks(pagerank(build_link_graph(lines), iterations, damping))
    )


def rank_each_corpus(
    lines: DataFrame, iterations: int = 1, damping: float = DAMPING, by: str = "corpus"
) -> DataFrame:
    """Rank several dumps independently in one job, returning one row per corpus and node."""
    return pagerank(build_link_graph(lines, [by]), iterations, damping, [by])


def rank_corpora(
    lines: DataFrame, by: str = "corpus", iterations: int = 1, k: int = 10
) -> DataFrame:
    """Return the top ``k`` pages of each corpus."""
    return top_pages_by(
        quantize_ranks(rank_each_corpus(lines, iterations, by=by)), by, k
    )
