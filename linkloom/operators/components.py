"""Weakly connected components, strongly connected components (SCCs) and bow-tie decomposition."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.chains import prune_dangling_chains
from linkloom.operators.flooding import MinLabelPropagator
from linkloom.operators.matrix import (
    BACKWARD,
    BOTH_WAYS,
    FORWARD,
    LinkMatrix,
    MessagePass,
)
from linkloom.operators.network import (
    Network,
    join_endpoint_values,
    symmetrize_edges,
    relabel_members,
    reverse_edges,
)
from linkloom.operators.paths import fewest_clicks
from linkloom.runtime.scratch import STEPS_PER_SAVE, Scratch
from linkloom.runtime.skew import salted_join

# Hop limit for contracting nodes into the centre. Farther nodes are left to the full SCC search.
CENTRE_HOPS = 10

# Trimming continues while each pass retains less than this fraction of the edges.
TRIM_RATIO_THRESHOLD = 0.9


def label_weak_components(pairs: DataFrame) -> DataFrame:
    """Assign each node its weakly connected ``component``, named by its first title."""
    with Network.from_pairs(pairs) as network:
        labels = merge_connected(network.links_between_pages(), network.scratch)
        components = network.name_groups(
            _fill_missing_labels(network, labels), "component"
        )
        return network.scratch.keep(components)


def label_strong_components(pairs: DataFrame) -> DataFrame:
    """Assign each node its SCC and flag the components that are rank sinks."""
    with Network.from_pairs(pairs) as full_network:
        network, contracted = _contract_centre(full_network)
        labels = _compute_strong_labels(network, contracted)
        sink_flags = (
            join_endpoint_values(network.edges.select("src", "dst"), labels)
            .groupBy(F.col("src_label").alias("label"))
            .agg(F.expr("bool_and(src_label = dst_label) AS traps_rank"))
        )
        components = network.name_groups(labels, "component", sink_flags).fillna(
            {"traps_rank": False}
        )
        return network.scratch.keep(components)


def label_bow_tie(pairs: DataFrame) -> DataFrame:
    """Assign each node a bow-tie ``zone`` relative to the largest SCC (Broder et al., 2000)."""
    with Network.from_pairs(pairs) as full_network:
        network, contracted = _contract_centre(full_network)
        labels = _compute_strong_labels(network, contracted)
        largest_scc = (
            network.titled(labels)
            .groupBy("label")
            .agg(F.count("*").alias("size"), F.min("title").alias("first_title"))
            .orderBy(F.desc("size"), "first_title")
            .limit(1)
        )
        scratch = network.scratch
        links = network.links_between_pages()
        remaining = labels.join(contracted, "id", "anti")
        core = scratch.save(remaining.join(largest_scc, "label", "semi").select("id"))
        weak_labels = scratch.save(merge_connected(links, scratch))
        attached = weak_labels.join(
            weak_labels.join(core, "id").select("label").limit(1), "label", "semi"
        )
        zone = (
            F.when(F.col("clicks_out") == 0, "core")
            .when(F.col("clicks_in") > 0, "in")
            .when(F.col("clicks_out") > 0, "out")
            .when(F.col("label").isNotNull(), "attached")
            .otherwise("apart")
        )
        zones = (
            network.nodes.select("id")
            .join(attached, "id", "left")
            .join(fewest_clicks(links, core).toDF("id", "clicks_out"), "id", "left")
            .join(
                fewest_clicks(reverse_edges(links), core).toDF("id", "clicks_in"),
                "id",
                "left",
            )
            .select("id", zone.alias("zone"))
        )
        pages = network.titled(contracted, "left").selectExpr(
            "title", "coalesce(label, id) AS id"
        )
        return scratch.keep(
            salted_join(scratch.save(pages), zones, "id").select("title", "zone")
        )


def _contract_centre(network: Network) -> tuple[Network, DataFrame]:
    """Contract the best-connected node (the centre) with nearby nodes mutually reachable with it.

    These nodes are in the centre's SCC, so reachability is preserved while most of a wiki's links
    are eliminated. Also returns each contracted node's ``id``, with the centre as its ``label``.
    """
    reach_pass = MessagePass(
        lambda _, flags: flags,
        lambda flags, forward, backward: flags | np.stack([forward[0], backward[1]]),
        BOTH_WAYS,
        kept_lanes=2,
        combine=np.maximum,
    )
    edges = network.edges.select("src", "dst")
    if edges.isEmpty():
        return network, edges.toDF("id", "label")
    with Scratch(edges.sparkSession) as search_scratch:
        matrix = LinkMatrix(
            network.nodes, network.links_between_pages(), search_scratch
        )
        degree_products = matrix.filled(
            lambda block: block.degrees(FORWARD) * block.degrees(BACKWARD)
        )
        centre = matrix.rows(degree_products).orderBy(F.desc("lanes"), "id").first().id
        initial_state = matrix.filled(
            lambda block: np.array([block.ids == centre] * 2, np.int8)
        )
        flags = matrix.rows(
            matrix.run(initial_state, [reach_pass] * CENTRE_HOPS), "TINYINT"
        )
        members = flags.filter((F.array_min("lanes") == 1) & (F.col("id") != centre))
        contracted = search_scratch.keep(
            members.select("id", F.lit(centre).cast("long").alias("label"))
        )
    for endpoint in ("src", "dst"):
        joined = salted_join(
            edges, contracted.toDF(endpoint, "label"), endpoint, "left"
        )
        remapped = joined.withColumn(endpoint, F.coalesce("label", endpoint)).select(
            "src", "dst"
        )
        edges = network.scratch.save(remapped.distinct(), replacing=edges)
    return replace(network, edges=edges), contracted


def merge_connected(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each edge endpoint the ``label`` of its connected component.

    Nodes are contracted into the lowest nearby id, and the result is solved recursively. Ids are
    hashes, so even a long chain shrinks severalfold per level and the recursion stays shallow.
    """
    if edges.isEmpty():
        return edges.toDF("id", "label")
    with Scratch(scratch.spark) as level_scratch:
        labels = level_scratch.keep(
            MinLabelPropagator(edges, {"label": F.lit(True)}, level_scratch).after(
                STEPS_PER_SAVE
            )
        )
    cut_edges = (
        join_endpoint_values(edges, labels)
        .filter("src_label <> dst_label")
        .selectExpr(
            "least(src_label, dst_label) AS src",
            "greatest(src_label, dst_label) AS dst",
        )
    )
    return relabel_members(
        labels, merge_connected(scratch.save(cut_edges.distinct()), scratch)
    )


def _compute_strong_labels(network: Network, contracted: DataFrame) -> DataFrame:
    """Assign every node its SCC ``label``. The ``contracted`` nodes inherit their centre's label.

    A node whose minimum upstream and downstream ids match belongs to that id's SCC. Nodes that
    differ on either id cannot share an SCC, so the edges between them are dropped and label
    propagation is rerun on all remaining subgraphs at once.
    """
    edges = prune_dangling_chains(network.links_between_pages(), network.scratch)
    labels = edges.limit(0).toDF("id", "label")
    directions = {"upstream": F.col("forward"), "downstream": ~F.col("forward")}
    while not edges.isEmpty():
        with Scratch(edges.sparkSession) as level_scratch:
            min_ids = level_scratch.keep(
                MinLabelPropagator(edges, directions, level_scratch).to_the_end()
            )
        labels = labels.union(
            min_ids.filter("upstream = downstream").select("id", "upstream")
        )
        unresolved = join_endpoint_values(
            edges, min_ids.filter("upstream <> downstream")
        ).filter("src_upstream = dst_upstream AND src_downstream = dst_downstream")
        remaining = network.scratch.save(
            unresolved.select("src", "dst"), replacing=edges
        )
        edges = _trim(remaining, network.scratch)
    labels = labels.union(relabel_members(contracted, labels))
    return network.scratch.save(_fill_missing_labels(network, labels))


def _trim(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop source and sink nodes, which lie on no cycle, until a pass removes too few edges."""
    num_edges = edges.count()
    prev_num_edges = float("inf")
    while 0 < num_edges < TRIM_RATIO_THRESHOLD * prev_num_edges:
        by_node = symmetrize_edges(edges, "forward").groupBy(F.col("src").alias("id"))
        internal_nodes = by_node.agg(
            F.expr("min(forward) < max(forward) AS passable")
        ).filter("passable")
        edges = scratch.save(
            join_endpoint_values(edges, internal_nodes).select("src", "dst"),
            replacing=edges,
        )
        num_edges, prev_num_edges = edges.count(), num_edges
    return edges


def _fill_missing_labels(network: Network, labels: DataFrame) -> DataFrame:
    """Label each unlabelled node with its own id, making it a singleton component."""
    labelled = network.nodes.select("id").join(labels, "id", "left")
    return labelled.select("id", F.coalesce("label", "id").alias("label"))
