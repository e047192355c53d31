"""Louvain community detection on the link graph."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.chance import uniform
from linkloom.operators import cells
from linkloom.operators.cells import Cells
from linkloom.operators.matrix import (
    BOTH_WAYS,
    NEIGHBOUR_WIDTH,
    OWN,
    Block,
    LinkMatrix,
    Message,
    ReceivedMessages,
)
from linkloom.operators.network import Network, relabel_members
from linkloom.runtime.ordering import with_position
from linkloom.runtime.scratch import STEPS_PER_SAVE, Scratch, freeing_shuffles

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# If all nodes moved at once, neighbours would oscillate between each other's communities.
MOVE_PROBABILITY = 0.6

# Move eligibility takes one bit per sweep; this many bits are packed into each lane.
_SWEEPS_PER_LANE = 32


def find_communities(
    pairs: DataFrame, sweeps: int = 5, min_gain: float = 0.03
) -> DataFrame:
    """Assign each node a ``community``, named by its first title, using parallel Louvain.

    Each level runs ``sweeps`` passes that move nodes to the neighbouring community with the highest
    modularity gain, then aggregates each community into one node. This repeats until a level gains
    less than ``min_gain``. Integer weights and hash-based randomness make the result deterministic.
    """
    with Network.from_pairs(pairs) as network:
        scratch = network.scratch
        matrix = LinkMatrix.of_neighbours(
            network.nodes, network.links_between_pages(), scratch
        )
        volumes = matrix.rows(matrix.filled(lambda block: block.degrees(*BOTH_WAYS)))
        volumes = scratch.save(volumes.selectExpr("id", "bigint(lanes[0]) AS volume"))
        # Label nodes by their position in id order, which sorts like the id but is far more compact.
        pages = with_position(volumes, ["id"])
        nodes = pages.selectExpr("id", "id AS seed", "position AS label", "volume")
        total_weight = volumes.agg(F.sum("volume")).first()[0]
        modularity, gain, levels, edges = (
            _modularity(nodes, 0, total_weight),
            float("inf"),
            [],
            None,
        )
        while total_weight and gain >= min_gain:
            if levels:
                matrix = LinkMatrix(
                    nodes, edges, scratch, NEIGHBOUR_WIDTH, merge=np.add
                )
            state = _move_nodes(matrix, nodes, total_weight, sweeps, scratch)
            cut_edges = matrix.links(
                state, _aggregate_edge_weights, "src BIGINT, dst BIGINT, weight BIGINT"
            )
            edges = scratch.save(cut_edges, replacing=edges)
            labels = matrix.rows(state, "BIGINT").selectExpr("id", "lanes[0] AS label")
            labels = scratch.save(labels, replacing=state)
            nodes = scratch.save(_aggregate_nodes(nodes, labels), replacing=nodes)
            internal_weight = total_weight - 2 * (
                edges.agg(F.sum("weight")).first()[0] or 0
            )
            gain = _modularity(nodes, internal_weight, total_weight) - modularity
            if gain <= 0:
                break
            modularity += gain
            levels.append(labels)
        members = (
            levels.pop() if levels else network.nodes.selectExpr("id", "id AS label")
        )
        for labels in reversed(levels):
            members = scratch.save(relabel_members(labels, members), replacing=members)
        return scratch.keep(network.name_groups(members, "community"))


def _modularity(
    nodes: DataFrame, internal_weight: int, total_weight: int | None
) -> float:
    """Compute modularity with one community per node, given the total intra-community weight."""
    if not total_weight:
        return 0.0
    volume = F.col("volume").cast("decimal(18, 0)")
    (sum_of_squares,) = nodes.agg(F.sum(volume * volume)).first()
    return internal_weight / total_weight - int(sum_of_squares) / total_weight**2


def _aggregate_nodes(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge each community into one node, keeping the ``seed`` of the node its label came from."""
    members = nodes.select("id", "volume").join(labels, "id")
    merged = members.groupBy("label").agg(F.sum("volume").alias("volume"))
    return merged.join(nodes.select("label", "seed"), "label").withColumn(
        "id", F.col("label")
    )


def _aggregate_edge_weights(
    near: np.ndarray, far: np.ndarray, weights: np.ndarray
) -> Cells:
    """Sum a block's edge weights for each unordered pair of distinct labels."""
    (low,), (high,) = np.minimum(near, far), np.maximum(near, far)
    return cells.summed(cells.taken((low, high, weights), low != high))


def _move_nodes(
    matrix: LinkMatrix,
    nodes: DataFrame,
    total_weight: int,
    sweeps: int,
    scratch: Scratch,
) -> DataFrame:
    """Run ``sweeps`` local-moving passes from singleton communities and return the label state."""
    lanes = [F.col("label"), F.col("volume"), *_generate_move_masks(sweeps)]
    state = matrix.state(nodes.select("id", F.posexplode(F.array(*lanes))), len(lanes))
    state = matrix.apply(state, _init_communities)
    checkpoint = None
    with freeing_shuffles(scratch.spark):
        for sweep in range(sweeps):
            if sweep and sweep % STEPS_PER_SAVE == 0:
                state = checkpoint = scratch.save(state, replacing=checkpoint)
            candidates = matrix.apply(
                matrix.relay(state, cells.add_totals), _send_community_candidates
            )
            state = matrix.apply(
                candidates, partial(_choose_community, total_weight, sweep)
            )
        labels = matrix.relay(state.filter(F.col("tile") == OWN), _emit_labels)
        return scratch.save(labels, replacing=checkpoint)


def _generate_move_masks(sweeps: int) -> Iterator[Column]:
    """Yield bitmask columns that mark the sweeps in which a node may move."""
    for offset in range(0, sweeps, _SWEEPS_PER_LANE):
        yield sum(
            (uniform("seed", F.lit(offset + bit)) < MOVE_PROBABILITY).cast("long")
            * (1 << bit)
            for bit in range(min(_SWEEPS_PER_LANE, sweeps - offset))
        )


def _init_communities(block: Block, received: ReceivedMessages) -> Iterator[Message]:
    (state,) = received[OWN]
    return _request_community_volumes(block, *state)


def _request_community_volumes(
    block: Block, labels: np.ndarray, volumes: np.ndarray, *move_masks: np.ndarray
) -> Iterator[Message]:
    """Carry the node state forward and request the total volume of each node's community."""
    yield block.number, OWN, cells.compress(labels, volumes, *move_masks)
    yield from cells.ask_totals(block, labels, volumes)


def _send_community_candidates(
    block: Block, received: ReceivedMessages
) -> Iterator[Message]:
    """Send each node's community label and total community volume to its neighbours."""
    labels, *_ = cells.decompress(received[OWN])
    totals = cells.read_totals(block, received, labels)
    yield block.number, OWN, cells.compress(totals) + received[OWN]
    candidates = np.arange(len(labels)), labels, np.ones_like(labels), totals
    yield from cells.send(block, candidates, BOTH_WAYS)


def _choose_community(
    total_weight: int, sweep: int, block: Block, received: ReceivedMessages
) -> Iterator[Message]:
    """Move eligible nodes to the highest-gain community. Ties favour the current, then highest, label."""
    current_totals, labels, volumes, *move_masks = cells.decompress(received[OWN])
    volume_fractions = volumes / total_weight
    best_labels = np.full(len(labels), -1)
    stay_gains = -volume_fractions * (current_totals - volumes)
    best_gains = np.full(len(labels), -np.inf)
    for nodes, candidates, weights, totals in cells.receive(block, received, BOTH_WAYS):
        is_current = candidates == labels[nodes]
        gains = weights - volume_fractions[nodes] * (
            totals - is_current * volumes[nodes]
        )
        stay_gains[nodes[is_current]] = gains[is_current]
        np.maximum.at(best_gains, nodes, gains)
        is_best = (gains == best_gains[nodes]) & (gains > stay_gains[nodes])
        np.maximum.at(best_labels, nodes[is_best], candidates[is_best])
    lane, bit = divmod(sweep, _SWEEPS_PER_LANE)
    should_move = (best_labels >= 0) & (move_masks[lane] & (1 << bit) > 0)
    return _request_community_volumes(
        block, np.where(should_move, best_labels, labels), volumes, *move_masks
    )


def _emit_labels(number: int, received: ReceivedMessages) -> Iterator[Message]:
    labels, *_ = cells.decompress(received[OWN])
    yield number, OWN, [np.atleast_2d(labels)]
