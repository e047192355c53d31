"""K-core decomposition of the link graph, treating links as undirected."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators import cells
from linkloom.operators.cells import REPORT
from linkloom.operators.chains import prune_trees
from linkloom.operators.matrix import (
    BOTH_WAYS,
    OWN,
    PASSES_PER_SAVE,
    Block,
    LinkMatrix,
    Message,
    ReceivedMessages,
)
from linkloom.operators.network import (
    Network,
    symmetrize_edges,
    degrees,
    add_self_loops,
)
from linkloom.runtime.scratch import Scratch, freeing_shuffles

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECOUNTS_PER_PHASE = 3
WATCHED_LEVELS = 6

# Estimates are floored at this level, which represents the fringe: all nodes outside the 3-core.
_FRINGE = 2


def find_core_numbers(pairs: DataFrame) -> DataFrame:
    """Compute each node's ``core_number``: the largest k for which it lies in the k-core.

    A node's estimate k starts at its degree and decreases while fewer than k neighbours have an
    estimate of at least k (Montresor, De Pellegrini and Miorandi, 2013). A few full recounts handle
    the large decrements. The many small ones that follow are tracked with counters, so only deltas
    are sent. Updates would cross chains and trees one node at a time, so these are separated from
    the 2-core afterwards, using the links outside the 3-core (at most two per node).
    """
    with Network.from_pairs(pairs) as network:
        scratch = network.scratch
        matrix = LinkMatrix.of_neighbours(
            network.nodes, network.links_between_pages(), scratch
        )
        state = matrix.apply(
            _iterate_until_converged(matrix, scratch), _emit_core_numbers
        )
        cores = matrix.rows(state, "BIGINT").selectExpr("id", "lanes[1] AS core")
        fringe_links = matrix.links(
            state, _select_fringe_links, "src BIGINT, dst BIGINT, anchored BOOLEAN"
        )
        fringe_cores = _compute_fringe_cores(scratch.save(fringe_links), scratch)
        nodes = network.titled(cores.hint("merge")).join(fringe_cores, "id", "left")
        core_number = (
            f"int(if(core > {_FRINGE}, core, coalesce(fringe_core, 0))) AS core_number"
        )
        return scratch.keep(nodes.selectExpr("title", core_number))


def _iterate_until_converged(matrix: LinkMatrix, scratch: Scratch) -> DataFrame:
    """Lower estimates until convergence, starting a new phase if any drops below all watched levels."""
    tile = F.col("tile")
    state = matrix.constant(_FRINGE)
    steps = [_init_estimates]
    with freeing_shuffles(scratch.spark):
        while True:
            if steps:
                steps += [_compute_h_index] * RECOUNTS_PER_PHASE
            steps += [_propagate_decrements] * max(PASSES_PER_SAVE - len(steps), 1)
            state = scratch.save(reduce(matrix.apply, steps, state), replacing=state)
            if not state.filter(tile > OWN).isEmpty():
                steps = []
            elif not state.filter(tile == REPORT).isEmpty():
                steps = [_resume_estimates]
            else:
                return state


def _init_estimates(block: Block, received: ReceivedMessages) -> Iterator[Message]:
    ((floor,),) = received[OWN]
    return _send_estimates(
        block, np.maximum(block.degrees(*BOTH_WAYS).astype(np.int64), floor)
    )


def _resume_estimates(block: Block, received: ReceivedMessages) -> Iterator[Message]:
    return _send_estimates(block, _get_estimates(received))


def _send_estimates(block: Block, estimates: np.ndarray) -> Iterator[Message]:
    """Store the estimates as upper bounds, reset decrements and counts, and notify neighbours."""
    counts = np.zeros((WATCHED_LEVELS, len(estimates)), np.int64)
    yield block.number, OWN, cells.compress(
        estimates, np.zeros_like(estimates), *counts
    )
    active = np.flatnonzero(estimates > _FRINGE)
    yield from cells.send(
        block, (active, estimates[active], np.ones_like(active)), BOTH_WAYS
    )


def _compute_h_index(block: Block, received: ReceivedMessages) -> Iterator[Message]:
    """Compute the h-index of neighbour estimates, using one cell per level rather than per neighbour."""
    estimates = np.full(len(block.ids), _FRINGE)
    for nodes, levels, counts in cells.receive(block, received, BOTH_WAYS):
        cumulative = np.cumsum(counts)
        at_or_above = (
            cumulative[np.searchsorted(nodes, nodes, "right") - 1] - cumulative + counts
        )
        np.maximum.at(estimates, nodes, np.minimum(levels, at_or_above))
    return _send_estimates(block, estimates)


def _propagate_decrements(
    block: Block, received: ReceivedMessages
) -> Iterator[Message]:
    """Lower estimates incrementally, by at most ``WATCHED_LEVELS`` from their upper bounds.

    Each node keeps a histogram of neighbour estimates over the watched levels, with higher values
    in the top bucket. A neighbour whose estimate drops sends its old and new values, which moves it
    between buckets.
    """
    upper_bounds, prev_decrements, *counts = cells.decompress(received[OWN])
    counts = np.array(counts)
    for nodes, levels, deltas in cells.receive(block, received, BOTH_WAYS):
        buckets = np.maximum(upper_bounds[nodes] - levels, 0)
        is_watched = buckets < WATCHED_LEVELS
        np.add.at(counts, (buckets[is_watched], nodes[is_watched]), deltas[is_watched])
    unsupported = (
        np.cumsum(counts, axis=0) < upper_bounds - np.arange(WATCHED_LEVELS)[:, None]
    )
    decrements = np.minimum(unsupported.sum(axis=0), upper_bounds - _FRINGE)
    yield block.number, OWN, cells.compress(upper_bounds, decrements, *counts)
    if np.any(decrements == WATCHED_LEVELS):
        yield block.number, REPORT, []
    changed = np.flatnonzero(decrements != prev_decrements)
    new_and_old = np.column_stack(
        [upper_bounds - decrements, upper_bounds - prev_decrements]
    )[changed].ravel()
    updates = np.repeat(changed, 2), new_and_old, np.tile([1, -1], len(changed))
    yield from cells.send(block, updates, BOTH_WAYS)


def _get_estimates(received: ReceivedMessages) -> np.ndarray:
    upper_bounds, decrements, *_ = cells.decompress(received[OWN])
    return upper_bounds - decrements


def _emit_core_numbers(block: Block, received: ReceivedMessages) -> Iterator[Message]:
    yield block.number, OWN, [np.vstack([block.ids, _get_estimates(received)])]


def _select_fringe_links(
    near: np.ndarray, far: np.ndarray, _: np.ndarray
) -> list[np.ndarray]:
    """Return links with a fringe endpoint, oriented from it, flagging those that enter the 3-core."""
    swap = near[1] > _FRINGE
    (src, src_core), (dst, dst_core) = np.where(swap, far, near), np.where(
        swap, near, far
    )
    return [column[src_core == _FRINGE] for column in (src, dst, dst_core > _FRINGE)]


def _compute_fringe_cores(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each link endpoint a ``fringe_core`` of 1 if it lies in a tree, and 2 otherwise."""
    # Self-loops represent the rest of the 3-core, so that its nodes are never pruned as leaves.
    anchors = links.filter("anchored").selectExpr("dst AS id").distinct()
    neighbours = scratch.save(
        symmetrize_edges(add_self_loops(links.select("src", "dst"), anchors))
    )
    two_core = degrees(prune_trees(neighbours, scratch)).selectExpr("id", "2 AS kept")
    endpoints = degrees(neighbours).join(two_core, "id", "left")
    return endpoints.selectExpr("id", "coalesce(kept, 1) AS fringe_core")
