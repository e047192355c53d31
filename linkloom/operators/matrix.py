"""A block-partitioned sparse adjacency matrix for numeric message passing.

Row-based message passing shuffles an id and row overhead with every value. Here nodes are
partitioned into blocks, and each pair of blocks shares a fixed order of *slots*, one for each node
that their edges lead to. A pass then shuffles only arrays of values in that order.

A *state* is a DataFrame with one array per block. The array has a column per node and a row per
*lane*, where a lane is one component of the nodes' value vectors.
"""

from __future__ import annotations

import io
import math
import sys
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.runtime.ordering import with_position
from linkloom.runtime.scratch import Scratch
from linkloom.runtime.skew import HotKeys

# Pickle this module by value, so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each task holds one block. Its cell count is its edge count times the values sent per edge.
MIN_LINKS_PER_BLOCK = 20_000
MAX_LINKS_PER_BLOCK = 4_000_000
MAX_CELLS_PER_BLOCK = 24_000_000
PASSES_PER_SAVE = 10
GROUPS_PER_PASS = 8
# Number of values a task holds per edge while neighbours exchange a key-value pair.
NEIGHBOUR_WIDTH = 16

FORWARD, BACKWARD = 1, 0
BOTH_WAYS = (FORWARD, BACKWARD)

# A tile is one block's side of the slots it shares with another. Its id is four times the other
# block's id, plus ``_HOLDS_LINKS`` if this side stores the edges, plus its send direction.
_HOLDS_LINKS = 2
# Sentinel tile id for a block's local data.
OWN = -1

_PARCELS = "block INT, tile INT, data BINARY"
Message = tuple[int, int, Sequence[np.ndarray]]
ReceivedMessages = dict[int, list[np.ndarray]]


@dataclass(frozen=True)
class Side:
    """A tile with the ``address`` of its opposite tile and its weighted node-to-slot mapping."""

    tile: int
    address: tuple[int, int]
    nodes: np.ndarray
    slots: np.ndarray
    weights: np.ndarray


class Block:
    """One of a matrix's ``count`` blocks, holding its sorted node ``ids`` and their edges."""

    def __init__(self, tiles: pa.Table, num_blocks: int):
        self.number = tiles["block"][0].as_py()
        self.count = num_blocks
        self._tiles = _deserialize_messages(tiles)
        (self.ids,) = self._tiles.pop(OWN)

    def exits(
        self, direction: int
    ) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray]]:
        """Yield the target address and node-to-slot mapping per tile sending in ``direction``."""
        for tile in self._sending(direction):
            yield _get_opposite_tile(self.number, tile), *self._wiring(tile)

    def entrances(self, direction: int, received: ReceivedMessages) -> Iterator[tuple]:
        """Yield the arrays and node-to-slot mapping per message received in ``direction``."""
        for tile in self._sending(1 - direction):
            if tile in received:
                yield received[tile], *self._wiring(tile)

    def sides(
        self, *directions: int, among: Container[int] | None = None
    ) -> Iterator[Side]:
        """Yield the tiles that send in ``directions``, optionally limited to those in ``among``."""
        for tile in self._sending(*directions):
            if among is None or tile in among:
                nodes, slots = self._wiring(tile)
                (weights,) = self._tiles[tile][2:] or [np.ones(len(nodes), np.uint8)]
                yield Side(
                    tile, _get_opposite_tile(self.number, tile), nodes, slots, weights
                )

    def degrees(self, *directions: int) -> np.ndarray:
        """Count the edges along which each node sends in the given directions."""
        total = np.zeros(len(self.ids))
        for tile in self._sending(*directions):
            counts = None if tile & _HOLDS_LINKS else self._tiles[tile][1]
            total += np.bincount(self._wiring(tile)[0], counts, len(total))
        return total

    def _sending(self, *directions: int) -> list[int]:
        return sorted(tile for tile in self._tiles if tile % 2 in directions)

    def _wiring(self, tile: int) -> tuple[np.ndarray, np.ndarray]:
        nodes, counts = self._tiles[tile][:2]
        slots = np.arange(len(counts))
        if tile & _HOLDS_LINKS:
            return nodes.astype(np.int64), np.repeat(slots, counts)
        return np.searchsorted(self.ids, nodes), slots


@dataclass(frozen=True)
class MessagePass:
    """One superstep: nodes ``send(block, state)`` along edges and ``combine`` incoming values.

    The next state is ``update(retained, *aggregates)``, given the first ``kept_lanes`` lanes of the
    current state and one array per direction in ``ways``. Nodes that receive no messages get the
    ``neutral`` value in that array.
    """

    send: Callable[[Block, np.ndarray], np.ndarray]
    update: Callable[..., np.ndarray]
    ways: tuple[int, ...] = (FORWARD,)
    kept_lanes: int = 0
    combine: np.ufunc = np.add
    neutral: int = 0


class LinkMatrix:
    """A sparse adjacency matrix, cached by block and sized for passes of ``width`` values per edge.

    An edge is stored in its source's block, which pre-aggregates values for the same target. The
    edges of a hot source are stored in their targets' blocks instead, and the slot represents the
    source. This avoids task skew regardless of a node's in-degree or out-degree.

    If ``merge`` is given, edges need an integer ``weight``, which it aggregates over duplicates.
    """

    def __init__(
        self,
        nodes: DataFrame,
        edges: DataFrame,
        scratch: Scratch,
        width: int = 1,
        merge: np.ufunc | None = None,
    ):
        num_edges = max(edges.count(), 1)
        cores = scratch.spark.sparkContext.defaultParallelism
        min_blocks = math.ceil(
            max(
                num_edges / MAX_LINKS_PER_BLOCK, num_edges * width / MAX_CELLS_PER_BLOCK
            )
        )
        self._blocks = max(2, min_blocks, min(cores, num_edges // MIN_LINKS_PER_BLOCK))
        self._scratch = scratch
        self.max_width = MAX_CELLS_PER_BLOCK * self._blocks // num_edges
        is_hot = HotKeys.find(edges, ["src"]).is_hot(["src"])
        weight_cols = ["weight"] if merge else []
        links = edges.select(
            F.when(is_hot, F.col("dst")).otherwise(F.col("src")).alias("near"),
            F.when(is_hot, F.col("src")).otherwise(F.col("dst")).alias("far"),
            F.when(is_hot, BACKWARD).otherwise(FORWARD).alias("way"),
            *weight_cols,
        )
        tile = 4 * self._block_of("far") + _HOLDS_LINKS + F.col("way")
        entries = links.select("near", "far", tile.alias("tile"), *weight_cols).union(
            nodes.select("id", "id", F.lit(OWN), *(F.lit(0) for _ in weight_cols))
        )
        blocks = self._placed(
            entries.withColumn("block", self._block_of("near"))
        ).groupBy("block")
        tiles = scratch.save(
            blocks.applyInArrow(
                lambda rows: _serialize_messages(_split_into_tiles(rows, merge)),
                _PARCELS,
            )
        )
        self._tiles = scratch.cache(self._placed(tiles).sortWithinPartitions("block"))

    @classmethod
    def of_neighbours(
        cls, nodes: DataFrame, edges: DataFrame, scratch: Scratch
    ) -> LinkMatrix:
        """Build a matrix with one edge of weight 1 per node pair linked in either direction."""
        endpoints = "least(src, dst) AS src", "greatest(src, dst) AS dst"
        undirected_edges = edges.selectExpr(*endpoints, "1 AS weight")
        return cls(nodes, undirected_edges, scratch, NEIGHBOUR_WIDTH, merge=np.maximum)

    def filled(self, init_func: Callable[[Block], np.ndarray]) -> DataFrame:
        """Create a state by calling ``init_func`` on each block."""
        num_blocks = self._blocks

        def init_state(tiles: pa.Table) -> pa.Table:
            block = Block(tiles, num_blocks)
            return _serialize_messages(
                [(block.number, OWN, [np.atleast_2d(init_func(block))])]
            )

        return self._tiles.groupBy("block").applyInArrow(init_state, _PARCELS)

    def constant(self, value: float) -> DataFrame:
        return self.filled(lambda block: np.full(len(block.ids), value))

    def state(self, entries: DataFrame, lanes: int = 1) -> DataFrame:
        """Create a state by summing ``id, lane, value`` rows, with 0 for missing entries."""

        def init_state(block: Block, rows: pa.Table) -> pa.Table:
            ids, lane, values = (
                rows[name].to_numpy() for name in ("id", "lane", "value")
            )
            state = np.zeros((lanes, len(block.ids)), values.dtype)
            np.add.at(state, (lane, np.searchsorted(block.ids, ids)), values)
            return _serialize_messages([(block.number, OWN, [state])])

        entries = entries.toDF("id", "lane", "value").withColumn(
            "block", self._block_of("id")
        )
        return self._beside(entries, init_state, _PARCELS)

    def rows(self, state: DataFrame, kind: str = "DOUBLE") -> DataFrame:
        """Return each node's ``id`` and ``lanes`` array, whose elements have SQL type ``kind``."""

        def to_rows(block: Block, messages: pa.Table) -> pa.Table:
            (values,) = _deserialize_messages(messages)[OWN]
            offsets = np.arange(0, values.size + 1, len(values), dtype=np.int32)
            lanes = pa.ListArray.from_arrays(offsets, values.T.ravel())
            return pa.table({"id": block.ids, "lanes": lanes})

        return self._beside(state, to_rows, f"id BIGINT, lanes ARRAY<{kind}>")

    def links(
        self, state: DataFrame, func: Callable[..., Sequence], schema: str
    ) -> DataFrame:
        """Build a DataFrame from the columns that ``func`` returns for each block's edges.

        ``func`` receives the state's lanes at each of the two endpoints, then the edge weights.
        """
        messages = self.apply(state, _send_to_edge_blocks)
        return self.listed(
            messages, lambda *args: func(*_concat_received_arrays(*args)), schema
        )

    def merged(self, func: Callable[..., np.ndarray], *states: DataFrame) -> DataFrame:
        """Merge states by calling ``func`` on their arrays, block by block."""

        def merge_states(block: Block, received: ReceivedMessages) -> Iterator[Message]:
            yield block.number, OWN, [
                func(*(received[index][0] for index in sorted(received)))
            ]

        numbered = (
            state.withColumn("tile", F.lit(index)) for index, state in enumerate(states)
        )
        return self.apply(reduce(DataFrame.union, numbered), merge_states)

    def run(self, state: DataFrame, passes: Sequence[MessagePass]) -> DataFrame:
        """Run the passes, with one shuffle each, and return the saved final state."""
        saved = None
        for start in range(0, len(passes), PASSES_PER_SAVE):
            for before, after in pairwise(
                [None, *passes[start : start + PASSES_PER_SAVE], None]
            ):
                state = self.apply(state, partial(_advance_pass, before, after))
            state = saved = self._scratch.save(state, replacing=saved)
        return state

    def apply(
        self,
        messages: DataFrame,
        func: Callable[[Block, ReceivedMessages], Iterable[Message]],
    ) -> DataFrame:
        """Apply ``func`` to each block's ``block, tile, data`` messages and return the new ones."""

        def process_messages(block: Block, received: pa.Table) -> pa.Table:
            return _serialize_messages(func(block, _deserialize_messages(received)))

        return self._beside(messages, process_messages, _PARCELS)

    def relay(
        self,
        messages: DataFrame,
        func: Callable[[int, ReceivedMessages], Iterable[Message]],
    ) -> DataFrame:
        """Like ``apply``, for functions that need a block's id but not its nodes or edges."""

        def process_messages(received: pa.Table) -> pa.Table:
            return _serialize_messages(
                func(received["block"][0].as_py(), _deserialize_messages(received))
            )

        return (
            self._placed(messages)
            .groupBy("block")
            .applyInArrow(process_messages, _PARCELS)
        )

    def listed(
        self,
        messages: DataFrame,
        func: Callable[[Block, ReceivedMessages], Sequence],
        schema: str,
    ) -> DataFrame:
        """Build a DataFrame from the columns that ``func`` returns for each block's messages."""
        column_names = StructType.fromDDL(schema).names

        def process_messages(block: Block, received: pa.Table) -> pa.Table:
            return pa.table(
                list(func(block, _deserialize_messages(received))), names=column_names
            )

        return self._beside(messages, process_messages, schema)

    def _beside(self, df: DataFrame, func: Callable, schema: str) -> DataFrame:
        num_blocks = self._blocks

        def process_block(tiles: pa.Table, rows: pa.Table) -> pa.Table:
            return func(Block(tiles, num_blocks), rows)

        # Re-alias the columns to avoid self-join ambiguity when ``df`` also derives from the tiles.
        tiles = self._tiles.toDF(*self._tiles.columns).groupBy("block")
        return tiles.cogroup(self._placed(df).groupBy("block")).applyInArrow(
            process_block, schema
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._blocks, F.col("block"))

    def _block_of(self, column: str) -> Column:
        return F.pmod(F.col(column), F.lit(self._blocks)).cast("int")


def build_lane_batches(df: DataFrame, by: str) -> list[tuple[DataFrame, int]]:
    """Batch groups so they share passes, returning each batch's ``by, lane`` table and size."""
    groups = with_position(df.select(by).distinct(), [by])
    num_groups, batches = max(groups.count(), 1), []
    for start in range(0, num_groups, GROUPS_PER_PASS):
        size = min(GROUPS_PER_PASS, num_groups - start)
        lanes = groups.select(by, (F.col("position") - start - 1).alias("lane"))
        batches.append(
            (F.broadcast(lanes.filter(F.col("lane").between(0, size - 1))), size)
        )
    return batches


def _get_opposite_tile(block: int, tile: int) -> tuple[int, int]:
    """Return the ``(block, tile)`` address of the tile that shares this tile's slots."""
    return tile // 4, 4 * block + 3 - tile % 4


def _split_into_tiles(entries: pa.Table, merge: np.ufunc | None) -> Iterator[Message]:
    """Split one block's nodes and edges into its own tiles and their opposite tiles."""
    block = entries["block"][0].as_py()
    tiles, local, remote = (
        entries[name].to_numpy() for name in ("tile", "near", "far")
    )
    weights = entries["weight"].to_numpy() if merge else None
    order = np.argsort(tiles)
    node_rows, *edge_groups = np.split(order, np.flatnonzero(np.diff(tiles[order])) + 1)
    ids = np.sort(local[node_rows])
    yield block, OWN, [ids]
    for rows in edge_groups:
        tile = int(tiles[rows[0]])
        rows = rows[np.lexsort((local[rows], remote[rows]))]
        weight_arrays = []
        if merge:
            is_new_edge = (np.diff(local[rows]) != 0) | (np.diff(remote[rows]) != 0)
            run_starts = np.flatnonzero(np.r_[True, is_new_edge])
            merged = merge.reduceat(weights[rows], run_starts)
            rows = rows[run_starts]
            weight_arrays = [merged.astype(np.min_scalar_type(-merged.max() - 1))]
        slots, counts = np.unique(remote[rows], return_counts=True)
        counts = counts.astype(np.min_scalar_type(counts.max()))
        yield block, tile, [
            np.searchsorted(ids, local[rows]).astype(np.int32),
            counts,
            *weight_arrays,
        ]
        yield *_get_opposite_tile(block, tile), [slots, counts]


def _send_to_edge_blocks(block: Block, received: ReceivedMessages) -> Iterator[Message]:
    """Send each node's lanes to the blocks that store its edges."""
    (state,) = received[OWN]
    yield block.number, OWN, [state]
    for side in block.sides(*BOTH_WAYS):
        if not side.tile & _HOLDS_LINKS:
            yield *side.address, [state[:, side.nodes]]


def _concat_received_arrays(
    block: Block, received: ReceivedMessages
) -> list[np.ndarray]:
    (state,) = received[OWN]
    parts = [(state[:, :0], state[:, :0], np.zeros(0, np.int64))]
    for side in block.sides(*BOTH_WAYS, among=received):
        parts.append(
            (state[:, side.nodes], received[side.tile][0][:, side.slots], side.weights)
        )
    return [np.concatenate(arrays, axis=-1) for arrays in zip(*parts)]


def _advance_pass(
    before: MessagePass | None,
    after: MessagePass | None,
    block: Block,
    received: ReceivedMessages,
) -> Iterator[Message]:
    """Update the state from the messages of pass ``before``, then send those of pass ``after``."""
    state, *template = received[OWN]
    if before:
        accumulators = [
            _init_accumulator(before, *template, len(block.ids)) for _ in before.ways
        ]
        for direction, acc in zip(before.ways, accumulators):
            for (values,), nodes, slots in block.entrances(direction, received):
                _accumulate(before, acc, nodes, values, slots)
        state = before.update(state, *accumulators)
    if not after:
        yield block.number, OWN, [state]
        return
    values = after.send(block, state)
    # The empty slice preserves the lane count and dtype, even if no other messages arrive.
    yield block.number, OWN, [state[: after.kept_lanes], values[:, :0]]
    for direction in after.ways:
        for address, nodes, slots in block.exits(direction):
            acc = _init_accumulator(after, values, slots[-1] + 1)
            _accumulate(after, acc, slots, values, nodes)
            yield *address, [acc]


def _init_accumulator(step: MessagePass, template: np.ndarray, size: int) -> np.ndarray:
    return np.full((len(template), size), step.neutral, template.dtype)


def _accumulate(
    step: MessagePass,
    acc: np.ndarray,
    dst_idx: np.ndarray,
    values: np.ndarray,
    src_idx: np.ndarray,
) -> None:
    for acc_lane, lane in zip(acc, values):
        step.combine.at(acc_lane, dst_idx, lane[src_idx])


def _serialize_messages(messages: Iterable[Message]) -> pa.Table:
    schema = pa.schema({"block": pa.int32(), "tile": pa.int32(), "data": pa.binary()})
    batches = []
    for block, tile, arrays in messages:
        buffer = io.BytesIO()
        for array in arrays:
            np.save(buffer, array)
        batches.append(
            pa.record_batch([[block], [tile], [buffer.getvalue()]], schema=schema)
        )
    return pa.Table.from_batches(batches, schema)


def _deserialize_messages(messages: pa.Table) -> ReceivedMessages:
    received = {}
    for tile, serialized in zip(messages["tile"].to_pylist(), messages["data"]):
        payload = serialized.as_py()
        buffer, received[tile] = io.BytesIO(payload), []
        while buffer.tell() < len(payload):
            received[tile].append(np.load(buffer))
    return received
