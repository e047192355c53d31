"""Minimum-label propagation: find the lowest-labelled node that can reach each node."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.network import EdgeLayout, symmetrize_edges, add_self_loops
from linkloom.runtime.scratch import STEPS_PER_SAVE, Scratch
from linkloom.runtime.skew import salted_join

# Labels still changing after this many hops indicate a long chain, where pointer jumping pays off.
HOPS_BEFORE_SHORTCUTS = 15

_MIN_LONG = -(2**63)


class MinLabelPropagator:
    """Propagates the minimum node label along edges, with one shuffle per hop.

    ``conditions`` maps each label column to a predicate on the ``forward`` column that selects the
    edges it propagates along. A node's initial label is its id XORed with a mask that gives the
    best-connected node the minimum, so a wiki's giant component is labelled from its centre out.
    """

    def __init__(
        self, edges: DataFrame, conditions: Mapping[str, Column], scratch: Scratch
    ):
        symmetric_edges = symmetrize_edges(edges, "forward")
        degree_product = F.expr(
            "double(count_if(forward)) * count_if(NOT forward) AS passages"
        )
        nodes = scratch.save(
            symmetric_edges.groupBy(F.col("src").alias("id")).agg(degree_product)
        )
        self._flips = nodes.orderBy(F.desc("passages"), "id").first().id ^ _MIN_LONG
        self._layout = EdgeLayout(add_self_loops(symmetric_edges, nodes), scratch)
        self._ways = conditions
        self._scratch = scratch
        initial_labels = [
            self._flipped("id").alias(label_col) for label_col in conditions
        ]
        self._start = nodes.select("id", *initial_labels, F.lit(True).alias("changed"))

    def after(self, hops: int) -> DataFrame:
        """Return the lowest-labelled node within ``hops`` for each ``id`` and label column."""
        return self._as_ids(self._scratch.iterate(self._start, self._hop, hops))

    def to_the_end(self) -> DataFrame:
        """Run to convergence and return the lowest-labelled node per ``id`` and label column."""
        scratch = self._scratch
        state = self._start
        hops = 0
        while True:
            state = scratch.save(
                scratch.iterate(state, self._hop, STEPS_PER_SAVE), replacing=state
            )
            hops += STEPS_PER_SAVE
            if state.filter("changed").isEmpty():
                return self._as_ids(state)
            if hops >= HOPS_BEFORE_SHORTCUTS:
                for label_col in self._ways:
                    state = scratch.save(
                        self._shortcut(state, label_col), replacing=state
                    )

    def _hop(self, state: DataFrame) -> DataFrame:
        """Propagate labels one hop, only from nodes whose labels changed in the previous step."""
        is_self_loop = F.col("src") == F.col("id")
        labels, changed_flags = [], []
        for label_col, condition in self._ways.items():
            min_label = F.min(F.when(is_self_loop | condition, F.col(label_col)))
            labels.append(min_label.alias(label_col))
            changed_flags.append(
                min_label < F.min(F.when(is_self_loop, F.col(label_col)))
            )
        messages = self._layout.send(state).filter(is_self_loop | F.col("changed"))
        return messages.groupBy("id").agg(
            *labels, reduce(or_, changed_flags).alias("changed")
        )

    def _shortcut(self, state: DataFrame, label_col: str) -> DataFrame:
        """Apply pointer jumping: replace each label with the current label of its origin node.

        This is valid because reachability is transitive.
        """
        new_label = F.col("lower")
        parents = state.select(
            self._flipped("id").alias(label_col), F.col(label_col).alias("lower")
        )
        updates = {
            "changed": F.col("changed") | (new_label < F.col(label_col)),
            label_col: new_label,
        }
        return salted_join(state, parents, label_col).withColumns(updates).drop("lower")

    def _as_ids(self, state: DataFrame) -> DataFrame:
        return state.select(
            "id", *(self._flipped(column).alias(column) for column in self._ways)
        )

    def _flipped(self, column: str) -> Column:
        """Apply the XOR mask, converting an id to its label or a label back to its id."""
        return F.col(column).bitwiseXOR(self._flips)
