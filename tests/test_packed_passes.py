"""Tests for passing compressed cells between matrix blocks instead of shuffling a row per edge."""

import numpy as np
import pytest

from linkloom.operators import matrix
from linkloom.runtime.scratch import Scratch
from tests.brute_force import ReferenceGraph
from tests.builders import make_edge_case_pairs, collect_rows, table

REFERENCE_GRAPH = ReferenceGraph(make_edge_case_pairs())


@pytest.fixture
def pairs(spark):
    return table(spark, make_edge_case_pairs(), "link_pairs")


def test_sums_weights_of_duplicate_edges(spark):
    edge_rows = [(0, 1, 100), (0, 1, 28), (1, 2, 1 << 40), (1, 2, 1), (0, 2, 1)]
    edges = table(spark, edge_rows, "src BIGINT, dst BIGINT, weight BIGINT")
    with Scratch(spark) as scratch:
        link_matrix = matrix.LinkMatrix(spark.range(3), edges, scratch, merge=np.add)
        actual = link_matrix.links(
            link_matrix.filled(lambda block: block.ids),
            lambda src_values, dst_values, weights: (
                src_values[0],
                dst_values[0],
                weights,
            ),
            "src BIGINT, dst BIGINT, weight BIGINT",
        )
        assert sorted(collect_rows(actual)) == [
            (0, 1, 128),
            (0, 2, 1),
            (1, 2, (1 << 40) + 1),
        ]
