"""Tests for applying the change feed in batch mode."""

import pytest

from linkloom.jobs.refresh import merge_edits
from linkloom.sources.graph_binary import read_graph_binary
from tests.builders import at, edit, make_graph, collect_rows, table

WEEK = 7 * 24 * 60

FEED = [
    edit(3, 10, "A", ["X"], delay=5000),
    edit(2, 10, "A", ["Y"]),
    edit(1, 20, "A", ["X", "Z"]),
    edit(1, 20, "A", ["X", "Z"]),
    edit(4, WEEK - 1, "B", ["Ignored"], kind="delete"),
    edit(5, 2 * WEEK, "New", ["B"]),
    edit(6, 30, "Unknown", kind="delete"),
    edit(7, WEEK, "C", kind="protect"),
    edit(8, WEEK, "Talk:C", ["A"]),
    edit(9, WEEK, None, ["A"]),
]


@pytest.fixture
def graph(spark):
    return make_graph(spark, {"A": ["X"], "B": ["A"], "C": ["B", "A"]}, {"A": 2.0})


@pytest.fixture
def feed(spark):
    return table(spark, FEED, "page_edits")


def test_merge_edits_is_idempotent(spark, graph, feed, tmp_path):
    merged = sorted(collect_rows(merge_edits(graph, feed, str(tmp_path))))
    assert merged == [
        ("A", 2.0, 2, ["X", "Z"], "updated"),
        ("C", 1.0, 2, ["A", "B"], "unchanged"),
        ("New", 1.0, 1, ["B"], "inserted"),
    ]
    merge_edits(read_graph_binary(spark, str(tmp_path)), feed, str(tmp_path))
    assert sorted(collect_rows(read_graph_binary(spark, str(tmp_path)))) == [
        row[:4] for row in merged
    ]
