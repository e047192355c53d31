"""Tests that estimates and samples stay within their documented error bounds."""

import numpy as np
import pytest

from linkloom.operators import sketches
from linkloom.plans import sql
from tests.builders import collect_rows, table
from tests.comparison import run_sql


def query_exact_rows(statement, data_dir):
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def test_frequent_target_threshold_is_inclusive(spark):
    pairs = (
        [(None, "Edge")] * 3 + [("s", f"T{n}") for n in range(297)] + [("s", None)] * 50
    )
    actual = sketches.find_frequent_targets(
        table(spark, pairs, "link_pairs").repartition(4), 0.01
    )
    assert collect_rows(actual) == [("Edge", 3)]
