"""Tests that every query handles empty input tables."""

import pyarrow.parquet as pq
import pytest

from linkloom.plans.catalog import all_queries
from linkloom.sources.tables import SCHEMAS
from tests.builders import arrow_table


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(arrow_table([], name), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", all_queries())
def test_empty_input_returns_no_rows_or_zero_metrics(spark, empty_dir, name):
    zero_metrics = {
        "publish_current_graph": [(run_no, 0, 0, 0, 0, 0.0) for run_no in (1, 2, 3)]
    }
    assert all_queries()[name](spark, empty_dir).collect() == zero_metrics.get(name, [])
