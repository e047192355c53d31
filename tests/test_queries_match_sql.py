"""Tests that each catalog query with reference SQL matches that SQL's result in DuckDB."""

import pytest

from linkloom.plans.catalog import all_queries, expected_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if expected_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tiny_dir, name):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, tiny_dir), expected_sql(query), tiny_dir)
