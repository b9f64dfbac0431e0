"""Check every deterministic built-in query against its reference SQL."""

import pytest

from tests.support.comparing import assert_matches_sql, get_expected_sql
from wardledger.catalog import discover_queries

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if get_expected_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, name, data_dir):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), get_expected_sql(query), data_dir)
