"""Verify that each query with a reference SQL statement returns the same result as that SQL.

Each query also runs with the scan strategy used for large inputs and must still match.
"""

import sys

import pytest

from tests.compare import assert_matches_sql
from tickloom.cli import get_named_queries
from tickloom.session import run_concurrently

_QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in get_named_queries().items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", _QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, guarded, recorded_market, awkward_market, name
):
    query, statement = _QUERIES_WITH_SQL[name]
    run_concurrently(
        spark,
        lambda: assert_matches_sql(
            query(spark, recorded_market), statement, recorded_market
        ),
        lambda: assert_matches_sql(
            query(spark, awkward_market), statement, awkward_market
        ),
        lambda: assert_matches_sql(
            query(guarded, awkward_market), statement, awkward_market
        ),
    )
