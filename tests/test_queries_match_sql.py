"""Tests that each query with a reference SQL statement matches DuckDB's result for that statement."""

import sys

import pytest

from slotlens.plans import discover_queries
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_sample_data(spark, small_data, name):
    assert_matches_sql(QUERIES[name](spark, small_data), SQL_BY_QUERY[name], small_data)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_edge_cases_with_large_data_plans_and_non_utc_time_zone(
    spark, odd_data, as_if_large, configure, name
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_matches_sql(QUERIES[name](spark, odd_data), SQL_BY_QUERY[name], odd_data)
