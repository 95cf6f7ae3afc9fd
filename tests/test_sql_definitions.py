"""Test that every query with a SQL definition returns the same result as that SQL."""

import pytest

from sessionveil.catalog import discover_queries, get_sql_definitions
from sessionveil.operators.resampling import EmptyStratumError
from tests.support import assert_same_table

QUERIES = discover_queries()
DEFINITIONS = get_sql_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(spark, any_tables, empty, name):
    if name == "split_by_city" and any_tables is empty:
        with pytest.raises(EmptyStratumError):
            QUERIES[name](spark, empty.path)
        return
    assert_same_table(
        QUERIES[name](spark, any_tables.path), any_tables.query(DEFINITIONS[name])
    )
