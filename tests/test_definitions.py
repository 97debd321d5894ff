"""Tests that every query with a SQL definition returns the same result as that SQL."""

import pytest

from shoptrail import registry
from tests.support import assert_matches_sql

QUERIES = registry.queries()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if registry.load_sql_definition(name)]
)
def test_query_matches_sql_definition(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), registry.load_sql_definition(name), data_dir
    )


def test_unknown_placeholder_raises_key_error():
    with pytest.raises(KeyError, match="no_such_table"):
        registry.expand_placeholders("FROM ${no_such_table}")
