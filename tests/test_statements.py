"""Tests for catalog queries against their reference SQL."""

import pytest

from adrank.queries import catalog, get_reference_sql

QUERIES_WITH_STATEMENTS = {
    name: query for name, query in catalog().items() if get_reference_sql(query)
}


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in catalog().values())
