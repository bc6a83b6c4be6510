"""Test each query against its reference SQL, where available, on sample data mixed with edge-case rows."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from sparrowmill.catalog import get_all_queries
from tests.support import assert_matches_sql

QUERIES = get_all_queries()


def statement_of(name):
    """Return a query's reference SQL, if any: the constant of the same name in its package's ``sql`` module."""
    sql_module = f"{QUERIES[name].__module__.rpartition('.')[0]}.sql"
    return importlib.util.find_spec(sql_module) and getattr(
        importlib.import_module(sql_module), name.upper(), None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, mixed_dir):
    """Yield a future per selected comparison. They run concurrently because one small query leaves most cores idle."""

    def assert_parity(name):
        assert_matches_sql(
            QUERIES[name](spark, mixed_dir), mixed_dir, statement_of(name)
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(assert_parity, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list(filter(statement_of, QUERIES)))
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()
