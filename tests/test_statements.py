"""Test that each query with a reference SQL statement returns the same result as that statement."""

import pytest

from batchgate.queries import (
    loading,
    names,
    plausibility,
    profiling,
    sql,
    store,
    uploads,
    validation,
)
from tests.helpers import answered_ahead, assert_same_rows, run_sql

MODULES = (loading, names, plausibility, profiling, store, uploads, validation)
QUERIES = [
    getattr(module, name)
    for name in sql.list_statement_names()
    for module in MODULES
    if hasattr(module, name)
]


@pytest.fixture(scope="module", params=["odd", "sample", "empty"])
def tables_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def answer(spark, tables_dir):
    with answered_ahead(spark, tables_dir, QUERIES) as get_result:
        yield get_result


@pytest.mark.parametrize("name", sql.list_statement_names())
def test_query_matches_reference_sql(answer, tables_dir, name):
    expected = run_sql(tables_dir, sql.load_statement(name))
    assert answer(name).column_names == expected.column_names
    assert_same_rows(answer(name), expected)


@pytest.mark.parametrize("name", sql.list_statement_names())
def test_reference_sql_returns_rows_for_edge_case_tables(odd_dir, name):
    assert run_sql(odd_dir, sql.load_statement(name)).num_rows > 0
