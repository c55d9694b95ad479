"""Test that each query with a reference DuckDB statement returns the same rows as that SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from spokewise.queries.catalog import all_queries
from spokewise.schema import TABLE_SCHEMAS
from tests import samples
from tests.compare import assert_same_rows, run_sql
from tests.conftest import shrink_limits

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), ""
        )
    )
}


@pytest.fixture(scope="module", params=["given", "odd", "constant", "empty"])
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently and yield the input directory and result futures."""
    tmp_dir = tmp_path_factory.mktemp("tables")
    dataset_factories = {
        "given": lambda: request.getfixturevalue("data_dir"),
        "odd": lambda: request.getfixturevalue("odd_dir"),
        "constant": lambda: samples.write_tables(tmp_dir, **samples.constant_tables()),
        "empty": lambda: samples.write_tables(
            tmp_dir, **dict.fromkeys(TABLE_SCHEMAS, [])
        ),
    }
    input_dir = dataset_factories[request.param]()
    cases = [
        t.callspec.params for t in request.session.items if t.module is request.module
    ]
    query_names = [case["name"] for case in cases if case["results"] == request.param]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        if request.param == "odd":
            shrink_limits(patch)

        def run_query(name: str):
            return QUERIES[name](spark, input_dir).toArrow()

        yield input_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, name):
    input_dir, futures = results
    assert_same_rows(futures[name].result(), run_sql(SQL_STATEMENTS[name], input_dir))
