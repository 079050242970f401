"""Test built-in queries against their SQL definitions on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fairtouch.cli import get_builtin_queries
from fairtouch.queries.definitions import load_statements
from fairtouch.runtime import configured
from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.support import LARGE_DATA_CONF, assert_same_table, data_dir, run_sql

QUERIES = get_builtin_queries()
STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    return {
        "ordinary": data_dir("sf0.001"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""

    def run_query(tables: str, name: str):
        session = spark.newSession()
        with configured(session, LARGE_DATA_CONF if tables == "awkward" else {}):
            return QUERIES[name](session, folders[tables]).toArrow()

    test_items = request.session.items
    cases = [
        item.callspec.params for item in test_items if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
def test_query_matches_sql_definition(results, folders, tables, name):
    assert_same_table(
        results[tables, name].result(), run_sql(STATEMENTS[name], folders[tables])
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
@pytest.mark.parametrize("tables", ["empty"])
def test_approximate_query_returns_no_rows_for_empty_input(results, tables, name):
    assert results[tables, name].result().num_rows == 0


def test_every_sql_statement_has_matching_query():
    assert STATEMENTS.keys() <= QUERIES.keys()
