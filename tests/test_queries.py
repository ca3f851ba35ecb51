"""End-to-end tests that check each query against its SQL definition and on empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spokelake.query_index import get_all_queries
from spokelake.sql_definitions import SQL_FILES, sql_definition
from tests.comparison import assert_same_table, run_sql
from tests.odd_tables import write_tables

QUERIES = get_all_queries()
EMPTY_INPUT_ROW_COUNTS = {"not_null_checks": 9, "ingest_summary": 1}


@pytest.fixture(scope="module")
def folders(tmp_path_factory, odd_dir, small_dir):
    empty_dir = tmp_path_factory.mktemp("empty-tables")
    write_tables(empty_dir, {})
    return {"odd": odd_dir, "sample": small_dir, "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def running(request, spark, folders):
    """Yield futures for the selected queries, run concurrently as each leaves most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "sample"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() & SQL_FILES.keys()))
def test_query_matches_sql_definition(running, folders, name, tables):
    expected = run_sql(sql_definition(name), folders[tables])
    assert_same_table(running[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_input(running, name, tables):
    if name == "backfill_history":
        with pytest.raises(ValueError, match="no payloads"):
            running[name, tables].result()
    else:
        assert running[name, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )
