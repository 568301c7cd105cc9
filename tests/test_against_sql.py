"""Validate each deterministic query against its DuckDB reference SQL on sample and messy data."""

import json
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from skytally.catalog import discover_queries
from skytally.jobs import stages_sql, upkeep_sql
from skytally.plans import feed_sql, history_sql, maps_sql
from skytally.streaming import live_sql
from tests.support import Rows, assert_same_rows, collect_rows, run_duckdb_query

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (stages_sql, upkeep_sql, feed_sql, history_sql, maps_sql, live_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}
SQL_WITHOUT_MESSAGE_TEXT = {
    "ingest_job": f"SELECT * EXCLUDE (msg_time) FROM ({stages_sql.PUBLISHED_MESSAGES})",
    "ingest_stream": stages_sql.PUBLISHED_MESSAGES,
    "aggregate_job": stages_sql.PUBLISHED_SUMMARIES,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future[Rows]]]:
    """Yield a future per selected query. Small queries mostly wait, so they run concurrently."""

    def run_query(name: str) -> Rows:
        return collect_rows(QUERIES[name](spark.newSession(), data_dir))

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_duckdb_query(REFERENCE_SQL[name], data_dir)
    assert expected
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", SQL_WITHOUT_MESSAGE_TEXT)
def test_job_publishes_expected_messages(results, data_dir, name):
    published = results[name].result()
    for row in published:
        assert json.loads(row.pop("msg_value"))["created_at"] == row["created_at"]
    assert_same_rows(
        published, run_duckdb_query(SQL_WITHOUT_MESSAGE_TEXT[name], data_dir)
    )
