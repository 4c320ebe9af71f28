"""Tests that every job with a reference SQL query matches that query's result in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hirelens.catalog import JOBS
from hirelens.crosscheck import get_crosscheck_sql, sql_files
from tests.compare import assert_matches_sql, run_sql

JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, odd_source, data_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since one small job leaves most cores idle."""
    sources = {"odd rows": odd_source, "sf0.001": str(data_dir / "sf0.001")}

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, sources[tables]),
            sources[tables],
            get_crosscheck_sql(name),
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd rows", "sf0.001"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_every_reference_query_returns_rows_on_edge_case_data(odd_source):
    assert [
        name
        for name in JOBS_WITH_SQL
        if run_sql(odd_source, get_crosscheck_sql(name)).num_rows == 0
    ] == []
