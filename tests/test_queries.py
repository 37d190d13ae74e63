"""Check row counts on edge-case and empty datasets for queries that have no expected SQL."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from ledgerline.plans.expected import list_queries_with_expected_sql
from ledgerline.plans.registry import QUERIES
from tests.support import LARGE_DATA_SETTINGS, make_session

QUERIES_WITH_EXPECTED_SQL = list_queries_with_expected_sql()
QUERIES_WITHOUT_EXPECTED_SQL = sorted(set(QUERIES) - set(QUERIES_WITH_EXPECTED_SQL))

# Queries whose row count does not depend on the input data.
EXPECTED_ROW_COUNTS = {"approx_feed_profile": 24, "forecast_daily_gmv": 56}


@pytest.fixture(scope="module")
def data_dirs(samples, awkward_dir, empty_dir):
    return {
        "sample": str(samples / "sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield result futures for the selected tests. Small queries mostly wait, so run them concurrently."""

    def run_query(name: str, dataset: str) -> pa.Table:
        session = make_session(
            spark, LARGE_DATA_SETTINGS if dataset == "awkward" else {}
        )
        return QUERIES[name](session, data_dirs[dataset]).toArrow()

    selected_params = (
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    )
    cases = [(params["name"], params["dataset"]) for params in selected_params]
    with ThreadPoolExecutor(max_workers=8) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_EXPECTED_SQL)
def test_query_without_expected_sql_returns_valid_row_count(results, name, dataset):
    row_count = results[name, dataset].result().num_rows
    if name in EXPECTED_ROW_COUNTS:
        assert row_count == EXPECTED_ROW_COUNTS[name]
    else:
        assert (row_count == 0) == (dataset == "empty")
