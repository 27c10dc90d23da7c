"""Tests that each query with an exact result matches its DuckDB reference SQL on sample, edge-case, and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_rows, run_sql
from tremorlake.queries.catalog import QUERIES

ORDERED_QUERIES = {
    "avg_magnitude_over_time",
    "magnitude_distribution",
    "magnitude_distribution_binned",
    "temperature_vs_magnitude",
    "magnitude_trend_rolling",
    "magnitude_by_temperature_band",
    "most_recent_quakes",
}


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the queries the selected tests need. They run concurrently because small jobs leave most cores idle."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_params = [
        item.callspec.params for item in module_tests if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)

    def submit_query(name: str, data: str) -> Future:
        data_dir = request.getfixturevalue(data)
        return pool.submit(lambda: QUERIES[name](spark, data_dir).toArrow())

    yield {
        (params["name"], params["data"]): submit_query(**params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, request, name, data):
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(data))
    assert (
        expected.num_rows or data == "empty_dir"
    ), "the comparison would prove nothing"
    assert_same_rows(
        results[name, data].result(), expected, ordered=name in ORDERED_QUERIES
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_has_same_schema_on_edge_case_and_empty_data(
    spark, name, odd_dir, empty_dir
):
    edge_case_df, empty_input_df = (
        QUERIES[name](spark, data_dir) for data_dir in (odd_dir, empty_dir)
    )
    assert edge_case_df.collect()
    assert len(empty_input_df.collect()) <= edge_case_df.count()
    assert edge_case_df.dtypes == empty_input_df.dtypes
