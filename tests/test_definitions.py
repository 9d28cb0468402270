"""Test that every query with a plain SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dockclock.queries.definitions import DEFINITIONS, get_definition
from dockclock.queries.registry import QUERIES
from tests import messy_logs
from tests.support import write_input_tables

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in DEFINITIONS]
APPROXIMATE_AND_ML_QUERIES = {
    "approx_distinct_files",
    "approx_load_percentiles",
    "cluster_arrival_profiles",
    "forecast_daily_arrivals",
    "infer_schedule",
    "predict_late_loads",
    "predict_load_seconds",
    "suggest_catalog_patterns",
}


@pytest.fixture(scope="module")
def run_ahead(request):
    """Run a test's selected queries concurrently, since they are mostly idle on small inputs."""
    pool = ThreadPoolExecutor(5)

    def submit_queries(test_func, spark, input_dir):
        selected_items = [
            item for item in request.session.items if item.function is test_func
        ]
        return {
            name: pool.submit(
                lambda query: query(spark, input_dir).toArrow(), QUERIES[name]
            )
            for name in (item.callspec.params["name"] for item in selected_items)
        }

    yield submit_queries
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def messy_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("messy"), messy_logs.generate_records(seed=1)
    )


@pytest.fixture(scope="module")
def on_empty(run_ahead, spark, tmp_path_factory):
    input_dir = write_input_tables(tmp_path_factory.mktemp("empty"), {})
    return run_ahead(test_empty_tables_give_an_empty_result, spark, input_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_an_empty_result(name, on_empty):
    assert on_empty[name].result().num_rows == 0
