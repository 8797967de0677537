"""Compare each exact query with its DuckDB reference SQL on typical, edge-case and empty data."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from lockweave.queries.catalog import all_queries
from lockweave.streaming.job import ROCKSDB_STATE_SETTINGS
from tests.support import LARGE_INPUT_SETTINGS, collect_multiset, run_sql

QUERIES = all_queries()
SETTINGS = {
    "small_dir": {},
    "odd_dir": {
        **LARGE_INPUT_SETTINGS,
        **ROCKSDB_STATE_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}


def get_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since each leaves most cores idle on small inputs."""

    def run_query(name, dataset, data_dir):
        session = spark.newSession()
        for setting, value in SETTINGS[dataset].items():
            session.conf.set(setting, value)
        return QUERIES[name](session, data_dir).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", SETTINGS)
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(request, results, name, dataset):
    expected = run_sql(request.getfixturevalue(dataset), get_reference_sql(name))
    actual = results[name, dataset].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert collect_multiset(actual) == collect_multiset(expected)
    assert expected.num_rows or dataset != "odd_dir"


@pytest.mark.parametrize("dataset", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_reference_sql_has_no_null_or_negative_metrics(
    results, name, dataset
):
    table = results[name, dataset].result()
    metrics = table.to_pandas().select_dtypes(["number", "bool"])
    assert metrics.notna().all().all()
    assert (metrics >= 0).all().all()
