"""Compare registered queries with their reference SQL on sample, edge-case and empty datasets."""

import os
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from roadpulse.plans.registry import all_queries, expected_sql
from tests.builders import write_data_folder
from tests.odd_data import write_edge_case_folder
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_sql,
    require_sample_data_dir,
)

QUERIES = all_queries()
DATASETS = ["sample"] * ("TEST_DATA_DIR" in os.environ) + ["odd", "empty"]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    sample_dirs = (
        {"sample": require_sample_data_dir("sf0.001")} if "sample" in DATASETS else {}
    )
    return sample_dirs | {
        "odd": write_edge_case_folder(tmp_path_factory.mktemp("odd")),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected test case. Cases run concurrently because small queries leave most cores idle."""

    def run_query(name: str, data: str) -> pa.Table:
        session = spark.newSession()
        for setting, value in LARGE_DATA_CONF.items() if data == "odd" else ():
            session.conf.set(setting, value)
        return QUERIES[name](session, folders[data]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folders, name, data):
    result = results[name, data].result()
    if sql := expected_sql(QUERIES[name]):
        assert_same_rows(result, run_sql(sql, folders[data]))
    else:
        assert (result.num_rows == 0) == (data == "empty")
        assert {
            column for column in result.column_names if result[column].null_count
        } <= {"detour_s", "reported_kind"}


@pytest.mark.parametrize(
    "other",
    [
        {"key": [1, 2], "value": [1.0, 2.001]},
        {"key": [1, 2], "value": [1.0, None]},
        {"key": [1, 3], "value": [1.0, 2.0]},
        {"key": [1, 2, 2], "value": [1.0, 2.0, 2.0]},
        {"key": [1.0, 2.0], "value": [1.0, 2.0]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    table = pa.table({"key": [1, 2], "value": [1.0, 2.0]})
    assert_same_rows(table, table.take([1, 0]))
    with pytest.raises(AssertionError):
        assert_same_rows(table, pa.table(other))
