"""Run every batch job on three datasets, and compare with DuckDB where reference SQL exists.

Query planning dominates the runtime of small jobs, so they run concurrently in separate sessions.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from relaylens.catalog import get_batch_jobs, get_duckdb_sql
from relaylens.plans.explain import get_physical_plan
from tests.compare import assert_rows_match_sql
from tests.settings import LARGE_DATA_CONF, NEW_YORK_TZ_CONF

SCENARIOS = {
    "medium_data": {},
    "awkward_data": LARGE_DATA_CONF | NEW_YORK_TZ_CONF,
    "empty_data": {},
}


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Submit the selected tests' jobs and map each (job, dataset) to a future of (df, rows)."""

    def run_job(job, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        result_df = job(session, data_dir)
        return result_df, result_df.collect()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (job, data): pool.submit(
            run_job, job, request.getfixturevalue(data), SCENARIOS[data]
        )
        for job, data in ((case["job"], case["data"]) for case in selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", get_batch_jobs().values(), ids=list(get_batch_jobs()))
@pytest.mark.parametrize("data", SCENARIOS)
def test_job_plan_and_result(request, outcomes, data, job):
    result_df, rows = outcomes[job, data].result()
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|BatchEvalPython\b",
        get_physical_plan(result_df),
    )
    if data != "empty_data":
        assert rows
    if get_duckdb_sql(job):
        assert_rows_match_sql(
            result_df.dtypes, rows, job, request.getfixturevalue(data)
        )
    elif data == "empty_data":
        assert rows == []
