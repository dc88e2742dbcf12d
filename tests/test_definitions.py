"""Validate each job against its SQL definition on realistic, edge-case and empty tables."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from epochlab.definitions import load_sql_definition, has_sql_definition
from epochlab.jobs import JOBS
from tests.support import connect_duckdb, get_executed_plan

STUDY_FIXTURES = ("small_study", "odd_study", "empty_study")
JOBS_WITH_DEFINITION = [name for name in JOBS if has_sql_definition(name)]
JOBS_WITHOUT_DEFINITION = [name for name in JOBS if not has_sql_definition(name)]


def assert_no_expensive_operators(df) -> None:
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(df)
    )


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plan of every write, since most jobs only return a scan of their output."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_no_expensive_operators(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


@pytest.fixture(scope="module")
def results(request, spark, checked_writes) -> dict[tuple[str, str], Future]:
    """Submit all selected jobs to a thread pool up front, as one small job leaves cores idle."""
    cases = [
        (item.callspec.params["job"], item.callspec.params["study"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job: str, data_dir: str):
        result = JOBS[job](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result)
        )
        return result.toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (job, study): pool.submit(run_job, job, request.getfixturevalue(study))
        for job, study in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("study", ["empty_study"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_DEFINITION)
def test_job_without_sql_definition_handles_empty_tables(results, job, study):
    has_one_row_per_term = job == "fit_off_road_model"
    assert results[job, study].result().num_rows == (4 if has_one_row_per_term else 0)
