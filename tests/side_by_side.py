"""Run small jobs concurrently, since each spends most of its time in single-threaded planning."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_matches_sql
from tillstone.sql import get_job_statement


def start_comparisons(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit a job to a thread pool for each selected test that uses the requesting fixture.

    Each test is parametrized with a job ``name`` and the ``tables`` fixture to run it on. The job's
    output is compared with its reference SQL query. Jobs without one only need to complete.
    """

    def run_and_compare(job: Callable[..., DataFrame], data_dir: str) -> None:
        result_df = job(spark.newSession(), data_dir)
        statement = get_job_statement(job)
        if statement:
            assert_matches_sql(result_df, data_dir, statement)
        else:
            result_df.toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (job_name, fixture_name): pool.submit(
            run_and_compare, jobs[job_name], request.getfixturevalue(fixture_name)
        )
        for job_name, fixture_name in cases
    }
    pool.shutdown(cancel_futures=True)
