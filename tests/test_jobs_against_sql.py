"""Compare each job with its reference SQL on typical, edge-case and empty datasets."""

import pytest

from tests.side_by_side import start_comparisons
from tillstone.catalog import JOBS


@pytest.fixture(scope="module")
def comparisons(request, spark):
    yield from start_comparisons(request, spark, JOBS)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
