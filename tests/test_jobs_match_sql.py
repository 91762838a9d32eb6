"""Every job with an exact result returns the same rows as its reference SQL."""

import pytest

from dotmend.jobs import JOBS
from dotmend.operators import joins
from dotmend.statements import get_result_sql, list_sql_jobs
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_table,
    run_sql,
    settings,
    side_by_side,
)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(spark, sources, data, request):
    """Run the jobs, forcing large-table query plans for the "odd" dataset only."""
    force_large = data == "odd"
    with settings(
        spark, LARGE_DATA_CONFIG if force_large else {}
    ), pytest.MonkeyPatch.context() as patch:
        if force_large:
            patch.setattr(joins, "LARGE_TABLE_BYTES", 0)
            patch.setattr(joins, "MIN_SIZE_RATIO", 0)
        with side_by_side(
            request, lambda name: JOBS[name](spark, sources[data])
        ) as futures:
            yield futures


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_its_sql(name, data, sources, results):
    actual = results[name].result()
    assert_same_table(actual, run_sql(sources[data], get_result_sql(name)))
    assert actual.num_rows > 0 or data == "empty"
