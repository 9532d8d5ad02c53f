"""Check that every job with an exact result matches its reference SQL query."""

import importlib
import importlib.util

import pytest

from foldwise.jobs import get_all_jobs
from tests.compare import assert_matches_sql


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
    return None


EXACT_JOBS = {
    name: job for name, job in get_all_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(
    scope="module", params=["medium_dir", "odd_dir", "single_row_dir", "empty_dir"]
)
def comparisons(request, spark, side_by_side):
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    if request.param == "odd_dir":
        # Disable auto-broadcast so the hot keys exercise the shuffle joins used for large lookups.
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def compare(name):
        job = EXACT_JOBS[name]
        assert_matches_sql(job(session, data_dir), data_dir, get_reference_sql(job))

    return side_by_side(compare)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql(comparisons, name):
    comparisons[name].result()
