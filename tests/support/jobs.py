"""Helpers for running a test module's jobs concurrently."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from streetpulse import plans, streaming
from tests.support.results import collect_dicts

JOBS = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}


def run_selected_jobs(
    request: pytest.FixtureRequest, data_dir: str
) -> dict[str, Future]:
    """Run the selected tests' jobs and return a future with each job's rows or exception.

    Job names come from the ``name`` parameter of the tests that use the requesting fixture.
    A job on a small table leaves most cores idle, so several run concurrently.
    """
    spark = request.getfixturevalue("spark")
    job_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    }

    def run_job(name: str) -> list[dict]:
        return collect_dicts(JOBS[name](spark, data_dir))

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, name) for name in sorted(job_names)}
