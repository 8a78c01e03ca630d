"""Tests that every job handles empty input and valid boundary values without failing."""

import math

import pytest

from tests.support.extremes import write_extreme_tables
from tests.support.jobs import JOBS, run_selected_jobs
from tests.support.messages import write_tables


@pytest.fixture(scope="module")
def on_nothing(request, tmp_path_factory):
    return run_selected_jobs(request, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="module")
def on_extremes(request, tmp_path_factory):
    return run_selected_jobs(
        request, write_extreme_tables(tmp_path_factory.mktemp("extreme"))
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_produces_no_rows(on_nothing, name):
    rows = on_nothing[name].result()
    if name == "multi_feed":
        assert [list(row.values())[1:] for row in rows] == [[0, 0, 0]] * 5
    else:
        assert rows == []


@pytest.mark.parametrize("name", JOBS)
def test_job_succeeds_with_finite_estimates_on_extreme_values(on_extremes, name):
    for row in on_extremes[name].result():
        for column in {"predicted", "probability", "estimate"} & row.keys():
            assert math.isfinite(row[column]) and row[column] >= 0
