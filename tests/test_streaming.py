"""Test that streaming output is independent of input order, batching and interruptions."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from streetpulse import streaming
from streetpulse.streaming.job import JobGroupError
from tests.support.failures import fail_commits
from tests.support.jobs import run_selected_jobs
from tests.support.messages import TABLE_COLUMNS
from tests.support.results import assert_same_rows, collect_dicts, drop_columns

# Commit to fail for each job. Failing the last commit of a batch replays the earlier ones.
LAST_COMMIT = {
    "bike_lanes_feed": 2,
    "custom_feed": 2,
    "multi_feed": 10,
    "snapshot_to_live_map": 12,
    "split_snapshot": 6,
    "stream_area_congestion": 2,
    "stream_congestion_alerts": 3,
    "stream_current_state": 1,
    "stream_deduplicate": 1,
    "stream_empty_near_congestion": 2,
    "stream_empty_sessions": 2,
    "stream_feed_throughput": 1,
    "stream_live_grid": 2,
    "stream_sliding_availability": 2,
    "stream_time_rollup": 3,
}


def assert_matches_sql(job_name, rows, tables):
    """Assert that a job's output matches its reference SQL, ignoring nondeterministic values."""
    if job_name in ("bike_parking_feed", "vehicle_intensity_feed"):
        query_name = (
            "rack_documents" if job_name == "bike_parking_feed" else "counter_documents"
        )
        rows, expected = drop_columns(rows, "location"), tables.rows(query_name)
    elif job_name == "bike_lanes_feed":
        rows, expected = drop_columns(rows, "timestamp"), drop_columns(
            tables.rows("bike_lanes"), "timestamp"
        )
    elif job_name == "split_snapshot":
        expected = tables.rows("landed_elements")
        for row in rows + expected:
            row["payload"] = json.loads(row["payload"])
    elif job_name == "stream_deduplicate":
        expected = tables.rows("distinct_traffic_reports")
        candidate_ids = {
            tuple(row.values())[:3]: row.pop("message_ids") for row in expected
        }
        assert all(
            row.pop("message_id") in candidate_ids[tuple(row.values())] for row in rows
        )
    else:
        expected = tables.rows(job_name)
    assert expected, "these tables do not exercise the job"
    assert_same_rows(rows, expected)


def deliver(tables, input_dir: Path, batch_id: int, num_batches: int) -> None:
    """Write one batch of each table to the input directory.

    Rows are batched in time order, but every fifth row is assigned round-robin to simulate
    out-of-order arrival.
    """
    for name in TABLE_COLUMNS:
        table = pq.read_table(Path(tables.data_dir) / f"{name}.parquet")
        if name == "map_areas":
            row_indices = range(len(table) if batch_id == 0 else 0)
        else:
            table = table.sort_by(
                "fetched_at" if name == "api_snapshots" else "publish_time"
            )
            num_rows = len(table)
            assignments = [
                n * num_batches // num_rows if n % 5 else n // 5 % num_batches
                for n in range(num_rows)
            ]
            row_indices = [
                n for n, batch in enumerate(assignments) if batch == batch_id
            ]
        if row_indices:
            (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                table.take(list(row_indices)),
                input_dir / f"{name}.parquet" / f"{batch_id}.parquet",
            )


@pytest.fixture(scope="module")
def results(request, sample):
    return run_selected_jobs(request, sample.data_dir)


@pytest.mark.parametrize("name", streaming.__all__)
def test_job_matches_reference_sql(results, sample, name):
    assert_matches_sql(name, results[name].result(), sample)


@pytest.mark.parametrize("name", LAST_COMMIT)
def test_output_is_unaffected_by_late_rows_restarts_and_commit_failure(
    spark, awkward, tmp_path, monkeypatch, name
):
    def run_job():
        return getattr(streaming, name)(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    deliver(awkward, tmp_path / "in", 0, 3)
    run_job()
    deliver(awkward, tmp_path / "in", 1, 3)
    fail_commits(monkeypatch, LAST_COMMIT[name])
    with pytest.raises((StreamingQueryException, JobGroupError)):
        run_job()
    deliver(awkward, tmp_path / "in", 2, 3)
    assert_matches_sql(name, collect_dicts(run_job()), awkward)


def test_lane_timestamps_use_utc_processing_time(spark, awkward):
    started_at = datetime.now(UTC)
    timestamps_df = (
        streaming.bike_lanes_feed(spark, awkward.data_dir)
        .select("timestamp")
        .distinct()
    )
    start, end = (
        f"{time:%Y-%m-%d %H:%M:%S}" for time in (started_at, datetime.now(UTC))
    )
    assert all(
        start <= ts <= end and len(ts) == 19 for (ts,) in timestamps_df.collect()
    )
