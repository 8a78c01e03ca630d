"""Tests that micro-batch I/O scales with batch size rather than with the stored history."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from streetpulse.operators.ranking import latest
from streetpulse.sinks import change_table
from streetpulse.sinks.change_table import ChangeTable
from streetpulse.sources.tables import AREA_SCHEMA, MESSAGE_SCHEMA
from streetpulse.streaming.alerts import CongestionAlerts
from streetpulse.streaming.area_congestion import AreaCongestion
from streetpulse.streaming.coincidences import EmptyStationCongestionJoin
from streetpulse.streaming.deduplication import ReportDeduplicator
from streetpulse.streaming.sessions import EmptyStationSessions
from streetpulse.streaming.station_board import LiveGrid
from streetpulse.streaming.windows import CounterWindows, SlidingAvailability
from tests.support.failures import fail_commits
from tests.support.messages import (
    NOON,
    counter,
    iso,
    messages,
    station_payload,
    traffic_payload,
    write_rows,
)
from tests.support.results import collect_sorted_tuples

BATCHES = 30
ENTITIES = 20
STEP = timedelta(minutes=10)
TOWN = [(1, "town", [(-1.0, 39.0), (0.0, 39.0), (0.0, 40.0), (-1.0, 40.0)])]

PAYLOADS = {
    "traffic": lambda entity_id, event_time: traffic_payload(
        idtramo=entity_id, modified=event_time
    ),
    "stations": lambda entity_id, event_time: station_payload(
        id=entity_id, timestamp=event_time, free_bikes=0
    ),
    "intensity": lambda entity_id, event_time: counter(
        punto_medida=entity_id, modified=event_time
    ),
}

# Input feed and expected result row count for each job.
JOBS = {
    CongestionAlerts: ("traffic", ENTITIES),
    EmptyStationCongestionJoin: ("stations", 0),
    CounterWindows: ("intensity", 2 * ENTITIES),
    AreaCongestion: ("traffic", 5),
    EmptyStationSessions: ("stations", ENTITIES),
    SlidingAvailability: ("stations", 13 * ENTITIES),
    ReportDeduplicator: ("traffic", BATCHES * ENTITIES),
}


def count_rows_written(directory) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def count_rows_after_pruning(files, key_ranges) -> int:
    """Count rows in files that overlap any key range. Page-level pruning skips even more rows."""
    total = 0
    for file in files:
        bounds = pq.read_table(
            file, columns=["first_place", "last_place"], partitioning=None
        )
        lower_bounds, upper_bounds = bounds.to_pydict().values()
        if lower_bounds and (
            key_ranges is None
            or any(
                start <= max(upper_bounds) and min(lower_bounds) <= end
                for start, end in key_ranges
            )
        ):
            total += len(lower_bounds)
    return total


def create_batch(spark, path, feed, rows):
    write_rows(path, "station_messages", rows)
    return (
        spark.read.schema(MESSAGE_SCHEMA)
        .parquet(str(path))
        .withColumn("feed", lit(feed))
    )


@pytest.fixture(scope="module")
def costs(spark, tmp_path_factory):
    """Measure each job's cumulative rows read and written per batch, and its result row count."""
    session = spark.newSession()
    rows_read = Counter()
    original_scan = ChangeTable._scan
    # Shuffle parallelism, AQE and codegen only add overhead to these hundreds of tiny queries.
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.codegen.wholeStage", False)

    def scan_and_count_rows(table, runs, stretches=None):
        job_name = Path(table._runs.folder.path).parent.name
        rows_read[job_name] += count_rows_after_pruning(
            original_scan(table, runs).inputFiles(), stretches
        )
        return original_scan(table, runs, stretches)

    def run_job(job_class, work_dir):
        extra_args = (
            [session.createDataFrame(TOWN, AREA_SCHEMA)]
            if job_class is AreaCongestion
            else []
        )
        job = job_class(session, *extra_args, str(work_dir / "out"))
        feed = JOBS[job_class][0]
        cumulative_io = []
        for batch_id in range(BATCHES):
            event_time = NOON + batch_id * STEP
            payloads = (
                PAYLOADS[feed](str(entity_id), iso(event_time))
                for entity_id in range(ENTITIES)
            )
            rows = messages(payloads, event_time, batch_id * ENTITIES)
            job.process(
                create_batch(session, work_dir / f"{batch_id}.parquet", feed, rows),
                f"load-{batch_id}",
            )
            cumulative_io.append(
                (rows_read[job.name], count_rows_written(work_dir / "out"))
            )
        return cumulative_io, job.result().count()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(JOBS)) as pool:
        patch.setattr(ChangeTable, "_scan", scan_and_count_rows)
        return {
            job_class: pool.submit(
                run_job, job_class, tmp_path_factory.mktemp(job_class.name)
            )
            for job_class in JOBS
        }


@pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.name)
def test_cumulative_io_grows_linearly_over_same_day_batches(costs, kind):
    cumulative_io, result_count = costs[kind].result()
    assert result_count == JOBS[kind][1]
    # Every ten batches include one compaction. If I/O scaled with the stored history, batches
    # 21-30 would cost 1.65 times as much as batches 11-20.
    for after_ten, after_twenty, after_thirty in zip(*cumulative_io[9::10]):
        assert after_thirty - after_twenty <= 1.25 * (after_twenty - after_ten)


def test_small_station_upsert_writes_few_rows(spark, tmp_path):
    job = LiveGrid(spark, str(tmp_path / "out"))

    def process_and_count_writes(load_id, station_count, event_time, bikes):
        payloads = (
            station_payload(
                id=str(n),
                latitude=n / 1000,
                timestamp=iso(event_time),
                free_bikes=bikes,
            )
            for n in range(station_count)
        )
        count_before = count_rows_written(job.output_dir)
        job.process(
            create_batch(spark, tmp_path / load_id, "stations", messages(payloads)),
            load_id,
        )
        return count_rows_written(job.output_dir) - count_before

    process_and_count_writes("all", 20_000, NOON, 1)
    assert process_and_count_writes("few", 20, NOON + STEP, 6) <= 40
    assert job.board.read().count() == 20_000
    assert job.result().selectExpr("sum(stations)", "sum(free_bikes)").first() == (
        20_000,
        20_100,
    )


def test_lookup_with_outlier_keys_reads_only_matching_pages(spark, tmp_path, configure):
    configure("spark.sql.adaptive.enabled", False)
    table = ChangeTable(spark, str(tmp_path), "id bigint", col("id"))
    table.append(spark.range(1_000_000).coalesce(1), "history")
    lookup_df = spark.range(994_000, 1_000_000).union(
        spark.sql(f"VALUES (7L), ({-(2**62)}L), ({2**62}L)")
    )
    result_df = table.near(lookup_df)
    assert len(result_df.collect()) == 6_001
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 10_000


def test_compaction_limits_runs_and_loads_are_idempotent_and_retryable(
    spark, tmp_path, monkeypatch
):
    def open_table():
        schema = "key bigint, load bigint"
        return ChangeTable(
            spark,
            str(tmp_path),
            schema,
            col("key"),
            lambda df: latest(df, ["key"], ["version"]),
        )

    def insert_new_keys(max_key):
        df = spark.range(max_key + 1).selectExpr("id AS key", f"{max_key} AS load")
        return collect_sorted_tuples(
            open_table().add_new(df, ["key"], f"load-{max_key}")
        )

    monkeypatch.setattr(change_table, "_RUNS_PER_TIER", 2)
    for max_key in range(4):
        assert (
            insert_new_keys(max_key) == insert_new_keys(max_key) == [(max_key, max_key)]
        )
    fail_commits(monkeypatch, 2)
    with pytest.raises(OSError):
        insert_new_keys(4)
    assert insert_new_keys(4) == [(4, 4)]
    stored_df = open_table().read()
    assert collect_sorted_tuples(stored_df) == [(key, key) for key in range(5)]
    assert len({Path(file).parent for file in stored_df.inputFiles()}) == 2
