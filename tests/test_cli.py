"""Tests for the command-line interface."""

import json
import shlex
import signal
import time
from threading import Thread

import pytest

from streetpulse import plans, streaming
from streetpulse.cli import main
from streetpulse.feeds import FEEDS, PARKING
from streetpulse.plans.upkeep.backfill import DocumentHistory
from streetpulse.streaming.station_board import StationBoard
from tests.support.messages import (
    NOON,
    counter,
    lane_payload,
    parking_payload,
    station_payload,
    traffic_payload,
    write_rows,
)
from tests.support.results import assert_same_rows, collect_dicts, collect_sorted_tuples


@pytest.fixture
def run(spark):
    return lambda command: main(shlex.split(command), spark)


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == {*plans.__all__, *streaming.__all__}
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_writes_report(spark, run, sample, tmp_path):
    run(f"run congested_segments --data {sample.data_dir} --output {tmp_path}/report")
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert_same_rows(collect_dicts(report_df), sample.rows("congested_segments"))


def test_responses_flow_through_ingest_feeds_and_live_tables(spark, run, tmp_path):
    bodies = [
        f"[{traffic_payload()}]",
        f'{{"features": [{parking_payload()}]}}',
        f"[{counter()}]",
        f'{{"features": [{lane_payload()}]}}',
        f'{{"network": {{"stations": [{station_payload()}]}}}}',
    ]
    responses = [(n, feed.name, NOON, 200, bodies[n]) for n, feed in enumerate(FEEDS)]
    write_rows(tmp_path / "landing" / "poll.parquet", "api_snapshots", responses)
    out = tmp_path / "out"

    run(f"ingest --landing {tmp_path}/landing --output {out} --drain")
    run(f"feeds --subscription {out}/messages/{{feed}} --output {out} --drain --show 0")
    run(
        f"live stream_current_state --subscription {out}/messages/{{feed}} --output {out} --drain"
    )
    assert [
        spark.read.parquet(f"{out}/indexes/{feed.index}").count() for feed in FEEDS
    ] == [1] * 5
    board_df = StationBoard(spark, str(out)).result()
    assert collect_sorted_tuples(board_df.select("id", "free_bikes")) == [("s5", 6)]


def test_feed_and_backfill_read_json_files(spark, run, tmp_path):
    partition_dir = tmp_path / "archive" / "parking" / "publish_day=2024-10-25"
    partition_dir.mkdir(parents=True)
    message = {
        "message_id": 1,
        "publish_time": "2024-10-25T12:00:00Z",
        "payload": parking_payload(),
    }
    (partition_dir / "messages.json").write_text(json.dumps(message))

    run(
        f"feed parking --subscription {partition_dir.parent} --format json --output {tmp_path} --drain"
    )
    run(
        f"backfill parking 2024-10-24 2024-10-25 --archive {tmp_path}/archive --output {tmp_path}"
    )
    streamed_df = spark.read.parquet(f"{tmp_path}/indexes/{PARKING.index}").drop("load")
    backfilled_df = DocumentHistory(spark, PARKING, str(tmp_path)).documents.read()
    assert streamed_df.count() == 1
    assert collect_dicts(backfilled_df.select(streamed_df.columns)) == collect_dicts(
        streamed_df
    )


def test_feed_supports_custom_schema_and_target_index(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    schema_args = (
        "--format json --schema 'ref string, data string' --column message_id=ref "
        "--column publish_time=now() --column payload=data"
    )
    for message_id, index in enumerate(["old", "new"]):
        (tmp_path / "in" / index).write_text(
            json.dumps({"ref": str(message_id), "data": parking_payload()})
        )
        io_args = f"--subscription {tmp_path}/in --output {tmp_path} --index {index}"
        run(f"feed parking {schema_args} {io_args} --drain")
        run(f"copy-index parking old new --output {tmp_path}")
    counts_by_index = {
        index.name: spark.read.parquet(str(index)).count()
        for index in (tmp_path / "indexes").iterdir()
    }
    assert counts_by_index == {"old": 1, "new": 2}


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_running_feed_gracefully(spark, run, tmp_path, number):
    def raise_signal_when_active():
        while not spark.streams.active:
            time.sleep(0.1)
        signal.raise_signal(number)

    (tmp_path / "in").mkdir()
    Thread(target=raise_signal_when_active, daemon=True).start()
    run(f"feed stations --subscription {tmp_path}/in --output {tmp_path}/out")
    assert not spark.streams.active


@pytest.mark.parametrize(
    "command",
    [
        "feeds --subscription same-for-all --output out",
        "live stream_area_congestion --subscription in/{feed} --output out",
        "run no_such_job --data in",
    ],
)
def test_rejects_invalid_commands(command):
    with pytest.raises(SystemExit):
        main(command.split())
