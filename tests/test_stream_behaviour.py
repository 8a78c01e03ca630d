"""Test incremental streaming behaviour: sources, taps, job supervision and late data."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from streetpulse.feeds import LANES, PARKING, STATIONS, TRAFFIC, Conversion, Feed
from streetpulse.functions.numbers import parse_decimal
from streetpulse.operators.rollups import aggregate_by_window
from streetpulse.sinks.append_table import AppendTable
from streetpulse.sinks.console import MetricsTap
from streetpulse.sources.subscriptions import (
    Subscription,
    map_connector_records,
    union_streams,
    read_snapshot_stream,
)
from streetpulse.streaming.alerts import CongestionAlerts
from streetpulse.streaming.connectors import run_from_connector
from streetpulse.streaming.drills import run_migration_drill, run_restart_drill
from streetpulse.streaming.feed_jobs import FeedJob
from streetpulse.streaming.ingestion import SnapshotSplitter
from streetpulse.streaming.job import JobGroupError, run_concurrently
from streetpulse.streaming.sessions import EmptyStationSessions
from streetpulse.streaming.station_board import LiveGrid, StationBoard
from streetpulse.streaming.throughput import FeedThroughput
from streetpulse.streaming.windows import CounterWindows
from tests.support.failures import fail_commits
from tests.support.messages import (
    NOON,
    counter,
    iso,
    parking_payload,
    station_payload,
    traffic_payload,
    write_rows,
    write_tables,
)
from tests.support.results import collect_sorted_tuples

MIDNIGHT = datetime(2024, 10, 26)
MINUTE = timedelta(minutes=1)


class Inbox:
    """A file-backed subscription that tests can publish messages to."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self.folder, self.sent = folder, 0
        self.stream = Subscription(str(folder)).messages(spark)

    def send(self, *messages: tuple[datetime, str]):
        rows = [
            (self.sent + n, time, None, payload)
            for n, (time, payload) in enumerate(messages)
        ]
        staging_path = self.folder / "_draft"
        write_rows(staging_path, "station_messages", rows)
        staging_path.rename(self.folder / f"{self.sent}.parquet")
        self.sent += len(rows)
        return self.stream


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "in")


def test_feed_runs_until_stopped_and_prints_documents(spark, inbox, capsys):
    job = FeedJob(spark, STATIONS)
    query = job.start(inbox.stream)
    try:
        for name in ("first", "second"):
            inbox.send((NOON, station_payload(id=name)), (NOON, name))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result().select("id")) == [("first",), ("second",)]
    assert collect_sorted_tuples(job.quarantine.read()) == [
        ("stations", 1, "first", "bad_json"),
        ("stations", 3, "second", "bad_json"),
    ]
    assert "second" in capsys.readouterr().out


def test_console_metrics_match_index_after_commit_failure(
    spark, inbox, tmp_path, monkeypatch, capsys
):
    metrics_table = AppendTable(spark, str(tmp_path / "tallies"), "count bigint")
    tap = MetricsTap(
        shown=1, summarise=lambda df: df.groupBy().count(), tallies=metrics_table
    )
    fail_commits(monkeypatch, 3)
    stream = inbox.send(*[(NOON, parking_payload())] * 4)
    indexed_df = FeedJob(spark, PARKING, taps=[tap]).drain(stream, restarts=1)
    assert (
        collect_sorted_tuples(metrics_table.read()) == [(indexed_df.count(),)] == [(4,)]
    )
    assert capsys.readouterr().out.count("Arco") == 1


def test_feed_failure_is_reported_without_stopping_other_feeds(spark, inbox, tmp_path):
    class FailingTap:
        def append(self, df, load_id):
            raise OSError("failure made up for the test")

    stream = inbox.send((NOON, parking_payload()), (NOON, traffic_payload()))
    failing_job = FeedJob(spark, PARKING, taps=[FailingTap()])
    healthy_job = FeedJob(spark, TRAFFIC)
    bad_checkpoint_job = FeedJob(spark, STATIONS, str(tmp_path))
    (tmp_path / "checkpoints").write_text("a file where the folder belongs")
    with pytest.raises(JobGroupError) as exc_info:
        run_concurrently(
            dict.fromkeys([bad_checkpoint_job, failing_job, healthy_job], stream),
            until_drained=True,
        )
    assert list(exc_info.value.failures) == ["stations", "parking"]
    assert (failing_job.result().count(), healthy_job.result().count()) == (0, 1)
    assert not spark.streams.active


def test_custom_feed_reads_text_source(spark, tmp_path):
    feed = Feed(
        name="air",
        index="air",
        schema="site string, no2 string",
        conversions=lambda: [
            Conversion("no2", parse_decimal(col("body.no2")), "bad_number")
        ],
        transform=lambda valid_df, keep: valid_df.select(*keep, "body.site", "no2"),
    )
    (tmp_path / "lines").write_bytes(
        b'{"site": "a", "no2": "4.5"}\n{"site": "b", "no2": "-"}\n{"site": "\xe9", "no2": "1"}\n'
    )
    job = FeedJob(spark, feed)
    documents_df = job.drain(Subscription(str(tmp_path), "text").messages(spark))
    assert collect_sorted_tuples(documents_df.drop("message_id")) == [("a", 4.5)]
    assert collect_sorted_tuples(job.quarantine.read().select("reason")) == [
        ("bad_json",),
        ("bad_number",),
    ]


def test_broker_records_map_to_messages_with_distinct_ids(spark):
    publish_time = NOON.replace(tzinfo=UTC)
    records_df = spark.createDataFrame(
        [
            (b"s5", station_payload().encode(), partition, 7, publish_time)
            for partition in (0, 1)
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    result_df = STATIONS.records(STATIONS.decode(map_connector_records(records_df)))
    assert collect_sorted_tuples(
        result_df.select("message_id", "publish_time", "message_key", "free_bikes")
    ) == [
        (7, NOON, "s5", 6),
        (2**48 + 7, NOON, "s5", 6),
    ]


def test_splitter_publishes_elements_and_quarantines_invalid_responses(spark, tmp_path):
    body = json.dumps(
        {"features": [None, json.loads(parking_payload()), parking_payload()]}
    )
    responses = [
        ("parking", 200, body),
        ("parking", 503, body),
        ("lanes", 200, "{}"),
        ("weather", 200, "[]"),
    ]
    rows = [
        (n, feed, NOON, status, text)
        for n, (feed, status, text) in enumerate(responses)
    ]
    splitter = SnapshotSplitter(spark)
    elements_df = splitter.drain(
        read_snapshot_stream(spark, write_tables(tmp_path, api_snapshots=rows))
    )

    assert collect_sorted_tuples(
        elements_df.select("snapshot_id", "element_no", "entity_id")
    ) == [(0, 1, "31")]
    assert collect_sorted_tuples(
        splitter.unusable.read().select("snapshot_id", "body", "reason")
    ) == [
        (1, body, "http_error"),
        (2, "{}", "bad_body"),
        (3, "[]", "unknown_feed"),
    ]
    indexed_df = FeedJob(spark, PARKING).drain(
        splitter.subscription(PARKING).messages(spark)
    )
    assert collect_sorted_tuples(indexed_df.select("id", "plazas")) == [("31", 8.0)]


def test_splitter_preserves_precision_assigns_unique_ids_and_rejects_malformed_json(
    spark, tmp_path
):
    elements = [
        '{"a": 1e999, "b": [0.1234567890123456789012, -2E-400 ,12345678901234567890123], "c": 1.5}',
        '{"a": "1e999, \\" 1e5,", "1e5": {"b": 1e5}}',
    ]
    valid_body = f"[{', '.join(elements)}, 1e5]"
    # These bodies are intentionally malformed JSON.
    malformed_bodies = [
        '[{"a":1}],"k":1',
        '[{"a":1}],"k":[]',
        '[{"a":1}]}}',
        '[],"value":[{}]',
        "[{1e5: 1}]",
        '[{"a":01e5}]',
    ]
    bodies = [
        (1, valid_body),
        (1 + 2**40, valid_body),
        (-1, valid_body),
        *enumerate(malformed_bodies, 10),
    ]
    rows = [(snapshot_id, "traffic", NOON, 200, body) for snapshot_id, body in bodies]
    splitter = SnapshotSplitter(spark)
    elements_df = splitter.drain(
        read_snapshot_stream(spark, write_tables(tmp_path, api_snapshots=rows))
    )

    payloads = [
        payload
        for _, _, payload in collect_sorted_tuples(
            elements_df.select("snapshot_id", "element_no", "payload")
        )
    ]
    actual, expected = (
        [json.loads(text, parse_float=Decimal) for text in texts]
        for texts in (payloads, elements * 3)
    )
    assert actual == expected
    assert (
        splitter.messages[TRAFFIC].read().select("message_id").distinct().count() == 6
    )
    assert collect_sorted_tuples(splitter.unusable.read().select("reason")) == [
        ("bad_body",)
    ] * len(malformed_bodies)


def test_coordinates_with_trailing_content_are_quarantined_as_bad_geometry(
    spark, inbox
):
    job = FeedJob(spark, TRAFFIC)
    suffixes = [',"k":1', ',"k":[]', "}}"]
    job.drain(
        inbox.send(
            *(
                (NOON, traffic_payload(coordinates=f"[[700000,4000000]]{suffix}"))
                for suffix in suffixes
            )
        )
    )
    assert (
        collect_sorted_tuples(job.quarantine.read().select("reason"))
        == [("bad_geometry",)] * 3
    )


def test_later_line_in_text_file_overrides_earlier_record(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 30_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    adjacent_updates = [
        station_payload(id=f"near{n}", free_bikes=bikes)
        for n in range(100)
        for bikes in (1, 2)
    ]
    distant_updates = [
        station_payload(id=f"far{n}", free_bikes=bikes)
        for bikes in (1, 2)
        for n in range(100)
    ]
    (tmp_path / "lines").write_text("\n".join(adjacent_updates + distant_updates))
    board_df = StationBoard(spark).drain(
        Subscription(str(tmp_path), "text").messages(spark)
    )
    assert collect_sorted_tuples(board_df.select("free_bikes")) == [(2,)] * 200


def test_non_file_source_is_read_with_column_mapping(spark, tmp_path):
    column_mapping = {
        "message_id": "value",
        "publish_time": "timestamp",
        "payload": f"if(value % 3 = 0, '{parking_payload()}', '')",
    }
    connector = Subscription(
        "", "rate-micro-batch", {"rowsPerBatch": "3"}, column_mapping
    )
    outcomes_df = run_from_connector(spark, PARKING, connector, str(tmp_path))
    epoch = datetime(1970, 1, 1)
    assert collect_sorted_tuples(
        outcomes_df.select("message_id", "publish_time", "outcome", "id")
    ) == [
        (0, epoch, "indexed", "31"),
        (1, epoch, "bad_json", None),
        (2, epoch, "bad_json", None),
    ]
    with pytest.raises(ValueError, match="paylod"):
        Subscription("", "rate", columns={"paylod": "value"}).messages(spark)


def test_restart_drill_stores_each_message_exactly_once(spark, inbox):
    stream = inbox.send((NOON, station_payload()), (NOON, "junk"))
    stored_df = run_restart_drill(
        STATIONS, stream, lambda: inbox.send((NOON, station_payload()), (NOON, "junk"))
    )
    assert collect_sorted_tuples(stored_df) == [
        (0, 1, 1, 0),
        (1, 1, 0, 1),
        (2, 2, 1, 0),
        (3, 2, 0, 1),
    ]


def test_feed_migration_preserves_documents_and_progress(spark, inbox, tmp_path):
    stream = inbox.send((NOON, station_payload()))
    output_dir = tmp_path / "out"
    stored_df = run_migration_drill(
        STATIONS,
        stream,
        "old",
        "new",
        lambda: inbox.send((NOON, station_payload())),
        str(output_dir),
    )
    assert collect_sorted_tuples(stored_df.select("index_name", "message_id")) == [
        ("new", 0),
        ("new", 1),
        ("old", 0),
    ]
    assert not (output_dir / "indexes" / STATIONS.index).exists()


def test_throughput_counts_feed_lagging_by_weeks(spark, inbox, tmp_path):
    job = FeedThroughput(spark)
    leading_inbox = Inbox(spark, tmp_path / "ahead")
    stream = union_streams(
        {
            STATIONS: inbox.stream,
            LANES: leading_inbox.send((NOON + timedelta(days=40), "{}")),
        }
    )
    for _ in range(2):
        job.drain(stream)
        inbox.send(*[(NOON, "x")] * 50)
    assert collect_sorted_tuples(job.drain(stream).drop("window_start")) == [
        ("lanes", 1, 2, 2),
        ("stations", 100, 100, 1),
    ]


def test_alerts_span_multi_day_gaps_and_apply_corrections(spark, inbox, tmp_path):
    def process_reports(*states):
        stream = inbox.send(
            *(
                (time, traffic_payload(modified=iso(time), estado=code))
                for time, code in states
            )
        )
        alerts_df = CongestionAlerts(spark, str(tmp_path / "out")).drain(stream)
        return collect_sorted_tuples(alerts_df.drop("idtramo"))

    days = [NOON + timedelta(days=2 * n) for n in range(5)]
    assert process_reports((days[0], "2"), (days[1], "2")) == []
    assert process_reports((days[2], "2")) == [(days[2], None)]
    assert process_reports((days[3], "0")) == [(days[2], None)]
    assert process_reports((days[4], "3")) == [(days[2], days[4])]
    assert process_reports((days[4], "2")) == [(days[2], None)]
    assert process_reports((days[1], "1")) == []


def test_late_report_merges_sessions_across_midnight(spark, inbox):
    job = EmptyStationSessions(spark)

    def process_reports(*minutes):
        payloads = (
            station_payload(timestamp=iso(MIDNIGHT + m * MINUTE), free_bikes=0)
            for m in minutes
        )
        sessions_df = job.drain(inbox.send(*((NOON, payload) for payload in payloads)))
        return [
            ((start - MIDNIGHT) / MINUTE, (end - MIDNIGHT) / MINUTE, report_count)
            for _, start, end, report_count in collect_sorted_tuples(sessions_df)
        ]

    assert process_reports(-60, -40, 50, 96) == [
        (-60, -40, 2),
        (50, 50, 1),
        (96, 96, 1),
    ]
    assert process_reports(5, 50) == [(-60, 50, 4), (96, 96, 1)]


def test_relocated_station_is_removed_from_previous_cell(spark, inbox):
    job = LiveGrid(spark, cell_degrees=1)

    def process_report(minute, **overrides):
        payload = station_payload(timestamp=iso(NOON + minute * MINUTE), **overrides)
        return collect_sorted_tuples(job.drain(inbox.send((NOON, payload))))

    assert process_report(0) == [(39, -1, 1, 6, 9)]
    assert process_report(2, latitude=41.5, free_bikes=None) == [(41, -1, 1, None, 9)]
    assert process_report(1) == [(41, -1, 1, None, 9)]
    assert process_report(3, latitude=None) == []


def test_late_and_future_dated_readings_are_routed_to_side_table(spark, inbox):
    job = CounterWindows(spark)
    readings_by_delay = {0: "1", 120: "2", 121: "3", -1: "4"}
    messages = [
        (NOON + delay * MINUTE, counter(modified=iso(NOON), intensidad=reading))
        for delay, reading in readings_by_delay.items()
    ]
    assert collect_sorted_tuples(job.drain(inbox.send(*messages))) == [
        ("4", NOON, 1, 2.0, 2.0, 2.0)
    ]
    assert collect_sorted_tuples(job.not_on_time.read().select("value")) == [
        (3.0,),
        (4.0,),
    ]


def test_watermarked_aggregation_drops_duplicates_and_late_rows(spark, inbox):
    records_df = STATIONS.keyed_records(STATIONS.decode(inbox.stream))
    summary_df = aggregate_by_window(
        records_df, ["entity_id"], 60 * MINUTE, 5 * MINUTE, drop_repeats=True
    )
    query = summary_df.writeStream.format("memory").queryName("closed_windows").start()
    try:
        for minutes in ([10, 10, 70], [130], [20, 125]):
            inbox.send(
                *(
                    (NOON, station_payload(timestamp=iso(NOON + m * MINUTE)))
                    for m in minutes
                )
            )
            query.processAllAvailable()
    finally:
        query.stop()
    closed_windows_df = spark.table("closed_windows").select(
        "window_start", "observations"
    )
    assert collect_sorted_tuples(closed_windows_df) == [
        (NOON, 1),
        (NOON + 60 * MINUTE, 1),
    ]
